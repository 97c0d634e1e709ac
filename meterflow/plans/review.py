"""Jobs that build error and alert reports from the trained random forest's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.models.ensembles import PREDICTION, ForestSettings
from meterflow.operators import cases, profiling, validation
from meterflow.operators.detectors import CLEAN_FLAGS, OVERLAP_SETS, RAW_FLAGS
from meterflow.operators.features import estimate_errors
from meterflow.operators.groups import Groups
from meterflow.operators.splits import is_test
from meterflow.plans.inputs import AREA, PREPARED_ROW, SERIES, prepare_study
from meterflow.settings import D2, SETTLED, STUDY_YEAR, DetectorSettings


def forest_error_review(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
    forest: ForestSettings = ForestSettings(),
    k: int = 10,
    hours: int = 48,
) -> DataFrame:
    """Return the forest's top ``k`` test predictions by absolute error in each area.

    Writes ``error_distribution`` per area, each series' ``peak_errors`` and ``first_days``, and
    the forest's ``feature_importance``.
    """
    study = prepare_study(spark, data_dir, output, year)
    trained_forest = study.forest(forest)
    error_exprs = estimate_errors(PREDICTION)
    columns = [*PREPARED_ROW, D2, SETTLED, PREDICTION, *error_exprs]
    scored_df = study.output.save(
        "forest_errors",
        trained_forest.test_forecast().withColumns(error_exprs).select(*AREA, *columns),
    )
    tiebreakers = ["ts", *study.row_key]
    study.output.save_all(
        {
            "error_distribution": profiling.describe(scored_df, AREA, ["abs_error"]),
            "peak_errors": cases.top_k_per_group(
                scored_df, SERIES, "abs_error", 1, tiebreakers
            ).drop("rank"),
            "first_days": cases.get_initial_window(Groups.of(scored_df, SERIES), hours),
            "feature_importance": trained_forest.model.importances(spark),
        }
    )
    return cases.top_k_per_group(scored_df, AREA, "abs_error", k, tiebreakers).select(
        *AREA, "rank", *columns
    )


def forest_alert_review(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
    forest: ForestSettings = ForestSettings(),
    detector: DetectorSettings = DetectorSettings(),
    hours: int = 12,
) -> DataFrame:
    """Evaluate each overlap set of the forest's two detectors against the plausibility verdicts.

    Writes ``flag_rates``, ``set_counts`` and ``classification_report`` across all series, and each
    series' ``first_cases`` and chart ``overlay``.
    """
    study = prepare_study(spark, data_dir, output, year)
    flagged_df = study.consensus_flags(
        study.forest(forest), detector, study.flag_inputs, ["*"]
    )
    test_df = study.output.save("reviewed_rows", flagged_df.filter(is_test()))
    labelled_df = validation.with_own_verdict(test_df)
    confusion_df = validation.score_detectors(labelled_df, (), CLEAN_FLAGS)
    study.output.save_all(
        {
            "flag_rates": validation.flag_counts(test_df, (), RAW_FLAGS, CLEAN_FLAGS),
            "set_counts": validation.set_sizes(test_df, (), OVERLAP_SETS),
            "classification_report": validation.class_report(
                confusion_df, ["detector"]
            ),
            "first_cases": cases.summarise_first_cases(
                test_df, SERIES, "position", hours
            ),
            "overlay": cases.build_detector_overlay(test_df, PREPARED_ROW),
        }
    )
    return validation.set_quality(labelled_df, (), OVERLAP_SETS)
