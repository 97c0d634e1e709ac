"""Validation checks that a model must pass before its predictions and alerts are trusted."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    lit,
    struct,
    to_json,
    try_divide,
)

from meterflow.functions.values import is_set
from meterflow.models.ensembles import PREDICTION
from meterflow.models.study import flag_by_consensus
from meterflow.operators import metrics, profiling, validation
from meterflow.operators.detectors import OVERLAP_SETS
from meterflow.operators.groups import union_all
from meterflow.operators.leakage import filter_features_by_verdict
from meterflow.operators.reports import RowSpec, explode_rows, top
from meterflow.operators.splits import audit_split, is_test
from meterflow.settings import D2, D3, LABEL_D2, SETTLED, DetectorSettings
from meterflow.sources.scratch import materialize

SIGNOFF_SCHEMA = (
    "section string, item string, value double, detail string, passed boolean"
)

_NUM_WORST_ROWS = 10


def build_signoff_report(
    scored_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    settings: Mapping[str, object],
) -> DataFrame:
    """Build a report with one row per metric or check, from scored train and test rows.

    ``passed`` is null for informational rows. The checks require that no feature leaks, that
    training does not overlap the test period, that the model outperforms both snapshots, and that
    consensus alerts have a higher rate of implausible readings than the overall base rate.
    """
    eval_df = scored_df.select(
        *keys, "position", "ts", "split", D2, D3, SETTLED, LABEL_D2, PREDICTION
    )
    flagged_df, _ = flag_by_consensus(eval_df, keys, DetectorSettings())
    test_df = materialize(flagged_df.filter(is_test()), "tested")
    audit_df = audit_split(scored_df)
    return union_all(
        [
            explode_rows(
                audit_df, (), [*_model_checks(features, settings), *_split_checks()]
            ),
            _accuracy_section(test_df),
            _residuals_section(test_df),
            _worst_rows_section(test_df, keys),
            _alerts_section(test_df),
        ]
    )


def _report_row(
    section: str,
    item: Column | str,
    value: Column | float | None = None,
    detail: Column | str | None = None,
    passed: Column | bool | None = None,
) -> RowSpec:
    return {
        "section": lit(section),
        "item": lit(item),
        "value": lit(value).cast("double"),
        "detail": lit(detail).cast("string"),
        "passed": lit(None).cast("boolean") if passed is None else is_set(lit(passed)),
    }


def _metrics_section(
    section: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    row_specs = (
        _report_row(section, name, col(name), passed=checks.get(name))
        for name in df.columns
    )
    return explode_rows(df, (), row_specs)


def _model_checks(
    features: Sequence[str], settings: Mapping[str, object]
) -> Iterator[RowSpec]:
    for name, value in settings.items():
        yield _report_row("model", name, detail=str(value))
    yield _report_row("features", "n_features", len(features), ", ".join(features))
    for verdict in ("forbidden", "suspicious"):
        names = filter_features_by_verdict(features, verdict)
        yield _report_row(
            "features", f"n_{verdict}", len(names), ", ".join(names) or None, not names
        )


def _split_checks() -> Iterator[RowSpec]:
    for split in ("train", "test"):
        period = concat_ws(" to ", f"{split}_start", f"{split}_end")
        yield _report_row(
            "split", f"n_{split}", col(f"n_{split}"), period, col(f"n_{split}") > 0
        )
    yield _report_row("split", "test_pct", col("test_pct"))
    yield _report_row(
        "split", "training_comes_first", passed=col("train_end") <= col("test_start")
    )


def _accuracy_section(test_df: DataFrame) -> DataFrame:
    checks = {gain: col(gain) > 0 for gain in ("gain_d2_pct", "gain_d3_pct")}
    return _metrics_section(
        "accuracy", metrics.compare_with_snapshots(test_df, (), PREDICTION), checks
    )


def _residuals_section(test_df: DataFrame) -> DataFrame:
    stats_df = profiling.describe(test_df, (), ["abs_residual_d2"]).drop("column_name")
    return _metrics_section("abs_residual_d2", stats_df, {})


def _worst_rows_section(test_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    worst_df = top(
        test_df, (), [desc("abs_residual_d2"), "ts", *keys, "position"], _NUM_WORST_ROWS
    )
    row_json = to_json(struct(*keys, "position", "ts", D2, SETTLED, PREDICTION))
    item = format_string("rank_%02d", "rank")
    return explode_rows(
        worst_df, (), [_report_row("worst_rows", item, col("residual_d2"), row_json)]
    )


def _alerts_section(test_df: DataFrame) -> DataFrame:
    scores_df = validation.score_detectors(
        validation.with_own_verdict(test_df), (), OVERLAP_SETS
    )
    metric_cols = [name for name in scores_df.columns if name != "detector"]
    metric_rows = [
        _report_row("alerts", concat("detector", lit(f".{name}")), col(name))
        for name in metric_cols
    ]
    lift = try_divide(100 * col("precision"), col("implausible_pct"))
    lift_check = _report_row("alerts", "both.lift", lift, passed=lift > 1)
    consensus_df = scores_df.filter(col("detector") == "both")
    class_rows = [
        _report_row("classes", concat("line_name", lit(f".{name}")), col(name))
        for name in ("precision", "recall", "f1", "support")
    ]
    return union_all(
        [
            explode_rows(scores_df, (), metric_rows),
            explode_rows(consensus_df, (), [lift_check]),
            explode_rows(validation.class_report(consensus_df, ()), (), class_rows),
        ]
    )
