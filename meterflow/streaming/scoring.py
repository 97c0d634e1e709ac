"""Streaming jobs that evaluate each reading once, against a saved model or a plausibility label."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from meterflow.functions.errors import error
from meterflow.functions.values import all_not_null, alias_columns
from meterflow.models.ensembles import PREDICTION, Forecaster, ForestSettings
from meterflow.operators.detectors import threshold_flag
from meterflow.operators.features import snapshot_residuals
from meterflow.operators.groups import lookup, union_all
from meterflow.operators.joins import JoinSizes, salted_join
from meterflow.operators.timeline import build_timeline
from meterflow.operators.validation import confusion_category
from meterflow.plans.inputs import READING, SERIES, STUDY_INPUT, prepare_study
from meterflow.settings import D2, FROZEN_THRESHOLD, IMPLAUSIBLE, LABEL_D2, STUDY_YEAR
from meterflow.sources.outputs import Output, Table, VersionedFolder
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import require_columns
from meterflow.streaming.runner import (
    TriggerSettings,
    append_to_parquet,
    read_table_stream,
    run_foreach_batch,
)


def stream_alert_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Join streaming frozen-threshold alerts with plausibility labels that arrive independently.

    Both sides are buffered indefinitely in the ``arrivals`` table, and each batch reads only the
    partitions for its own dates. Appends each matched pair to ``outcomes`` exactly once.
    """
    sink = Output(spark, output)
    join_keys = [*SERIES, "ts"]
    flag = threshold_flag(F.abs(error(D2)), threshold).alias("anomaly_flag")
    alerts_df = read_table_stream(spark, data_dir, "consumption", pace).select(
        *READING, flag
    )
    labels_df = read_table_stream(spark, data_dir, "plausibility", pace).select(
        *join_keys, "check_id", LABEL_D2
    )
    stream_df = alerts_df.unionByName(
        labels_df.dropna(subset=LABEL_D2), allowMissingColumns=True
    )

    def split_alerts_and_labels(df: DataFrame) -> list[DataFrame]:
        columns_by_side = (["reading_id", "anomaly_flag"], ["check_id", LABEL_D2])
        return [
            df.select(*join_keys, *columns).dropna(subset=columns[1])
            for columns in columns_by_side
        ]

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_table = sink.table("arrivals")
        if arrivals_table.is_at(batch_id):
            return
        buffered_df = arrivals_table.read_beside(batch_df)
        combined_df = buffered_df.unionByName(batch_df)
        (old_alerts_df, _), (new_alerts_df, new_labels_df) = split_alerts_and_labels(
            buffered_df
        ), split_alerts_and_labels(batch_df)
        skewed_keys = JoinSizes.of(
            split_alerts_and_labels(combined_df), SERIES
        ).crowded_keys
        join_inputs = [new_alerts_df, split_alerts_and_labels(combined_df)[1]], [
            old_alerts_df,
            new_labels_df,
        ]
        matched_df = union_all(
            salted_join(sides, join_keys, "inner", skewed_keys) for sides in join_inputs
        ).select(
            "reading_id",
            "check_id",
            *join_keys,
            "anomaly_flag",
            LABEL_D2,
            confusion_category(
                col("anomaly_flag") == 1, col(LABEL_D2) == IMPLAUSIBLE
            ).alias("outcome"),
        )
        sink.table("outcomes").append(matched_df, batch_id)
        # Update the buffer last so that a replay of a failed batch sees the same buffered rows.
        arrivals_table.replace_dates(combined_df, batch_id)

    run_foreach_batch(sink, pace, "outcomes", stream_df.dropna(subset="ts"), join_batch)
    return sink.read("outcomes")


def stream_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    year: int = STUDY_YEAR,
    threshold: float = FROZEN_THRESHOLD,
    forest: ForestSettings = ForestSettings(),
    inbox: str | None = None,
) -> DataFrame:
    """Score a stream of prepared readings with a saved forest, flagging D+2 before settlement.

    The first run saves ``forest_model``; every restart loads that same model. Rows are streamed
    from the Parquet directory ``inbox``. If it is omitted, each run prepares and streams the new
    source readings. Scored rows are immutable, so a late reading is positioned after the existing
    rows of its series. Appends each row to the Parquet directory ``scores`` exactly once.
    """
    sink = Output(spark, output)
    model_path = sink.path("forest_model")
    has_model = VersionedFolder(spark, model_path).exists()
    if not (inbox and has_model and sink.table(STUDY_INPUT).exists()):
        study = prepare_study(spark, data_dir, sink.folder, year)
        if not has_model:
            replace(study, keeps_rows=bool(output)).forest(forest)
        features = VersionedFolder(spark, model_path).note["features"]
        required_columns = list(dict.fromkeys([*READING, "position", D2, *features]))
        inbox = inbox or _append_new_readings(
            study.prepared, required_columns, sink.table("scoring_inbox")
        )
    model = Forecaster.load(spark, model_path)
    reader = pace.reader(spark).schema(sink.table(STUDY_INPUT).schema)
    stream_df = reader.option("recursiveFileLookup", "true").parquet(inbox)
    return append_to_parquet(
        flag_d2_anomalies(model, stream_df, threshold), sink, "scores", pace
    )


def _append_new_readings(
    prepared_df: DataFrame, columns: list[str], inbox: Table
) -> str:
    """Append ``columns`` of the readings not already in ``inbox``, and return the table's path."""
    require_columns(prepared_df, columns, "The input to score")
    readings_df = prepared_df.select(columns)
    if inbox.exists():
        existing_df = inbox.read()
        new_df = materialize(
            readings_df.join(existing_df, "reading_id", "anti"), "new-readings"
        )
        ranked_df = build_timeline(new_df, SERIES, ["position"]).numbered("_rank").rows
        offsets_df = materialize(
            existing_df.groupBy(*SERIES).agg(count("*").alias("_start")), "starts"
        )
        position = coalesce("_start", lit(0)) + col("_rank")
        readings_df = lookup(ranked_df, offsets_df, SERIES).withColumn(
            "position", position
        )
    inbox.append(readings_df.select(columns))
    return inbox.path


def flag_d2_anomalies(
    model: Forecaster, prepared_df: DataFrame, threshold: float
) -> DataFrame:
    """Flag rows by thresholding the absolute D+2 residual, without reading settled values."""
    residual = snapshot_residuals(PREDICTION)["abs_residual_d2"]
    return model.score(prepared_df).select(
        *SERIES,
        "position",
        "ts",
        D2,
        *alias_columns(
            {
                "is_scored": all_not_null(model.features),
                PREDICTION: col(PREDICTION),
                "abs_residual_d2": residual,
                "anomaly_flag": threshold_flag(residual, threshold),
            }
        ),
    )
