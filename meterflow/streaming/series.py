"""Stateful per-series streaming jobs: lag features, rolling z-scores and persistent alerts.

The backlog is processed in ``reading_id`` order, regardless of file layout or batch size. A reading
is accepted if its timestamp is later than all previous timestamps in its series. Readings with a
late, duplicate or null timestamp are quarantined in a ``..._set_aside`` table, so emitted rows
never change. ``out_of_order`` readings, which arrive after their series has accepted a higher ID,
are quarantined too.

Spark's keyed state would send a series' entire micro-batch to one Python task. These jobs instead
store the last few rows of each series in a state table and prepend them to the next batch. This
lets them reuse the batch operators unchanged, in the JVM, and still split a series with a large
backlog across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lag,
    lead,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from meterflow.functions.values import is_set, alias_columns
from meterflow.operators.detectors import flag_zscore
from meterflow.operators.features import (
    add_history_features,
    history_names,
    max_lookback_rows,
    snapshot_residuals,
)
from meterflow.operators.groups import Groups
from meterflow.operators.timeline import POSITION, SIZE, Timeline, order_groups
from meterflow.plans.inputs import READING, SERIES
from meterflow.settings import D2, D3, FROZEN_THRESHOLD, DetectorSettings
from meterflow.sources.outputs import Output, VersionedFolder
from meterflow.sources.scratch import materialize
from meterflow.streaming.runner import (
    TriggerSettings,
    read_table_stream,
    run_foreach_batch,
)

# Marks the rows to emit. Initially true only for rows from the current batch.
_SHOULD_EMIT = "_due"
_BUCKET = "series_bucket"
_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1


def stream_lag_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Compute the boosted model's history features for readings as they arrive.

    Appends to ``lag_features``.
    """
    stream_df = _read_backlog(spark, data_dir).select(*READING, D2)
    return _run_stateful_series_stream(
        stream_df,
        Output(spark, output),
        "lag_features",
        pace,
        step=lambda series: add_history_features(series, [D2]),
        memory=max_lookback_rows(),
        columns=[*stream_df.columns, *history_names([D2])],
    )


def stream_zscore_flags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    estimate: str = D3,
    detector: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Run the rolling z-score detector on each series as readings arrive.

    Appends to ``zscore_flags``.
    """
    residual = snapshot_residuals(estimate)["residual_d2"].alias("residual_d2")
    stream_df = _read_backlog(spark, data_dir).select(*READING, residual)
    return _run_stateful_series_stream(
        stream_df,
        Output(spark, output),
        "zscore_flags",
        pace,
        step=lambda series: flag_zscore(series, "residual_d2", detector),
        memory=detector.window - 1,
        columns=[*stream_df.columns, "z", "anomaly_z"],
    )


def stream_persistent_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    estimate: str = D3,
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Emit alerts for runs of consecutive readings whose residuals exceed a frozen threshold.

    Appends to ``persistent_alerts``. The first flag of a run is held until the next reading
    confirms it, so an isolated flag never raises an alert.
    """
    stream_df = _read_backlog(spark, data_dir).select(
        *READING,
        *alias_columns(
            {
                "abs_residual_d2": snapshot_residuals(estimate)["abs_residual_d2"],
                "run_start_ts": lit(None).cast("timestamp_ntz"),
                "run_position": lit(None).cast("bigint"),
                "confirmed_by": lit(None).cast("bigint"),
            }
        ),
    )
    return _run_stateful_series_stream(
        stream_df,
        Output(spark, output),
        "persistent_alerts",
        pace,
        step=lambda series: _confirm_runs(
            series, is_set(col("abs_residual_d2") > threshold)
        ),
        memory=1,
        columns=stream_df.columns,
    )


def _read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pending files in one micro-batch, since file order doesn't imply reading order."""
    return read_table_stream(spark, data_dir, "consumption", TriggerSettings())


def _run_stateful_series_stream(
    stream_df: DataFrame,
    output: Output,
    name: str,
    pace: TriggerSettings,
    step: Callable[[Timeline], Timeline],
    memory: int,
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``step`` to the accepted readings and append ``columns`` to the table ``name``.

    The last ``memory`` rows that ``step`` returns for each series are saved as state and prepended
    to its input in the next batch.
    """

    def process_batch(
        batch_df: DataFrame, batch_label: list[int], n_buckets: int
    ) -> None:
        state_table = output.table(f"{name}_tails")
        if state_table.exists() and state_table.label >= batch_label:
            return
        bucket = pmod(xxhash64(*SERIES), lit(n_buckets)).alias(_BUCKET)
        input_df = batch_df.withColumn(_SHOULD_EMIT, lit(True))
        if state_table.exists():
            affected_buckets = [
                row[_BUCKET] for row in batch_df.select(bucket).distinct().collect()
            ]
            input_df = input_df.unionByName(
                state_table.read(affected_buckets).withColumn(_SHOULD_EMIT, lit(False))
            )
        accepted_df, rejected_df = _split_accepted_and_rejected(input_df)
        is_tail = col(POSITION) >= col(SIZE) - memory
        timeline = step(_build_series_timeline(accepted_df, ["ts"])).with_columns(
            {"_tail": is_tail}
        )
        result_df = materialize(timeline.rows, "advanced")
        output.table(f"{name}_set_aside").append(rejected_df, batch_label)
        output.table(name).append(
            result_df.filter(_SHOULD_EMIT).select(*columns), batch_label
        )
        # Update the state last so that a replay of a failed batch starts from the same state.
        state_table.replace_parts(
            result_df.filter("_tail").select(*batch_df.columns, bucket),
            _BUCKET,
            batch_label,
        )

    def process_backlog(backlog_df: DataFrame, batch_id: int) -> None:
        # The ID boundaries are approximate, so persist them to keep replays deterministic.
        batch_plan = VersionedFolder(
            output.spark, output.path(f"_checkpoints/{name}_cuts")
        )
        if not batch_plan.is_at(batch_id):
            n_buckets = batch_plan.note.get("buckets", pace.series_buckets)
            batch_plan.publish(
                label=batch_id,
                cuts=_batch_id_boundaries(backlog_df, pace),
                buckets=n_buckets,
            )
        boundaries = batch_plan.note["cuts"]
        id_ranges = zip(
            [_LEAST_ID, *(boundary + 1 for boundary in boundaries)],
            [*boundaries, _GREATEST_ID],
        )
        for sub_batch_id, (min_id, max_id) in enumerate(id_ranges):
            batch_df = backlog_df.filter(
                col("reading_id").between(min_id, max_id)
            ).drop("_file")
            process_batch(
                batch_df, [batch_id, sub_batch_id], batch_plan.note["buckets"]
            )

    run_foreach_batch(
        output,
        pace,
        name,
        stream_df.withColumn("_file", input_file_name()),
        process_backlog,
    )
    return output.read(name)


def _batch_id_boundaries(backlog_df: DataFrame, pace: TriggerSettings) -> list[int]:
    """Return inclusive upper ID bounds for batches of about ``files_per_batch`` files' rows."""
    if not pace.files_per_batch:
        return []
    n_batches = -(
        -backlog_df.select("_file").distinct().count() // pace.files_per_batch
    )
    if n_batches < 2:
        return []
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = backlog_df.agg(percentile_approx("reading_id", quantiles)).first()[0]
    return sorted(set(boundaries) - {_GREATEST_ID})


def _build_series_timeline(
    materialized_df: DataFrame, order_by: Sequence[str]
) -> Timeline:
    """Sort each series, scaling the task count with the row count to keep task size bounded."""
    return order_groups(
        Groups.of(materialized_df, SERIES).spread(materialized_df.count()), order_by
    )


def _split_accepted_and_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows that advance their series' event time and rejected rows with a reason."""
    ts = col("ts")
    latest_ts = col("_latest")
    is_new = col(_SHOULD_EMIT)
    is_out_of_order = is_new & is_set(col("reading_id") < col("_last_id"))
    reason = (
        when(ts.isNull(), "timeless")
        .when(is_out_of_order, "out_of_order")
        .when(ts == latest_ts, "repeated")
        .when(ts < latest_ts, "late")
    )
    arrivals = _build_series_timeline(df, [_SHOULD_EMIT, "reading_id"])
    arrivals = arrivals.attach({"_last_id": F.max(when(~is_new, col("reading_id")))})
    arrivals = arrivals.running("_latest", F.max, when(~is_out_of_order, ts)).rows
    classified_df = materialize(
        arrivals.select(*df.columns, reason.alias("reason")), "judged"
    )
    is_accepted = col("reason").isNull()
    rejected_df = classified_df.filter(~is_accepted).select(*READING, "reason")
    return classified_df.filter(is_accepted).drop("reason"), rejected_df


def _confirm_runs(series: Timeline, flag: Column) -> Timeline:
    """Add run metadata to flagged rows and mark newly confirmed rows for emission.

    A state row from an earlier batch keeps its run metadata, so runs continue across batches.
    """

    def mark_run_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
        confirming_id = lead(when(flag, col("reading_id"))).over(window)
        run = struct(
            coalesce("run_start_ts", "ts").alias("start"),
            (col(POSITION) - coalesce("run_position", lit(1))).alias("origin"),
            coalesce("confirmed_by", confirming_id).alias("confirmed_by"),
        )
        return df.withColumn(
            "_opened", when(flag & ~is_set(lag(flag).over(window)), run)
        )

    run = when(flag, coalesce("_opened", "_open_before"))
    return (
        series.slide(mark_run_starts, before=1, after=1)
        .running("_open_before", F.max, col("_opened"))
        .with_columns(
            {
                _SHOULD_EMIT: col("confirmed_by").isNull()
                & run["confirmed_by"].isNotNull(),
                "run_start_ts": run["start"],
                "run_position": col(POSITION) - run["origin"],
                "confirmed_by": run["confirmed_by"],
            }
        )
    )
