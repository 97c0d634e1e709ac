"""Streaming upsert jobs that keep tables up to date regardless of row arrival order.

Corrections arrive weeks late and must not be dropped, so these queries have no watermark.
Per-reading state lives in date-partitioned tables rather than Spark's state store, and each
micro-batch rewrites only the affected partitions. Duplicates are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
)

from meterflow.functions.clock import month_start, reading_date
from meterflow.functions.errors import error
from meterflow.functions.values import alias_columns, ratio
from meterflow.operators import alignment
from meterflow.operators.groups import union_all
from meterflow.operators.reports import latest_per_group
from meterflow.plans.inputs import AREA, SERIES
from meterflow.session import run_concurrently
from meterflow.settings import CONSUMPTION_COLUMNS, D2, D3, FROZEN_THRESHOLD, SETTLED
from meterflow.sources import feed, workbooks
from meterflow.sources.headers import HeaderMap
from meterflow.sources.outputs import Output, Table, collect_distinct_dates
from meterflow.sources.schemas import PV, TARGET
from meterflow.sources.scratch import materialize
from meterflow.streaming.runner import (
    TriggerSettings,
    read_table_stream,
    run_foreach_batch,
)

_SERIES_TIME_KEY = [*SERIES, "ts"]
_AREA_TIME_KEY = [*AREA, "ts"]


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    threshold: float = FROZEN_THRESHOLD,
) -> DataFrame:
    """Maintain daily data quality metrics per area: row counts, nulls, zeros and large deltas.

    Upserts the changed days into ``daily_quality``.
    """
    sink = Output(spark, output)
    abs_delta = F.abs(col(D3) - col(D2))
    day_start = col("ts").cast("date").cast("timestamp_ntz").alias("ts")
    readings_df = read_table_stream(spark, data_dir, "consumption", pace).filter(
        col("ts").isNotNull()
    )
    metrics = {
        "n_rows": count("*"),
        "n_unsettled": count_if(col(SETTLED).isNull()),
        "n_missing_d2": count_if(col(D2).isNull()),
        "n_zero_d2": count_if(col(D2) == 0),
        "n_zero_d3": count_if(col(D3) == 0),
        "n_large_delta": count_if(abs_delta > threshold),
        "mean_abs_delta": avg(abs_delta),
        "max_abs_delta": F.max(abs_delta),
    }
    daily_df = readings_df.groupBy(*AREA, day_start).agg(*alias_columns(metrics))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.table("daily_quality").upsert(batch_df, _AREA_TIME_KEY, batch_id)

    run_foreach_batch(
        sink, pace, "daily_quality", daily_df, upsert_batch, mode="update"
    )
    return sink.read("daily_quality").select(*AREA, reading_date(), *metrics)


def stream_snapshot_assembly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Pivot feed messages into one row per series and quarter hour, with each snapshot's error.

    Uses the latest message per stage, regardless of arrival order. Stores deduplicated valid
    messages in ``messages``, upserts into ``snapshots`` and quarantines invalid messages in
    ``invalid_messages``.
    """
    sink = Output(spark, output)
    message_stats = {"n_messages": count("*"), "last_sent_at": F.max("sent_at")}
    stage_values = {
        column: col(f"{stage}.kwh") for stage, column in feed.STAGE_COLUMNS.items()
    }
    errors = {"error_d2": error(D2), "error_d3": error(D3)}

    def assemble_snapshots(batch_df: DataFrame, batch_id: int) -> None:
        messages_table = sink.table("messages")
        valid_df = feed.valid_messages(batch_df)
        messages_df = materialize(
            messages_table.read_beside(valid_df).unionByName(valid_df).distinct(),
            "messages",
        )
        latest_df = messages_df.groupBy(*_SERIES_TIME_KEY).agg(
            *feed.latest_message_aggregates(), *alias_columns(message_stats)
        )
        snapshots_df = latest_df.withColumns(stage_values).select(
            *_SERIES_TIME_KEY, *stage_values, *alias_columns(errors), *message_stats
        )
        # Write order doesn't matter: a replay sees the same messages whichever writes completed.
        run_concurrently(
            spark,
            [
                lambda: messages_table.replace_dates(messages_df, batch_id),
                lambda: sink.table("snapshots").replace_dates(snapshots_df, batch_id),
                lambda: feed.quarantine_invalid_messages(
                    sink.table("invalid_messages"), batch_df, batch_id
                ),
            ],
        )

    run_foreach_batch(
        sink,
        pace,
        "snapshots",
        read_table_stream(spark, data_dir, "snapshot_feed", pace),
        assemble_snapshots,
    )
    return sink.read("snapshots")


def stream_workbook_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    inbox: str | None = None,
) -> DataFrame:
    """Ingest workbooks, keeping the last received consumption row per series and timestamp.

    Streams the ``workbooks`` table, or the .xlsx files under ``inbox``. Upserts into
    ``workbook_consumption`` and appends malformed files to ``rejected_workbooks``.
    """
    sink = Output(spark, output)
    header_map = HeaderMap.read(spark, data_dir)
    columns = [*_SERIES_TIME_KEY, "workbook_id", "row_no", *CONSUMPTION_COLUMNS]
    if inbox is None:
        workbooks_df = read_table_stream(spark, data_dir, "workbooks", pace)
    else:
        reader = pace.reader(spark).format("binaryFile").schema(workbooks.FILE_SCHEMA)
        workbooks_df = workbooks.from_binary_files(
            reader.options(**workbooks.FILE_OPTIONS).load(inbox)
        )

    def merge_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        order_by = ["received_at", "workbook_id", "row_no"]
        return latest_per_group(
            existing_df.unionByName(new_df), _SERIES_TIME_KEY, order_by
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = workbooks.decode(batch_df, header_map)
        is_reading = (col("source_name") == TARGET.name) & col("ts").isNotNull()
        readings_df = decoded.rows.filter(is_reading).select(*columns, "received_at")
        sink.table("rejected_workbooks").append(decoded.rejected, batch_id)
        consumption_table = sink.table("workbook_consumption")
        consumption_table.merge(
            materialize(readings_df, "readings"), merge_latest, batch_id
        )

    run_foreach_batch(sink, pace, "workbook_consumption", workbooks_df, upsert_batch)
    return sink.read("workbook_consumption").select(*columns)


def stream_pv_grid(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Resample each area's PV readings to a 15-minute grid, handling late and duplicate rows.

    ``pv_totals`` stores the sum and count of the values at each timestamp. When a mean changes, the
    span between its neighbouring timestamps is resampled and upserted into ``pv_grid``.
    """
    sink = Output(spark, output)
    value_columns = list(PV.values)
    counts = {
        f"n_{name}": col(name).isNotNull().cast("bigint") for name in value_columns
    }
    means = {name: ratio(col(name), col(f"n_{name}")) for name in value_columns}

    def aggregate_totals(*dfs: DataFrame) -> DataFrame:
        sums = {name: F.sum(name) for name in [*value_columns, *counts]}
        return union_all(dfs).groupBy(*_AREA_TIME_KEY).agg(*alias_columns(sums))

    def resample_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            aggregate_totals(batch_df.withColumns(counts)), "changed-times"
        )
        totals_table = sink.table("pv_totals")
        totals_table.merge(updates_df, aggregate_totals, batch_id)
        bounds_df = _update_daily_time_bounds(
            sink.table("pv_landmarks"), updates_df, batch_id
        )
        span_timestamps = explode(array("span_start", "ts", "span_end")).alias("ts")
        affected_dates = collect_distinct_dates(
            alignment.find_affected_spans(bounds_df, updates_df, AREA).select(
                span_timestamps
            )
        )
        means_df = totals_table.read(affected_dates).select(
            *_AREA_TIME_KEY, *alias_columns(means)
        )
        resampled_df = materialize(
            alignment.regrid_around(means_df, updates_df, AREA, value_columns), "ticks"
        )
        sink.table("pv_grid").upsert(resampled_df, _AREA_TIME_KEY, batch_id)

    readings_df = read_table_stream(spark, data_dir, PV.table, pace).filter(
        col("ts").isNotNull()
    )
    run_foreach_batch(sink, pace, "pv_grid", readings_df, resample_batch)
    return sink.read("pv_grid")


def _update_daily_time_bounds(
    table: Table, updates_df: DataFrame, batch_id: int
) -> DataFrame:
    """Update each area's daily min and max timestamps, used to find neighbours without a scan."""
    timestamps_df = updates_df.select(*_AREA_TIME_KEY)
    if table.exists():
        months = [
            row[0] for row in timestamps_df.select(month_start()).distinct().collect()
        ]
        timestamps_df = timestamps_df.unionByName(table.read(months))
    min_max_ts = array_distinct(array(F.min("ts"), F.max("ts")))
    daily_df = timestamps_df.groupBy(*AREA, reading_date()).agg(
        min_max_ts.alias("_ends")
    )
    bounds_df = daily_df.select(
        *AREA, explode("_ends").alias("ts"), month_start("reading_date")
    )
    table.replace_parts(bounds_df, "month_start", batch_id)
    return table.read()
