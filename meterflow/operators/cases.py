"""Analyst views: top-k rows, detector overlays, anomaly episodes and time windows around cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from meterflow.functions import clock
from meterflow.functions.values import alias_columns
from meterflow.operators.detectors import EXCLUSIVE_SETS, RAW_FLAGS, mark_runs
from meterflow.operators.groups import Groups
from meterflow.operators.reports import explode_rows, top
from meterflow.operators.timeline import Timeline
from meterflow.operators.validation import count_verdicts


def join_time_window(
    df: DataFrame, anchors_df: DataFrame, keys: Sequence[str], hours: int
) -> DataFrame:
    """Join each anchor to the rows with the same key within ``hours`` of its ``center_ts``.

    This is a binned range join. Bins are as wide as a window, so a window overlaps at most two.
    Joining on key and bin distributes a long series across tasks and compares each anchor only
    with nearby rows.
    """
    half_width = clock.hours_interval(hours)
    start = col("center_ts") - half_width
    end = col("center_ts") + half_width

    def time_bin(ts: Column) -> Column:
        return floor(clock.floor_tick(ts) / max(8 * hours, 1))

    windows_df = anchors_df.withColumn(
        "_slot", explode(sequence(time_bin(start), time_bin(end)))
    )
    joined_df = windows_df.join(
        df.withColumn("_slot", time_bin(col("ts"))), [*keys, "_slot"]
    )
    return joined_df.filter(col("ts").between(start, end)).drop("_slot")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    k: int,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Return each group's ``k`` rows with the largest non-null ``column``, with their ``rank``."""
    return top(
        df.filter(col(column).isNotNull()), keys, [desc(column), *tiebreak_cols], k
    )


def get_initial_window(groups: Groups, hours: int) -> DataFrame:
    """Return rows within ``hours`` of each group's first timestamp, with their mean ``abs_error``."""
    in_window = col("ts") <= col("_first_ts") + clock.hours_interval(hours)
    initial_window = groups.attach({"_first_ts": F.min("ts")}).map(
        lambda df: df.filter(in_window)
    )
    return initial_window.attach({"window_mae": avg("abs_error")}).rows.drop(
        "_first_ts"
    )


def build_detector_overlay(flagged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the absolute residuals each detector evaluated, with flagged values in ``marker``."""
    row_specs = [
        {"detector": lit(name), "_flag": col(flag)} for name, flag in RAW_FLAGS.items()
    ]
    curves_df = explode_rows(
        flagged_df, [*columns, "abs_residual_d2"], row_specs
    ).filter(col("_flag").isNotNull())
    marker = when(col("_flag"), col("abs_residual_d2"))
    return curves_df.select(
        "detector", *columns, "abs_residual_d2", marker.alias("marker")
    )


def summarise_first_cases(
    flagged_df: DataFrame, keys: Sequence[str], row_id: str, hours: int
) -> DataFrame:
    """Return the earliest row per group and overlap set, summarising the ``hours`` around it."""
    case_cols = ["ts", row_id, "abs_residual_d2"]
    row_specs = [
        {"set_name": lit(name), "_in": col(flag)}
        for name, flag in EXCLUSIVE_SETS.items()
    ]
    anchors_df = (
        explode_rows(flagged_df, [*keys, *case_cols], row_specs)
        .filter("_in")
        .groupBy(*keys, "set_name")
        .agg(F.min(struct(*case_cols)).alias("_first"))
        .select(*keys, "set_name", "_first.*")
        .withColumnRenamed("ts", "center_ts")
    )
    residuals_df = flagged_df.select(
        *keys, "ts", col("abs_residual_d2").alias("_nearby")
    )
    return (
        join_time_window(residuals_df, anchors_df, keys, hours)
        .groupBy(
            *keys, "set_name", row_id, col("center_ts").alias("ts"), "abs_residual_d2"
        )
        .agg(count("*").alias("window_rows"), avg("_nearby").alias("window_mean"))
    )


def summarise_episodes(
    flagged: Timeline, verdicts_df: DataFrame, row_id: str
) -> DataFrame:
    """Return one row per run of rows flagged by any cleaned detector, with verdict counts.

    A reading counts once, however many verdicts it has. ``missed_by_rules`` marks an episode in
    which the rules evaluated at least one reading and none failed.
    """
    keys = flagged.keys
    first_id_col = f"first_{row_id}"
    runs_df = mark_runs(flagged, col("any_anom")).rows.filter("any_anom")
    # Aggregate duplicate timestamps before joining the verdicts.
    per_timestamp_df = runs_df.groupBy(*keys, "run_start", "ts").agg(
        *alias_columns(
            {
                first_id_col: F.min(row_id),
                "n_rows": count("*"),
                "n_both": count_if("anomaly_both"),
                "peak_residual": F.max("abs_residual_d2"),
                "total_residual": F.sum("residual_d2"),
            }
        )
    )
    n_labelled, n_implausible = (
        F.sum(when(col(count_col) > 0, col("n_rows")).otherwise(0))
        for count_col in ("n_verdicts", "n_failed")
    )
    aggregates = {
        "start_ts": F.min("ts"),
        "end_ts": F.max("ts"),
        "n_rows": F.sum("n_rows"),
        "n_both": F.sum("n_both"),
        "peak_residual": F.max("peak_residual"),
        "total_residual": F.sum("total_residual"),
        "n_labelled": n_labelled,
        "n_implausible": n_implausible,
        "missed_by_rules": (n_labelled > 0) & (n_implausible == 0),
    }
    return (
        per_timestamp_df.join(count_verdicts(verdicts_df, keys), [*keys, "ts"], "left")
        .groupBy(*keys, "run_start")
        .agg(min_by(first_id_col, "ts").alias(first_id_col), *alias_columns(aggregates))
        .select(first_id_col, *keys, *aggregates)
    )
