"""The snapshot feed: individual D+2, D+3 and settled values, one per message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct, trim, when

from meterflow.settings import D2, D3, SETTLED
from meterflow.sources.outputs import Label, Table

# Maps each message stage to its target column.
STAGE_COLUMNS = {"d2": D2, "d3": D3, "gt": SETTLED}

# Struct stored for the latest message. Field order determines sort precedence.
MESSAGE_TYPE = "struct<sent_at: timestamp_ntz, message_id: bigint, kwh: double>"


def _normalized_stage() -> Column:
    return lower(trim("stage"))


def _rejection_reason() -> Column:
    return (
        when(col("series_id").isNull(), "missing_series")
        .when(col("ts").isNull(), "missing_timestamp")
        .when(
            _normalized_stage().isNull() | ~_normalized_stage().isin(*STAGE_COLUMNS),
            "unknown_stage",
        )
        .when(col("kwh").isNull(), "missing_value")
    )


def valid_messages(feed_df: DataFrame) -> DataFrame:
    """Return the valid messages, with ``stage`` trimmed and lowercased."""
    return feed_df.filter(_rejection_reason().isNull()).withColumn(
        "stage", _normalized_stage()
    )


def invalid_messages(feed_df: DataFrame) -> DataFrame:
    """Return the deduplicated invalid messages with their rejection ``reason``."""
    invalid_df = feed_df.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )
    return invalid_df.distinct()


def quarantine_invalid_messages(
    table: Table, feed_df: DataFrame, label: Label = None
) -> None:
    """Append the invalid messages that are not already in ``table``."""
    invalid_df = invalid_messages(feed_df)
    if table.exists():
        # IDs increase over time, so a range filter lets the scan skip most of the table.
        min_id, max_id = invalid_df.agg(
            F.min("message_id"), F.max("message_id")
        ).first()
        existing_df = table.read().filter(
            col("message_id").between(lit(min_id), lit(max_id))
        )
        invalid_df = invalid_df.join(existing_df, "message_id", "anti").select(
            invalid_df.columns
        )
    table.append(invalid_df, label)


def latest_message_aggregates() -> list[Column]:
    """Return one aggregate per stage that selects its latest message, aliased to the stage name.

    Using ``max`` makes the result independent of arrival order and duplicates.
    """
    message = struct("sent_at", "message_id", "kwh")
    return [
        F.max(when(col("stage") == stage, message)).alias(stage)
        for stage in STAGE_COLUMNS
    ]
