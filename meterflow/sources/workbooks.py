"""Discovery, validation and parsing of delivered five-sheet workbooks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    regexp_extract,
    size,
    struct,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from meterflow.functions import text
from meterflow.sources import files, xlsx
from meterflow.sources.headers import HeaderMap, get_cell_by_header
from meterflow.sources.schemas import VALUE_COLUMNS
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import read_table

# Reader options and schema for loading workbooks with Spark's ``binaryFile`` source.
FILE_OPTIONS = {"pathGlobFilter": "*.xlsx", "recursiveFileLookup": "true"}
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class Delivery:
    """Decoded workbooks.

    Attributes:
        verdicts: one validation result per workbook, with its ``status`` and all issues found.
        rows: the typed sheet rows of the workbooks whose status is ``ok``.
    """

    verdicts: DataFrame
    rows: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """The workbooks that failed validation, with their rejection ``reason``."""
        rejected_df = self.verdicts.filter(col("status") != "ok").withColumnRenamed(
            "status", "reason"
        )
        return rejected_df.drop("n_rows", "n_missing_columns")


def read_workbooks(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read the ``workbooks`` table, or the .xlsx files under ``landing_dir`` in the same schema."""
    if landing_dir is None:
        return read_table(spark, data_dir, "workbooks")
    if not files.exists(spark, landing_dir):
        raise FileNotFoundError(f"There is no workbooks folder at {landing_dir}")
    return from_binary_files(
        spark.read.format("binaryFile").options(**FILE_OPTIONS).load(landing_dir)
    )


def from_binary_files(files_df: DataFrame) -> DataFrame:
    """Convert files to workbook rows, parsing IDs from paths like ``area=3/series=17/march.xlsx``.

    If missing from the path, the series ID defaults to the workbook ID and the area ID to the
    series ID.
    """

    def extract_path_id(name: str) -> Column:
        return regexp_extract("path", f"/{name}=([0-9]+)/", 1).try_cast("bigint")

    workbook_id = xxhash64("path")
    series_id = coalesce(extract_path_id("series"), workbook_id)
    mtime_since_epoch = unix_micros("modificationTime") * expr("INTERVAL 1 MICROSECOND")
    return files_df.select(
        workbook_id.alias("workbook_id"),
        series_id.alias("series_id"),
        coalesce(extract_path_id("area"), series_id).alias("area_id"),
        col("path").alias("file_path"),
        col("content").alias("file_bytes"),
        (lit("1970-01-01").cast("timestamp_ntz") + mtime_since_epoch).alias(
            "received_at"
        ),
    )


def decode(workbooks_df: DataFrame, header_map: HeaderMap) -> Delivery:
    """Parse each workbook once, validate it as a whole, and extract typed rows from valid ones."""
    sheet = col("sheet_name")
    cells_df = materialize(
        xlsx.parse_workbooks(workbooks_df, header_map.sources), "cells"
    )
    layouts_df = materialize(
        cells_df.filter(col("row_no") == 1).select(
            "workbook_id",
            sheet,
            header_map.source_name(sheet).alias("source_name"),
            header_map.layout(sheet, col("texts")).alias("_layout"),
        ),
        "layouts",
    )
    parsed_df = _parse_rows(
        cells_df.filter(col("row_no") > 1).join(
            layouts_df, ["workbook_id", "sheet_name"]
        )
    )
    summary_df = (
        workbooks_df.drop("file_bytes")
        .join(cells_df.select("workbook_id", "damage").dropna(), "workbook_id", "left")
        .join(_aggregate_layouts(layouts_df), "workbook_id", "left")
        .join(_aggregate_row_stats(parsed_df), "workbook_id", "left")
    )
    validation_df = materialize(_validate_workbooks(summary_df, header_map), "verdicts")
    valid_workbooks_df = validation_df.filter(col("status") == "ok")
    valid_rows_df = parsed_df.join(valid_workbooks_df, "workbook_id").select(
        "workbook_id",
        "source_name",
        "row_no",
        "series_id",
        "area_id",
        "ts",
        *VALUE_COLUMNS,
        "received_at",
    )
    return Delivery(validation_df, valid_rows_df)


def _parse_rows(df: DataFrame) -> DataFrame:
    def get_number(name: str) -> Column:
        return get_cell_by_header(name, col("_layout"), col("numbers"))

    ts_text = get_cell_by_header("ts", col("_layout"), col("texts"))
    ts = coalesce(
        text.serial_to_timestamp(get_number("ts")),
        text.parse_timestamp(ts_text, text.FULL_TIMESTAMP_PATTERN),
    )
    has_raw_ts = get_number("ts").isNotNull() | ts_text.isNotNull()
    value_exprs = {
        name: (
            text.to_exact_int(get_number(name)) if dtype == "int" else get_number(name)
        )
        for name, dtype in VALUE_COLUMNS.items()
    }
    parsed_df = df.withColumns(
        {"ts": ts, "_bad_time": has_raw_ts & ts.isNull(), **value_exprs}
    )
    return parsed_df.drop("texts", "numbers", "damage", "_layout")


def _aggregate_layouts(layouts_df: DataFrame) -> DataFrame:
    """Build a map of sheet name to layout for the expected sheets present in each workbook."""
    layouts_by_sheet = map_from_entries(collect_list(struct("sheet_name", "_layout")))
    return layouts_df.groupBy("workbook_id").agg(layouts_by_sheet.alias("_layouts"))


def _aggregate_row_stats(parsed_df: DataFrame) -> DataFrame:
    sheet_stats_df = parsed_df.groupBy("workbook_id", "sheet_name").agg(
        count("*").alias("n_rows"),
        F.min(when(col("_bad_time"), col("row_no"))).alias("row_no"),
    )
    first_bad_row = F.min(
        when(col("row_no").isNotNull(), struct("sheet_name", "row_no"))
    )
    return sheet_stats_df.groupBy("workbook_id").agg(
        F.sum("n_rows").alias("n_rows"), first_bad_row.alias("first_bad_time")
    )


def _validate_workbooks(summary_df: DataFrame, header_map: HeaderMap) -> DataFrame:
    def get_layout(sheet: str) -> Column:
        return try_element_at("_layouts", lit(sheet))

    missing_sheets = [
        when(get_layout(sheet).isNull(), sheet) for sheet in header_map.sources
    ]
    missing_columns = [
        when(
            array_position(get_layout(sheet), name) == 0,
            struct(lit(sheet).alias("sheet_name"), lit(name).alias("column_name")),
        )
        for sheet, _, _, name in header_map.headers
    ]
    status = (
        when(col("damage").isNotNull(), "unreadable")
        .when(size("missing_sheets") > 0, "missing_sheet")
        .when(array_contains("missing_columns.column_name", "ts"), "missing_timestamp")
        .when(col("first_bad_time").isNotNull(), "bad_timestamp")
        .otherwise("ok")
    )
    is_readable = col("damage").isNull()
    is_valid = col("status") == "ok"
    return (
        summary_df.withColumns(
            {
                "missing_sheets": when(
                    is_readable, array_compact(array(*missing_sheets))
                ),
                "missing_columns": when(
                    is_readable, array_compact(array(*missing_columns))
                ),
            }
        )
        .withColumn("status", status)
        .withColumns(
            {
                "n_rows": when(is_valid, coalesce("n_rows", lit(0))),
                "n_missing_columns": when(
                    is_valid, size("missing_columns").cast("bigint")
                ),
            }
        )
        .drop("_layouts")
    )
