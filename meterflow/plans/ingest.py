"""Jobs that ingest .xlsx workbooks and sheets exported as text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.operators.datasets import SourceKeys, prepare_dataset
from meterflow.operators.features import DERIVED_COLUMNS
from meterflow.settings import STUDY_YEAR
from meterflow.sources import sheets
from meterflow.sources.headers import HeaderMap
from meterflow.sources.outputs import Output
from meterflow.sources.schemas import SOURCES, VALUE_COLUMNS, Source
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import read_table
from meterflow.sources.workbooks import Delivery, decode, read_workbooks

_WORKBOOK_KEYS = SourceKeys(
    series=("workbook_id",),
    area=("workbook_id",),
    row_ids=("target_row", "plaus_row", "smart_row"),
)


def workbook_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Validate each workbook's readability, sheets, headers and timestamps before ingestion.

    Writes ``validation_report``, listing missing sheets and columns and the first bad timestamp.
    Workbooks are read from the ``workbooks`` table, or from the .xlsx files under ``inbox``.
    """
    validation_df = _load_delivery(spark, data_dir, inbox).verdicts
    report_df = Output(spark, output).save("validation_report", validation_df)
    return report_df.select(
        "workbook_id", "series_id", "status", "n_rows", "n_missing_columns"
    )


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load five-sheet workbooks into five typed tables and quarantine invalid files.

    Each workbook is either loaded in full or recorded in ``rejected_workbooks`` with a reason.
    Returns the union of the five saved tables. A rerun overwrites them.
    """
    delivery = _load_delivery(spark, data_dir, inbox)
    store = Output(spark, output)
    store.save("rejected_workbooks", delivery.rejected)
    id_columns = ["workbook_id", "source_name", "row_no", "series_id", "area_id"]
    return _write_by_source(delivery.rows, id_columns, store)


def workbook_to_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STUDY_YEAR,
    inbox: str | None = None,
) -> DataFrame:
    """Build the modelling table directly from raw workbooks.

    Each workbook's five sheets are resampled and joined independently of other workbooks. Writes
    ``dataset`` and ``rejected_workbooks``.
    """
    delivery = _load_delivery(spark, data_dir, inbox)
    store = Output(spark, output)
    store.save("rejected_workbooks", delivery.rejected)
    return store.save("dataset", prepare_workbooks(delivery.rows, year))


def sheet_rows_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse sheets exported as text into five typed tables.

    Every distinct data row is written either to one of these tables or, with a reason, to
    ``quarantined_rows``. Returns the union of the five saved tables.
    """
    store = Output(spark, output)
    header_map = HeaderMap.read(spark, data_dir)
    raw_df = read_table(spark, data_dir, "sheet_rows")
    parsed_df = materialize(sheets.parse_rows(raw_df, header_map), "typed-rows")
    id_columns = ["sheet_id", "row_no", "series_id", "source_name"]
    is_valid = col("reason").isNull()
    store.save(
        "quarantined_rows",
        parsed_df.filter(~is_valid).select(*id_columns, "raw_text", "reason"),
    )
    return _write_by_source(parsed_df.filter(is_valid), id_columns, store)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each text sheet's raw headers to canonical column names and report unmapped headers."""
    header_map = HeaderMap.read(spark, data_dir)
    return sheets.map_headers(read_table(spark, data_dir, "sheet_rows"), header_map)


def parse_timestamps(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the timestamp column of text sheets, distinguishing missing from malformed values.

    With ``strict``, a malformed value fails the job with an error naming its sheet and row.
    """
    return sheets.parse_time_cells(read_table(spark, data_dir, "sheet_rows"), strict)


def prepare_workbooks(df: DataFrame, year: int = STUDY_YEAR) -> DataFrame:
    """Build the modelling table from decoded rows, treating each workbook as a series and area."""
    materialized_df = materialize(df.drop("area_id", "received_at"), "workbook-rows")

    def select_source_rows(source: Source) -> DataFrame:
        row_id = col("row_no").alias(f"{source.name}_row")
        source_df = materialized_df.filter(col("source_name") == source.name)
        return source_df.select(
            "workbook_id", "series_id", row_id, "ts", *source.values
        )

    prepared_df = prepare_dataset(
        {source.name: select_source_rows(source) for source in SOURCES},
        year,
        _WORKBOOK_KEYS,
    )
    return prepared_df.select(
        "workbook_id", "position", "series_id", "ts", *VALUE_COLUMNS, *DERIVED_COLUMNS
    )


def _load_delivery(spark: SparkSession, data_dir: str, inbox: str | None) -> Delivery:
    return decode(
        read_workbooks(spark, data_dir, inbox), HeaderMap.read(spark, data_dir)
    )


def _write_by_source(df: DataFrame, ids: Sequence[str], store: Output) -> DataFrame:
    def select_source_rows(source: Source) -> DataFrame:
        return df.filter(col("source_name") == source.name).select(
            *ids, "ts", *source.values
        )

    store.save_all({source.table: select_source_rows(source) for source in SOURCES})
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, (store.read(source.table) for source in SOURCES))
