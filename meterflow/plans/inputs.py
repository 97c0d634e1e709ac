"""Input table loaders shared by most jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.models.study import Study
from meterflow.operators.alignment import filter_by_year
from meterflow.operators.datasets import (
    prepare_dataset,
    preparation_scope,
    filter_settled_rows,
)
from meterflow.operators.detectors import detect_consensus
from meterflow.operators.splits import split_timeline
from meterflow.operators.timeline import Timeline, build_timeline
from meterflow.settings import D3, STUDY_YEAR, TRAIN_SHARE, DetectorSettings
from meterflow.sources.outputs import Output, fingerprint
from meterflow.sources.tables import read_sources, read_table, source_files

SERIES = ("series_id",)
AREA = ("area_id",)
TIME_ORDER = ("ts", "reading_id")
READING = ("reading_id", "series_id", "ts")
PREPARED_ROW = ("series_id", "position", "ts")

STUDY_INPUT = "study_input"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all consumption rows, including duplicates and rows with a null timestamp."""
    return read_table(spark, data_dir, "consumption").drop("received_at")


def load_timestamped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the consumption rows with a non-null timestamp."""
    return load_readings(spark, data_dir).filter(col("ts").isNotNull())


def load_series_history(spark: SparkSession, data_dir: str) -> Timeline:
    """Load each series' full history in time order, including unsettled readings."""
    return build_timeline(
        load_timestamped_readings(spark, data_dir), SERIES, TIME_ORDER
    )


def load_settled_readings(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Load the readings for ``year`` that have a settled value."""
    return filter_settled_rows(filter_by_year(load_readings(spark, data_dir), year))


def load_split_series(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    train_share: float = TRAIN_SHARE,
) -> Timeline:
    """Load each series' settled readings for ``year`` with a chronological train/test split."""
    series = build_timeline(
        load_settled_readings(spark, data_dir, year), SERIES, TIME_ORDER
    )
    return split_timeline(series, train_share)


def load_flagged_series(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    estimate: str = D3,
    detector: DetectorSettings = DetectorSettings(),
) -> Timeline:
    """Load each series' test rows with the z-score, IQR and consensus flags."""
    return detect_consensus(
        load_split_series(spark, data_dir, year), estimate, detector
    )


def verdicts(spark: SparkSession, data_dir: str, year: int = STUDY_YEAR) -> DataFrame:
    """Load the plausibility verdicts for ``year``."""
    return filter_by_year(read_table(spark, data_dir, "plausibility"), year)


def prepare_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    year: int = STUDY_YEAR,
    train_share: float = TRAIN_SHARE,
    columns: Collection[str] = (),
) -> Study:
    """Build and materialize the modelling table from the five sources for a training job.

    Jobs with the same ``output`` reuse its ``study_input`` table until a source file changes.
    Without an ``output``, pass ``columns`` to shuffle and store only the columns the job reads.
    """
    sources = read_sources(spark, data_dir)
    store = Output(spark, output)
    cache_key = fingerprint(source_files(sources), year) if output else None

    def build_dataset() -> DataFrame:
        prepared_df = prepare_dataset(sources, year).drop("received_at")
        unused_columns = (
            set(prepared_df.columns).difference(columns)
            if columns and not output
            else ()
        )
        return prepared_df.drop(*unused_columns)

    with preparation_scope(spark):
        dataset_df = store.stage(STUDY_INPUT, cache_key, build_dataset)
    return Study(dataset_df, store, share=train_share, keeps_rows=bool(output))
