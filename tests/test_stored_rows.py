"""Tests that jobs do not write unused copies of feature data."""

import pytest
from pyspark.sql import DataFrameWriter

from meterflow import catalog
from meterflow.models.ensembles import ForestSettings

JOBS = catalog.discover_jobs()


@pytest.fixture
def copies(spark, monkeypatch):
    """Capture every table written during the test that contains a weather feature."""
    written_tables = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        if "temp_d2" in writer._df.columns:
            written_tables.append(spark.read.parquet(path).toArrow())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_tables


def test_alert_review_writes_features_only_for_test_rows(spark, fleet, copies):
    JOBS["forest_alert_review"](spark, fleet, forest=ForestSettings(1))
    scored_pdf = next(
        table for table in copies if "pred_gt" in table.column_names
    ).to_pandas()
    assert set(scored_pdf.split) == {"train", "test"}
    assert (scored_pdf.temp_d2.notna() == (scored_pdf.split == "test")).all()


def test_scoring_stream_input_excludes_unused_columns(spark, fleet, copies):
    JOBS["stream_forecast_scoring"](spark, fleet, forest=ForestSettings(1))
    prepared, stream_input = copies
    assert len(stream_input) == len(prepared)
    assert not {"consumption_gt", "plaus_d2_15m", "check_id"} & set(
        stream_input.column_names
    )
