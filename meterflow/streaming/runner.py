"""Helpers for reading tables as streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from meterflow.sources import files
from meterflow.sources.outputs import Output
from meterflow.sources.schemas import TABLES, to_ddl
from meterflow.sources.scratch import materialize, scratch_scope
from meterflow.sources.tables import conform_to_schema, read_table, table_path

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger, batch size and state partitioning settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per micro-batch; defaults to all available files.
        interval: processing-time trigger interval, such as ``"5 minutes"``; by default the job
            processes the available data and stops.
        series_buckets: number of hash buckets for per-series state. A batch rewrites only the
            buckets that contain its series. The number is fixed by a job's first run.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    series_buckets: int = 64

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with ``maxFilesPerTrigger`` set, if configured."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query and block until it terminates or the caller is interrupted."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, pace: TriggerSettings
) -> DataFrame:
    """Read a table as a stream, after validating any existing files against its declared schema."""
    try:
        read_table(spark, data_dir, table)
    except AnalysisException as error:
        if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
            raise
    path = table_path(data_dir, table)
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return conform_to_schema(
        pace.reader(spark).schema(to_ddl(TABLES[table])).parquet(path), table
    )


def run_foreach_batch(
    output: Output,
    pace: TriggerSettings,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and its ID, checkpointing under ``output``.

    Spark replays an uncommitted batch with the same ID, so a handler that tags its writes with
    that ID gets exactly-once semantics. Each batch is materialized to avoid recomputation, and its
    intermediate tables are removed afterwards. If no batch has been committed yet, the handler is
    called with an empty batch with ID -1 so that the job's tables are still created.
    """
    spark = output.spark
    checkpoint_path = _checkpoint_path(output, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(materialize(batch_df, "batch", spark), batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    pace.run(writer.option("checkpointLocation", checkpoint_path))
    if not files.list_names(spark, f"{checkpoint_path}/commits"):
        process_batch(spark.createDataFrame([], stream_df.schema).limit(0), -1)


def append_to_parquet(
    stream_df: DataFrame, output: Output, name: str, pace: TriggerSettings
) -> DataFrame:
    """Write a stream to Spark's exactly-once Parquet sink and return the sink's full contents."""
    writer = stream_df.writeStream.format("parquet").options(
        path=output.path(name), checkpointLocation=_checkpoint_path(output, name)
    )
    pace.run(writer)
    return output.spark.read.schema(stream_df.schema).parquet(output.path(name))


def _checkpoint_path(output: Output, name: str) -> str:
    return output.path(f"_checkpoints/{name}")
