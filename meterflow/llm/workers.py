"""Helpers for running NumPy code on bounded-size chunks in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterflow.llm.arrays import lengths_to_offsets, row_chunks, run_offsets
from meterflow.operators.groups import task_count

# Vectorized code uses tens of bytes per byte of text, and is fastest when that fits the CPU cache.
CHUNK_BYTES = 1 << 19


class CachedBroadcast:
    """A bounded-size object that is broadcast once and cached in each Python worker.

    Each worker deserializes it on first use, so its internal caches persist across tasks.
    """

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> Any:
        """Return this process's copy, deserializing it on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]


def sanitize_text(text_col: str) -> Column:
    """Prepare text for workers: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``CHUNK_BYTES`` from a string or binary array. No value is split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    for start, end in row_chunks(lengths_to_offsets(sizes), CHUNK_BYTES):
        yield values.slice(start, end - start)


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``input_col``.

    Only ``input_col`` is sent to Python. Other columns pass through, and existing columns with the
    same names as the new ones are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))
    broadcast_compute = CachedBroadcast(df.sparkSession, compute)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                columns = zip(broadcast_compute.get()(chunk), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    struct_col = arrow_udf(compute_batches, output_schema)(input_col)
    return df.withColumns({name: struct_col[name] for name in output_schema.names})


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by ``keys`` so that no group spans a batch boundary.

    The caller must ensure that group sizes are bounded.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        if batch.num_rows:
            last_group_start = int(group_offsets(batch, *keys)[-2])
            pending = batch.slice(last_group_start)
            if last_group_start:
                yield batch.slice(0, last_group_start)
    if pending is not None:
        yield pending


def group_offsets(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the offsets of the groups of consecutive rows with equal ``keys``."""
    return run_offsets(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, for compute-intensive work.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    return df.repartition(task_count(df.sparkSession), *keys)
