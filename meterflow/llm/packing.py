"""Pack documents into training sequences using online sum-of-squares bin packing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterflow.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
    concat_ranges,
)
from meterflow.llm.pretokens import TOKEN_ID_DTYPE, PretokenCache
from meterflow.llm.texts import TextBatch
from meterflow.llm.vocabularies import ByteLevelTokenizer
from meterflow.llm.workers import CachedBroadcast, iter_chunks, sanitize_text, spread
from meterflow.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DOCS_PER_STREAM = 50_000

_PIECE_SCHEMA = "start long, length long, token_ids binary, doc_tokens long"
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared window counts per fill level.

    Only partially filled windows are counted. Keeping their fill levels diverse lets most later
    pieces fill a window exactly. Ties go to the highest fill level. If set, ``max_windows`` limits
    the number of windows opened.
    """

    def __init__(self, capacity: int, max_windows: int | None = None) -> None:
        self._capacity = capacity
        self._max_windows = max_windows
        self._counts = np.zeros(capacity + 1, np.int32)
        # Change in the sum of squares when a window leaves or reaches each fill level.
        self._unusable = np.iinfo(np.int32).max // 2
        self._leave = np.full(capacity + 1, self._unusable, np.int32)
        self._reach = np.ones(capacity + 1, np.int32)
        self._leave[0] = self._reach[capacity] = 0
        self._waiting: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    @property
    def room(self) -> int:
        """The maximum piece length that can still be placed without splitting."""
        if self._opened != self._max_windows:
            return self._capacity
        levels = np.flatnonzero(self._leave < self._unusable)
        return self._capacity - int(levels.min(initial=self._capacity))

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a window and return the window index and the offset within it."""
        if not 0 < length <= self.room:
            raise ValueError(f"a piece of {length} tokens doesn't fit {self.room}")
        max_level = self._capacity - length
        costs = self._leave[max_level::-1] + self._reach[: length - 1 : -1]
        level = max_level - int(costs.argmin())
        if level:
            window = self._waiting[level].pop()
            self._recount(level, -1)
        else:
            window, self._opened = self._opened, self._opened + 1
            if self._opened == self._max_windows:
                self._leave[0] = self._unusable
        if level < max_level:
            self._waiting[level + length].append(window)
            self._recount(level + length, 1)
        return window, level

    def place_parts(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Place a piece, splitting off parts to fill the largest gap until the remainder fits.

        Yields (start within the piece, length, window index, offset in the window) for each part.
        """
        start = 0
        while 0 < (gap := self.room) < length - start:
            yield start, gap, *self.place(gap)
            start += gap
        yield start, length - start, *self.place(length - start)

    def _recount(self, level: int, delta: int) -> None:
        count = self._counts[level] = self._counts.item(level) + delta
        self._leave[level] = 1 - 2 * count if count else self._unusable
        self._reach[level] = 2 * count + 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    docs_per_stream: int = DOCS_PER_STREAM,
    max_padding: float | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids and placement.

    Runs ``tokenize_and_split`` followed by ``place_pieces``. Each packer handles about
    ``docs_per_stream`` documents. Larger values reduce the padding ratio or, with ``max_padding``,
    the fraction of documents that are split to avoid padding.
    """
    pieces = tokenize_and_split(
        docs, tokenizer_path, key=key, text=text, capacity=capacity
    )
    streams = _stream_count(docs, docs_per_stream)
    return place_pieces(pieces, streams, capacity=capacity, max_padding=max_padding)


def plan_packing(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    docs_per_stream: int = DOCS_PER_STREAM,
    max_padding: float | None = None,
) -> DataFrame:
    """Like ``pack_documents``, but replace token ids with their CRC-32 checksum, ``ids_crc32``.

    The token ids are dropped before the packing shuffle. Only documents split by a packer are
    tokenized again, to compute the checksums of their parts.
    """

    def build_pieces(df: DataFrame) -> DataFrame:
        pieces = tokenize_and_split(
            df, tokenizer_path, key=key, text=text, capacity=capacity
        )
        return pieces.withColumn(
            "_whole", struct(key, "start", "length", crc32("token_ids"))
        )

    checksum = crc32("token_ids").alias("ids_crc32")
    pieces = build_pieces(docs).select(
        key, "start", "length", checksum, "doc_tokens", "_whole"
    )
    streams = _stream_count(docs, docs_per_stream)
    placed = place_pieces(pieces, streams, capacity=capacity, max_padding=max_padding)
    placed = materialize(placed, "placed-pieces")
    is_split = col("length") < col("_whole.length")
    parts = placed.filter(is_split)
    if parts.isEmpty():
        return placed.drop("_whole")

    split_keys = materialize(
        parts.select(xxhash64(key).alias("_key")).distinct(), "cut-documents"
    )
    split_docs = docs.select(key, text).join(
        split_keys, xxhash64(key) == col("_key"), "left_semi"
    )
    piece_tokens = (
        build_pieces(split_docs)
        .select("_whole", "token_ids")
        .dropDuplicates(["_whole"])
    )
    byte_offset = (col("start") - col("_whole.start")) * TOKEN_ID_DTYPE.itemsize
    part_tokens = substring(
        "token_ids", byte_offset + 1, col("length") * TOKEN_ID_DTYPE.itemsize
    )
    parts = parts.join(piece_tokens, "_whole").withColumn(
        "ids_crc32", crc32(part_tokens)
    )
    return placed.filter(~is_split).unionByName(parts.drop("token_ids")).drop("_whole")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``key``, ``start`` (the piece's token offset in the document), ``length``, ``token_ids``
    (little-endian 32-bit) and ``doc_tokens``; other columns are dropped. A null or empty text
    yields one piece containing only ``end_id``. Rows with duplicate or null keys are all tokenized.
    """
    tokenizer = ByteLevelTokenizer(tokenizer_path)
    broadcast = CachedBroadcast(
        docs.sparkSession, (tokenizer.splitter, PretokenCache(tokenizer.encode_pieces))
    )

    def tokenize_chunk(keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        splitter, cache = broadcast.get()
        ids, offsets = cache.encode(splitter.split(TextBatch(texts)))
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        return pa.record_batch(
            {
                key: keys.take(doc_indices),
                "start": starts,
                "length": lengths,
                "token_ids": to_binary_array(
                    np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                ),
                "doc_tokens": token_counts[doc_indices],
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_chunks(batch.column(1)):
                yield tokenize_chunk(
                    batch.column(0).slice(row_offset, len(texts)), texts
                )
                row_offset += len(texts)

    schema = StructType([docs.schema[key], *StructType.fromDDL(_PIECE_SCHEMA)])
    return docs.select(key, sanitize_text(text)).mapInArrow(tokenize_partition, schema)


def place_pieces(
    pieces: DataFrame,
    streams: int,
    *,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``start`` and ``length`` columns.

    Pieces are partitioned across ``streams`` packers and sorted by a hash of all their columns.
    This makes the result independent of input partitioning and retries, and avoids skew from any
    one source, key or long document. A packer emits each piece immediately and tracks only its
    partially filled windows. To leave few of those, the last quarter of each stream is sorted by
    descending length.

    With ``max_padding``, a packer opens only as many windows as that padding ratio allows. Once
    all are open, a piece that fits in none is split, along with any ``token_ids``. For any length
    distribution, a stream's padding is then within that ratio or less than one sequence.

    Sequence ids are unique but not consecutive. Other columns pass through, and empty input
    produces empty output.
    """
    if max_padding is not None and not 0 <= max_padding < 1:
        raise ValueError(f"max_padding must be a share below 1, not {max_padding}")
    pieces = pieces.drop("sequence_id", "offset")
    partitioned = pieces.select(struct("*").alias("piece")).withColumn(
        "arrival", xxhash64("piece")
    )
    partitioned = spread(
        partitioned.withColumn("stream", pmod("arrival", lit(streams))), "stream"
    )
    tail_sort_key = when(col("arrival") >= 2**62, -col("piece.length"))
    sort_cols = ["winding_down", "arrival"]
    stream_window_spec = (
        Window.partitionBy("stream")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    max_windows = lit(None).cast("long")
    if max_padding is not None:
        min_windows = F.sum("piece.length").over(stream_window_spec) / capacity
        max_windows = greatest(
            ceil(min_windows), floor(min_windows / (1 - max_padding))
        )
    partitioned = partitioned.withColumn("winding_down", tail_sort_key).withColumn(
        "max_windows", max_windows
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["piece"])
            parts = []
            columns = batch["stream"], batch["max_windows"], rows["length"]
            for row_index, (stream, limit, length) in enumerate(
                zip(*map(pa.Array.tolist, columns))
            ):
                if stream != current_stream:
                    current_stream = stream
                    packer = SumOfSquaresPacker(capacity, limit)
                for start, size, window, offset in packer.place_parts(length):
                    parts.append(
                        (row_index, start, size, window * streams + stream, offset)
                    )
            yield _build_placement_batch(rows, np.array(parts, np.int64).reshape(-1, 5))

    schema = StructType([*pieces.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    return partitioned.sortWithinPartitions("stream", *sort_cols).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    placed: DataFrame, *, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``token_ids``, ``n_tokens`` and ``piece_offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two. ``n_tokens`` excludes
    padding.
    """
    pieces = array_sort(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(
        pieces, lit(b""), lambda acc, piece: concat(acc, piece["token_ids"])
    )
    n_tokens = F.sum("length")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return placed.groupBy("sequence_id").agg(
        call_function("rpad", token_ids, padded_bytes.cast("int"), padding).alias(
            "token_ids"
        ),
        n_tokens.alias("n_tokens"),
        pieces["offset"].alias("piece_offsets"),
    )


def _stream_count(docs: DataFrame, docs_per_stream: int) -> int:
    return max(1, -(-docs.count() // docs_per_stream))


def _build_placement_batch(pieces: pa.RecordBatch, parts: np.ndarray) -> pa.RecordBatch:
    """Build one row per part. Parts are in token order, so ``token_ids`` only needs new offsets."""
    row_indices, starts, lengths, sequence_ids, offsets = parts.T
    columns = dict(zip(pieces.column_names, pieces.take(row_indices).columns))
    columns.update(start=columns["start"].to_numpy() + starts, length=lengths)
    if "token_ids" in columns:
        token_bytes = flatten_bytes(pieces["token_ids"])[0]
        columns["token_ids"] = to_binary_array(
            token_bytes, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
        )
    placed = pa.record_batch(columns).cast(pieces.schema)
    placed = placed.append_column("sequence_id", pa.array(sequence_ids))
    return placed.append_column("offset", pa.array(offsets))
