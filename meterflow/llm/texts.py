"""Text batches stored as one contiguous UTF-8 byte array for vectorized scanning with NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from meterflow.llm.arrays import (
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

LETTER, DIGIT, SYMBOL, SPACE = range(4)

# Number of span bytes stored in a key; the sixteenth byte stores the span's length.
KEY_BYTES = 15
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Avoid functools.cache, whose wrapper would make workers import this package.
_character_class_cache: list[np.ndarray] = []


def character_classes() -> np.ndarray:
    """Return the character class of every code point, per the tokenizer library's Unicode version.

    Python's own tables may be older or newer, and would then split recent scripts differently.
    """
    if _character_class_cache:
        return _character_class_cache[0]
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, SYMBOL, np.uint8)
    for char_class, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (DIGIT, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    _character_class_cache.append(classes)
    return classes


class TextBatch:
    """The concatenated bytes and offsets of a batch of texts. Null is treated as empty."""

    def __init__(self, texts: pa.Array, *, lower: bool = False) -> None:
        data, self.offsets = flatten_bytes(pc.utf8_lower(texts) if lower else texts)
        self.size = len(data)
        # The padding lets a scan read a few bytes ahead from any position.
        self.raw = data.tobytes() + bytes(24)
        self.padded = np.frombuffer(self.raw, np.uint8)
        self.data = self.padded[: self.size]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each of ``starts`` as a little-endian integer."""
        windows = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        return windows[starts] & BYTE_MASKS.take(lengths, mode="clip")

    def classes(self, table: np.ndarray) -> np.ndarray:
        """Map each byte to the ``table`` entry for the code point it belongs to."""
        classes = np.frombuffer(
            self.raw.translate(table[:256].tobytes()), np.uint8
        ).copy()
        lead_positions = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2
            + (self.data[lead_positions] >= 0xE0)
            + (self.data[lead_positions] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_positions[widths == width]
            code_points = (self.data[starts] & (0x7F >> width)).astype(np.int64)
            for step in range(1, width):
                code_points = (code_points << 6) | (self.data[starts + step] & 0x3F)
            multibyte_classes = table.take(code_points, mode="clip")
            for step in range(width):
                classes[starts + step] = multibyte_classes
        return classes[: self.size]

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        before = np.r_[False, mask]
        after = np.r_[mask, False]
        edges = before != after
        edges[self.offsets] = True
        return Spans(
            self, np.flatnonzero(edges & after), np.flatnonzero(edges & before)
        )

    def code_point_offsets(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets within the texts indexed by ``rows``."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.offsets[rows]
        skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - skipped


class Spans:
    """Ordered, non-empty byte ranges of ``texts``; ``offsets`` delimits each text's spans."""

    def __init__(self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray) -> None:
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.lengths = ends - starts
        self.offsets = np.searchsorted(starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def only(self, mask: np.ndarray) -> Spans:
        """Filter the spans by a boolean mask."""
        return Spans(self.texts, self.starts[mask], self.ends[mask])

    def contents(self, selection: np.ndarray | slice = slice(None)) -> list[bytes]:
        """Return the bytes of the selected spans."""
        raw = self.texts.raw
        bounds = zip(self.starts[selection].tolist(), self.ends[selection].tolist())
        return [raw[start:end] for start, end in bounds]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a two-integer key per span, collision-free for spans up to ``KEY_BYTES`` bytes."""
        low = self.texts.eight_bytes(self.starts, self.lengths)
        high = np.minimum(self.lengths, 255).astype(np.uint64) << np.uint64(56)
        long_spans = np.flatnonzero(self.lengths > 8)
        tail_lengths = np.minimum(self.lengths[long_spans], KEY_BYTES) - 8
        high[long_spans] |= self.texts.eight_bytes(
            self.starts[long_spans] + 8, tail_lengths
        )
        return low, high

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        head = self.texts.eight_bytes(self.starts, self.lengths)
        hashes = splitmix64(head) + self.lengths.astype(np.uint64)
        long_spans = np.flatnonzero(self.lengths > 8)
        counts = (self.lengths[long_spans] - 1) // 8
        offsets = lengths_to_offsets(counts)
        span = long_spans[offsets_to_row_indices(offsets)]
        byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        blocks = self.texts.eight_bytes(
            self.starts[span] + byte_offsets, self.lengths[span] - byte_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(blocks + splitmix64(byte_offsets.astype(np.uint64))),
            offsets[:-1],
        )
        return hashes
