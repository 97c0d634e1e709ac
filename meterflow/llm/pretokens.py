"""Split texts into byte-level BPE pre-tokens and cache their encodings."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

from meterflow.llm.arrays import lengths_to_offsets, concat_ranges
from meterflow.llm.key_table import MISSING, KeyHashTable
from meterflow.llm.texts import KEY_BYTES, SPACE, Spans, TextBatch, character_classes

# The standard byte-level BPE split pattern and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

TOKEN_ID_DTYPE = np.dtype("<u4")

# Takes pre-tokens and returns their concatenated token ids and the token count of each.
PretokenEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class Pretokenizer:
    """Finds the matches of ``SPLIT_PATTERN`` using character class transitions.

    Each occurrence of a string in ``literals`` is its own pre-token and terminates the preceding
    text.
    """

    def __init__(self, literals: Sequence[str] = ()) -> None:
        self._classes = character_classes()
        longest_first = sorted(
            (literal.encode() for literal in literals), key=len, reverse=True
        )
        self._literals = (
            re.compile(b"|".join(map(re.escape, longest_first))) if literals else None
        )

    def split(self, texts: TextBatch) -> Spans:
        """Return pre-token spans that cover every text without gaps."""
        literals = self._find_literals(texts)
        hard_boundaries = np.zeros(texts.size + 3, bool)
        hard_boundaries[texts.offsets] = True
        hard_boundaries[literals.ravel()] = True

        classes = texts.classes(self._classes)
        is_space = classes == SPACE
        split_mask = np.zeros_like(hard_boundaries)
        split_mask[1 : texts.size] = (classes[1:] != classes[:-1]) & (
            texts.data[:-1] != ord(" ")
        )

        # Split off the last character of a whitespace run when non-whitespace follows it.
        is_last_space = is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1 : texts.size]
        is_multibyte = is_last_space & (texts.data[:-1] >= 0x80)
        split_mask[: len(is_last_space)] |= is_last_space & ~is_multibyte
        prev_positions = np.flatnonzero(is_multibyte) - 1
        split_mask[prev_positions - (texts.data[prev_positions] < 0xC0)] = True

        split_mask |= hard_boundaries
        self._cut_contractions(texts, split_mask, hard_boundaries)
        split_mask[
            concat_ranges(literals[:, 0] + 1, literals[:, 1] - literals[:, 0] - 1)
        ] = False
        bounds = np.flatnonzero(split_mask)
        return Spans(texts, bounds[:-1], bounds[1:])

    def _find_literals(self, texts: TextBatch) -> np.ndarray:
        spans = []
        if self._literals and self._literals.search(texts.raw):
            for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
                spans += [
                    match.span()
                    for match in self._literals.finditer(texts.raw, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    @staticmethod
    def _cut_contractions(
        texts: TextBatch, split_mask: np.ndarray, hard_boundaries: np.ndarray
    ) -> None:
        apostrophes = np.flatnonzero(
            (texts.data == ord("'")) & split_mask[: texts.size]
        )
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(suffix, 1):
                starts = starts[
                    (texts.padded[starts + offset] == byte)
                    & ~hard_boundaries[starts + offset]
                ]
            split_mask[starts + 1] = False
            split_mask[starts + 1 + len(suffix)] = True


class PretokenCache:
    """Per-worker cache that maps pre-tokens to their token ids.

    The cache is cleared when it holds ``capacity`` pre-tokens or eight times as many token ids,
    which limits it to about 100 MB by default.
    """

    def __init__(self, encode: PretokenEncoder, capacity: int = 1 << 20) -> None:
        self._encode, self._capacity = encode, capacity
        self._clear(0)

    def encode(self, pretokens: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``pretokens`` and each text's offset into them."""
        entries = self._entries(pretokens, np.arange(len(pretokens)), *pretokens.keys())
        starts = self._bounds[entries]
        lengths = self._bounds[entries + 1] - starts
        return (
            self._ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[pretokens.offsets],
        )

    def lengths(
        self, pretokens: Spans, indices: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return token counts for the pre-tokens at ``indices``, keyed by ``low`` and ``high``."""
        entries = self._entries(pretokens, indices, low, high)
        return self._bounds[entries + 1] - self._bounds[entries]

    def _entries(
        self, pretokens: Spans, indices: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        may_overflow = (
            self._count + 4 * len(self._long) + len(indices) > self._short.capacity
        )
        if may_overflow or self._bounds[self._count] > 8 * self._capacity:
            self._clear(max(self._capacity, len(indices)))
        entries = self._short.lookup(low, high)
        misses = np.flatnonzero(entries == MISSING)
        n_cached = self._count
        long_cache = self._long
        new_entries = {}
        entries[misses] = [
            (
                long_cache[pretoken]
                if pretoken in long_cache
                else new_entries.setdefault(pretoken, n_cached + len(new_entries))
            )
            for pretoken in pretokens.contents(indices[misses])
        ]
        if new_entries:
            self._append(*self._encode(list(new_entries)))
            long_cache.update(
                (pretoken, entry)
                for pretoken, entry in new_entries.items()
                if len(pretoken) > KEY_BYTES
            )
            short_misses = misses[pretokens.lengths[indices[misses]] <= KEY_BYTES]
            short_misses = short_misses[
                np.unique(entries[short_misses], return_index=True)[1]
            ]
            self._short.insert(
                low[short_misses], high[short_misses], entries[short_misses]
            )
        return entries

    def _append(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        offset = self._bounds[self._count]
        if offset + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * (offset + len(ids)))
        self._ids[offset : offset + len(ids)] = ids
        self._bounds[self._count : self._count + len(lengths) + 1] = (
            offset + lengths_to_offsets(lengths)
        )
        self._count += len(lengths)

    def _clear(self, capacity: int) -> None:
        self._short, self._long, self._count = KeyHashTable(capacity), {}, 0
        self._bounds = np.zeros(capacity + 1, np.int64)
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
