"""Byte-pair encoding by dynamic programming over the prefixes of a pre-token.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible,
meaning its bytes encode back to the same two tokens. Each prefix therefore has exactly one valid
last token, which can be derived from the last tokens of shorter prefixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from meterflow.llm.pretokens import TOKEN_ID_DTYPE

_MAX_CACHED_PAIRS = 1 << 19


class MergeTable:
    """A BPE vocabulary in rank order, where each merged token combines two earlier tokens."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.tokens = list(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._checked: dict[int, bool] = {}
        # Maps each suffix of a token reachable by merges to its own token id, or -1 if it has none.
        self.endings: dict[bytes, int] = {}
        for token, rank in self.ranks.items():
            if len(token) == 1 or self._learn_parts(token, rank):
                for start in range(1, len(token)):
                    self.endings.setdefault(token[start:], -1)
                self.endings[token] = rank

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same pair."""
        cache_key = left << 32 | right
        is_compatible = self._checked.get(cache_key)
        if is_compatible is None:
            if len(self._checked) >= _MAX_CACHED_PAIRS:
                self._checked.clear()
            is_compatible = self._checked[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def encode_pieces(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``pretokens`` and the token count of each.

        Pre-tokens are encoded in sorted order to reuse the work for common prefixes.
        """
        table, encoded = PrefixTable(self), {}
        for pretoken in sorted(pretokens):
            table.rewrite(pretoken)
            encoded[pretoken] = table.ids()
        id_lists = [encoded[pretoken] for pretoken in pretokens]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), lengths

    def _learn_parts(self, token: bytes, rank: int) -> bool:
        for split_pos in range(1, len(token)):
            parts = self.ranks.get(token[:split_pos]), self.ranks.get(token[split_pos:])
            if (
                None not in parts
                and all(map(self._reached, parts))
                and self._stay_apart(*parts)
            ):
                self._parts[rank], self._merged[parts] = parts, rank
                return True
        return False

    def _reached(self, token: int) -> bool:
        return token in self._parts or len(self.tokens[token]) == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority over one next to it.

        Undoes the merges next to the boundary, latest first. On equal rank, the left merge is
        applied first.
        """
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            left_merge_rank = left if left in self._parts else -1
            right_merge_rank = right if right in self._parts else -1
            if left_merge_rank > right_merge_rank:
                rank_limit, left = left, self._parts[left][1]
            elif right_merge_rank >= 0:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class PrefixTable:
    """Stores the last token in the encoding of each prefix of a pre-token."""

    def __init__(self, merges: MergeTable) -> None:
        self._merges = merges
        self.data = b""
        self.last: list[int] = []

    def append(self, new_bytes: bytes) -> None:
        """Append bytes and extend the table, leaving existing entries unchanged."""
        data = self.data = self.data + new_bytes
        last_tokens = self.last
        suffixes = self._merges.endings
        may_follow = self._merges.may_follow
        for end in range(len(last_tokens) + 1, len(data) + 1):
            start = end - 1
            token = suffixes[data[start:end]]
            while token < 0 or (
                start and not may_follow(last_tokens[start - 1], token)
            ):
                start -= 1
                token = suffixes[data[start:end]]
            last_tokens.append(token)

    def rewrite(self, data: bytes) -> None:
        """Replace the pre-token with ``data``, recomputing only entries after the common prefix."""
        prefix_length = 0
        for old, new in zip(self.data, data):
            if old != new:
                break
            prefix_length += 1
        self.data = data[:prefix_length]
        del self.last[prefix_length:]
        self.append(data[prefix_length:])

    def ids(self) -> list[int]:
        """Return the token ids by backtracking. A pre-token in the vocabulary is a single token."""
        exact_match = self._merges.ranks.get(self.data)
        if exact_match is not None:
            return [exact_match]
        ids, end = [], len(self.last)
        while end:
            ids.append(self.last[end - 1])
            end -= len(self._merges.tokens[ids[-1]])
        return ids[::-1]
