"""Tokenizer file loaders. Files are read once on the driver and then broadcast."""

from __future__ import annotations

import base64
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from meterflow.llm.arrays import lengths_to_offsets
from meterflow.llm.pretokens import TOKEN_ID_DTYPE, Pretokenizer


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"Give the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)


def read_ranks(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file in rank order. A token's rank is its id."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]


class ByteLevelTokenizer:
    """Encodes individual pre-tokens with a byte-level BPE ``tokenizer.json`` via ``tokenizers``.

    No special tokens are added, and padding and truncation are disabled. A special token's string
    inside a text is encoded as that single token, matching the library's default.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _has_standard_pretokenization(config):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        self.splitter = Pretokenizer(
            [token["content"] for token in config["added_tokens"]]
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        # The input is already pre-tokenized, so skip the regex split.
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. The vocabulary stores each byte as one character."""
        vocabulary = self._library.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._library.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``pieces`` and the token count of each piece."""
        words = [piece.decode() for piece in pieces]
        [encoded] = self._library.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, TOKEN_ID_DTYPE)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        piece_offsets = lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        if token_offsets[-1] != piece_offsets[-1]:
            raise ValueError(
                "The tokenizer's tokens don't spell the text byte for byte"
            )
        return ids, np.diff(np.searchsorted(token_offsets, piece_offsets))


def _has_standard_pretokenization(config: dict) -> bool:
    """Return whether pre-tokens match ``Pretokenizer``'s and are encoded deterministically."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    match_options = ("single_word", "lstrip", "rstrip")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config["normalizer"] is None
        and not config["model"].get("dropout")
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
    )
