"""Pre-tokenization and encoding with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Mapping
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from orderloom.llm import arrays
from orderloom.llm.arrays import RaggedArray

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Every match is a pre-token. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-id map from a ``.tiktoken`` file, by default in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class PreTokens(NamedTuple):
    """The pre-tokens of a batch of texts.

    ``after_firm_cut`` marks pre-tokens that start at a *stable* boundary, one determined solely by
    the two adjacent characters. The text on each side of it splits independently of the other side.
    """

    words: pa.Array
    chars: RaggedArray
    after_firm_cut: np.ndarray


class Vocabulary:
    """Broadcast BPE tables. Each is sent once per worker, and none grows with the corpus."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        self._tokens = spark.sparkContext.broadcast(tokens)
        self._merger = spark.sparkContext.broadcast(_build_encoding(r"(?s).+", ranks))
        self._classes = spark.sparkContext.broadcast(_character_classes())

    @property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return self._tokens.value

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, encoding each distinct value only once."""
        distinct = words.dictionary_encode()
        encode = self._merger.value.encode_ordinary
        ids = pa.array(
            map(encode, distinct.dictionary.to_numpy(False)), pa.list_(pa.int32())
        )
        return ids.take(distinct.indices)

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts into :data:`SPLIT_PATTERN` matches with vectorized character class checks."""
        data = arrays.to_utf8_bytes(texts)
        code_points, bounds = arrays.code_points(data)
        classes = self._classes.value.take(code_points)
        is_space = classes == _SPACE
        is_apostrophe = code_points == ord("'")
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[bounds] = True

        is_split = is_text_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        is_stable = is_text_boundary.copy()
        is_stable[1:] |= is_split[1:] & ~is_space & ~is_apostrophe

        # Split off the last whitespace character before a word; a plain space joins that word.
        precedes_word = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        is_split[:-2] |= precedes_word
        is_split[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

        leading_apostrophes = np.flatnonzero(is_apostrophe & is_split[:-1])
        for suffix in _CONTRACTIONS:
            matches = leading_apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True

        starts = np.flatnonzero(is_split)
        byte_offsets = np.flatnonzero(
            np.append(arrays.is_code_point_start(data.values), True)
        )
        words = (
            RaggedArray(data.values, byte_offsets[starts]).to_binary().view(pa.string())
        )
        chars = RaggedArray(np.diff(starts), np.searchsorted(starts, bounds))
        return PreTokens(words, chars, is_stable[starts[:-1]])


def _build_encoding(pattern: str, ranks: Mapping[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using tiktoken's own Unicode version."""
    single_bytes = {bytes([value]): value for value in range(256)}
    code_points = np.fromiter(chain(range(0xD800), range(0xE000, 0x110000)), "<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.zeros(0x110000, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}{1,8}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matched = bytes(
            _build_encoding(pattern, single_bytes).encode_ordinary(all_chars)
        ).decode()
        classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return classes
