"""Lempel-Ziv fingerprints, whose similarity reflects how well one text would help compress another.

The metric is the Lempel-Ziv Jaccard similarity of Raff and Nicholas (2017). It requires no
tokenisation, so it works for any script, source code and markup.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from orderloom.llm import arrays
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.frames import map_texts, text_or_empty
from orderloom.llm.minhash import signatures

_BIN = np.dtype("<u2")


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of a text by repeatedly adding the shortest unseen phrase."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def fingerprint(text: Column | str = "text", bins: int = 128) -> Column:
    """Return the MinHash signature of the full text's LZ78 phrases as ``2 * bins`` bytes.

    The result depends only on the text. Null and empty texts have the same fingerprint. An edit
    shifts the phrases that follow it, so early edits have more effect than late ones.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        phrase_sets = [
            pa.array(list(lz78_phrases(value)), pa.string())
            for value in texts.to_pylist()
        ]
        data = arrays.to_utf8_bytes(pa.concat_arrays(phrase_sets))
        hashes = arrays.hash_spans(data.values, data.bounds[:-1], data.lengths)
        min_hashes = signatures(
            RaggedArray(
                hashes,
                arrays.bounds_from_lengths([len(phrases) for phrases in phrase_sets]),
            ),
            bins,
        )
        return pa.array([row.tobytes() for row in min_hashes.astype(_BIN)], pa.binary())

    return map_texts(compute_fingerprints, "binary", text_or_empty(text))


def with_fingerprints(docs: DataFrame, bins: int = 128) -> DataFrame:
    """Add the :func:`fingerprint` of ``text`` to every row, without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint("text", bins))


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the fraction of matching bins, or null if a fingerprint is null or their sizes differ.

    This estimates the Jaccard similarity of the phrase sets. Unrelated texts in the same language
    share short phrases and score about 0.1 to 0.3.
    """

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = [
            (
                np.mean(left_row.view(_BIN) == right_row.view(_BIN))
                if len(left_row) == len(right_row) > 0
                else None
            )
            for left_row, right_row in zip(
                arrays.to_utf8_bytes(left).rows(), arrays.to_utf8_bytes(right).rows()
            )
        ]
        return pa.array(similarities, pa.float64())

    return arrow_udf(compute_similarity, "double")(left_col, right_col)
