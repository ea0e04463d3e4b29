"""Language identification with a byte-level convolutional network trained on labelled documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from orderloom.llm.arrays import RaggedArray, lower_ascii, to_utf8_bytes
from orderloom.llm.byte_network import ByteNetwork, split_into_windows, train_network
from orderloom.llm.frames import (
    map_texts,
    text_or_empty,
    unpack_row,
    pack_row,
    with_struct_fields,
)
from orderloom.operators.joins import lookup

UNDETERMINED = "und"

_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """Language labels and the trained network; empty and ``None`` if there was no labelled text."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def train_language_model(
    docs: DataFrame,
    *,
    texts_per_language: int = 1_000,
    max_texts: int = 50_000,
    excerpt_chars: int = 1_024,
    widths: tuple[int, ...] = (2, 3, 4),
    filters_per_width: int = 16,
    steps_per_language: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train on the documents that have a ``lang`` label and at least one letter in ``text``.

    The network is trained on the driver, using a bounded sample: about ``texts_per_language``
    distinct texts per label, at most ``max_texts`` in total, and ``excerpt_chars`` characters from
    a random offset in each text. The sample depends only on the labelled texts and ``seed``.
    """
    labelled_df = docs.select("lang", text_or_empty().alias("text")).filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    hashed_df = labelled_df.withColumn("draw", xxhash64(lit(seed), "text"))
    keys_df = hashed_df.drop("text").distinct()
    # Hashes are uniform, so their values approximate the rank within a language without a sort.
    rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    ranked_df = lookup(keys_df, keys_df.groupBy("lang").count(), "lang").withColumn(
        "rank", rank
    )
    sampled_keys_df = (
        ranked_df.filter(col("rank") <= texts_per_language)
        .sort("rank", "lang")
        .limit(max_texts)
    )
    start = pmod("draw", greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    sample = (
        hashed_df.join(broadcast(sampled_keys_df), ["lang", "draw"], "left_semi")
        .select(
            "lang", substring("text", start.cast("int"), excerpt_chars).alias("text")
        )
        .distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("text", "ascending")])
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = _text_windows(sample["text"].combine_chunks())
    steps = steps_per_language * len(languages)
    network = train_network(
        windows.values, labels[windows.owners], widths, filters_per_width, steps, seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, without a shuffle.

    Every window of the text is classified, and the probabilities are averaged, weighted by letter
    count, so the score approximates the fraction of the text in that language. Ties resolve to the
    first label in sort order. Texts that are null or have no letters get ``und`` with score 0, as
    do all texts if the model has no labels.
    """

    def classify(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), 1 + len(model.languages)))
        if model.languages:
            windows = _text_windows(texts)
            is_letter = (windows.values - np.uint8(ord("a")) < 26) | (
                windows.values >= 0x80
            )
            letter_counts = is_letter.sum(axis=1, keepdims=True)
            weighted_sums = windows.totals(
                model.network.probabilities(windows.values) * letter_counts
            )
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            scores[has_letter, 1:] = (
                weighted_sums[has_letter]
                / weighted_sums[has_letter].sum(axis=1)[:, None]
            )
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1)], ["lang_pred", "score"]
        )

    return with_struct_fields(
        docs, map_texts(classify, "lang_pred string, score double", text_or_empty())
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages.
    """
    predictions_df = identify_languages(docs.select(pack_row(), "text"), model)
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return unpack_row(predictions_df.filter(is_allowed & (col("score") >= min_score)))


def _text_windows(texts: pa.Array) -> RaggedArray:
    return split_into_windows(lower_ascii(to_utf8_bytes(texts)))
