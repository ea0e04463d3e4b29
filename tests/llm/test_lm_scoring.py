"""Test the Bloom filter language model against exact n-gram counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from orderloom.llm import bloom
from orderloom.llm.lm_scoring import score_texts, train_ngram_model
from orderloom.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    generate_text,
    run_sql_file,
    split_words,
)
from tests.support import assert_rows

PHRASES = [generate_text(seed, 4) for seed in range(40)]


def generate_sentences(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=count))


def ngrams(text: str | None, n: int) -> list[tuple]:
    tokens = [" start"] * (n - 1) + split_words(ascii_lower(text)) + [" end"]
    return list(zip(*(tokens[offset:] for offset in range(n))))


def reference_lm_scores(
    train_texts: list, texts: list, order: int, prior: float
) -> list[tuple]:
    counts = [
        Counter(g for text in train_texts for g in ngrams(text, n + 1))
        for n in range(order)
    ]
    total = counts[0].total()
    smoothed_total = total + 0.5 * (len(counts[0]) + 1)
    unseen_probs = [
        (list(counter.values()).count(1) + 1) / (total + 1) for counter in counts
    ]

    def quantised_count(ngram: tuple) -> float:
        count = (
            len(train_texts) if ngram[-1] == " start" else counts[len(ngram) - 1][ngram]
        )
        return float(bloom.LEVEL_COUNTS[bloom.quantise(count)])

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (quantised_count(ngram) + 0.5) / smoothed_total
        context_count = quantised_count(ngram[:-1])
        weight = (
            (1 - unseen_probs[len(ngram) - 1]) * context_count / (context_count + prior)
        )
        return weight * quantised_count(ngram) / (context_count or 1) + (
            1 - weight
        ) * probability(ngram[1:])

    rows = []
    for text in texts:
        unigram_counts = [counts[0][ngram] for ngram in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in unigram_counts
        )
        score = sum(math.log10(probability(ngram)) for ngram in ngrams(text, order))
        rows.append(
            (len(unigram_counts), sum(map(bool, unigram_counts)), base_score, score)
        )
    return rows


@pytest.mark.parametrize(
    ("order", "broadcast_bytes"), [(2, 2**20), (3, 2**20), (3, 12_000), (2, 0)]
)
def test_scores_match_reference_for_any_broadcast_limit(spark, order, broadcast_bytes):
    train_texts = [
        *(
            f"{generate_sentences(seed, 20)} {generate_text(seed, 10, 'bb')}"
            for seed in range(60)
        ),
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *train_texts[:3],
        generate_sentences(99, 30),
        generate_text(99, 30, "cc"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    model = train_ngram_model(
        make_documents(spark, train_texts), order, broadcast_bytes
    )
    assert (model.overflow is None) == (broadcast_bytes == 2**20)
    actual_bytes = model.cells.value.nbytes + sum(
        part.nbytes for part in model.words.value
    )
    assert actual_bytes <= max(broadcast_bytes, 8 * bloom.required_cells(0))

    actual = score_texts(make_documents(spark, texts), model, prior=5).collect()
    for row, expected in zip(
        sorted(actual), reference_lm_scores(train_texts, texts, order, 5), strict=True
    ):
        assert_rows([(row.n_tokens, row.n_known, row.base_score)], [expected[:3]])
        assert row.score == pytest.approx(expected[3], rel=0.03)


def test_fluent_text_scores_higher_than_shuffled_text(spark):
    model = train_ngram_model(
        make_documents(spark, [generate_sentences(seed, 400) for seed in range(60)])
    )
    words = generate_sentences(99, 50).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    fluent, shuffled = sorted(
        score_texts(make_documents(spark, texts), model).collect()
    )
    assert fluent.score > fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score


def test_sample_base_scores_match_reference_sql(spark, sample, sample_docs):
    scores = spark.createDataFrame(language_model_scores(spark, sample).toArrow())
    folds = scores.select("doc_id", "held_out")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 1)
        for doc_id, held_out in folds.collect()
    )
    columns, expected = run_sql_file(
        "unigram_scores", documents=sample_docs, folds=folds
    )
    assert_rows(scores.select(columns), expected)
    [(base_score, model_score)] = (
        scores.filter("held_out").groupBy().sum("base_score", "score").collect()
    )
    assert model_score > base_score


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scored = score_texts(
        make_documents(spark, ["two words"]),
        train_ngram_model(make_documents(spark, [])),
    )
    assert_rows(
        scored.select("n_tokens", "n_known", "base_score", "score"), [(3, 0, 0.0, 0.0)]
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    levels = bloom.quantise(rng.zipf(2, len(keys)))
    cells = np.zeros(bloom.required_cells(levels.sum()), np.uint64)
    for batch in np.array_split(np.arange(len(keys)), 7):
        for start, segment in bloom.build_filter_segments(
            keys[batch], levels[batch], len(cells)
        ):
            cells[start : start + len(segment)] |= segment
    count_filter = bloom.CountFilter(cells)
    max_levels = np.full(len(keys), bloom.LEVELS - 1)
    errors = count_filter.levels(keys, max_levels) - levels
    assert (
        errors.min() == 0 and np.mean(errors > 0) < 0.02 and np.mean(errors > 1) < 0.001
    )
    assert np.mean(count_filter.levels(absent_keys, max_levels) > 0) < 0.02


def test_quantisation_error_is_below_25_percent():
    counts = np.unique(np.geomspace(1, 1e16, 2_000).astype(np.int64))
    assert np.abs(bloom.LEVEL_COUNTS[bloom.quantise(counts)] / counts - 1).max() < 0.25
