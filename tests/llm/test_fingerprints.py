"""Test Lempel-Ziv fingerprints against the exact Jaccard similarity of phrase sets."""

import pytest
from pyspark.sql.functions import lit

from orderloom.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    lz78_phrases,
    with_fingerprints,
)
from orderloom.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def test_lz78_phrases_are_shortest_unseen_substrings():
    assert lz78_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}


def test_fingerprint_similarity_approximates_jaccard_similarity(spark):
    text = generate_text(0, 3_000)
    variants = [
        text[:prefix_len] + generate_text(1, 3_000)[prefix_len:]
        for prefix_len in (0, 7_000, 15_000, 21_000)
    ]
    pairs = [
        (text, other)
        for other in [*variants, text, generate_text(2, 3_000, "cc"), "k", ""]
    ]
    estimate = fingerprint_similarity(
        fingerprint("a", bins=1_024), fingerprint("b", bins=1_024)
    )
    scored_pairs = create_literal_df(spark, pairs, "a string, b string").select(
        "*", estimate
    )
    for a, b, actual in scored_pairs.collect():
        expected = len(lz78_phrases(a) & lz78_phrases(b)) / len(
            lz78_phrases(a) | lz78_phrases(b)
        )
        assert actual == pytest.approx(expected, abs=0.05)


def test_fingerprint_depends_only_on_text(spark):
    rows = with_fingerprints(
        make_documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[::-1]])
    ).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs) == len({digest for _, digest in pairs}) == len(EDGE_CASE_TEXTS) - 1
    )
    assert {len(digest) for _, digest in pairs} == {256}


def test_similarity_is_null_for_null_or_different_size_fingerprints(spark):
    null_fingerprint = lit(None).cast("binary")
    similarities = [
        fingerprint_similarity(fingerprint(), other)
        for other in (null_fingerprint, fingerprint(bins=8))
    ]
    assert tuple(make_documents(spark, ["text"]).select(similarities).first()) == (
        None,
        None,
    )
