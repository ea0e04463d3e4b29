"""Test line deduplication against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import near_copies, stars
from orderloom.llm.line_dedup import LINE_SIMILARITY, remove_repeated_lines
from orderloom.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    shingles,
    reference_similarity_clusters,
    replace_words,
)
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("interpreted")


def reference_line_dedup(texts: list) -> list[tuple]:
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    lines_by_position = {
        (i, j): line
        for i, lines in enumerate(lines_by_doc)
        for j, line in enumerate(lines)
    }
    representatives = reference_similarity_clusters(
        {
            position: shingles(line, "character", 5)
            for position, line in lines_by_position.items()
        }
    )
    rows = []
    for i, lines in enumerate(lines_by_doc):
        retained = [
            line for j, line in enumerate(lines) if representatives[i, j] == (i, j)
        ]
        rows.append(
            (
                i,
                texts[i] and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return rows


def test_keeps_first_line_of_each_cluster(spark):
    rng = random.Random(0)
    boilerplate = [
        generate_text(seed, 30, lang) for seed, lang in enumerate(["aa", "cc"] * 3)
    ]

    def make_line(line_id: int) -> str:
        positions = rng.sample(range(30), rng.randint(0, 4))
        variant = replace_words(rng.choice(boilerplate), positions, line_id % 3)
        return rng.choice(
            [variant, variant, generate_text(100 + line_id, 12), "", "Home", " HOME\r"]
        )

    texts = ["\n".join(make_line(8 * i + j) for j in range(8)) for i in range(60)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[0]]
    deduped = remove_repeated_lines(
        make_documents(spark, texts).select("doc_id", "text")
    )
    assert_rows(deduped, reference_line_dedup(texts))


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    long_text = "again\n" * 30_000 + "end"
    rows = [
        (None, "shared\nmine"),
        (5, "shared\nshared"),
        (5, "shared\nshared"),
        (6, "shared"),
    ]
    docs = create_literal_df(spark, [*rows, (8, long_text)], "doc_id long, text string")
    expected = [
        (None, "mine", 2, 1),
        (5, "shared", 2, 1),
        (5, "shared", 2, 1),
        (6, "", 1, 1),
    ]
    assert_rows(
        remove_repeated_lines(docs), [*expected, (8, "again\nend", 30_001, 29_999)]
    )


def make_line_variants(num_variants: int, edit_counts: list[int]) -> list[str]:
    """Generate variants of one synthetic line by replacing randomly chosen words."""
    rng = random.Random(0)
    base_line = generate_text(0, 80)
    edit_positions = (
        rng.sample(range(80), rng.choice(edit_counts)) for _ in range(num_variants)
    )
    return [
        replace_words(base_line, positions, i)
        for i, positions in enumerate(edit_positions)
    ]


def test_large_cluster_outliers_are_resolved_without_shingle_join(spark, monkeypatch):
    monkeypatch.setattr(stars, "_SHINGLES_PER_PART", 60_000)
    monkeypatch.setattr(
        near_copies, "possible_links", lambda *_: pytest.fail("Joined on shingles")
    )
    texts = make_line_variants(300, [1, 1, 2, 2, 3, 5, 7, 9])
    deduped = remove_repeated_lines(
        make_documents(spark, texts).select("doc_id", "text")
    )
    assert_rows(deduped, reference_line_dedup(texts))


def test_skips_pairwise_comparison_of_leaves_in_same_group(monkeypatch):
    lines = make_line_variants(1_000, [1])
    comparison_counts = []
    original_bitwise_count = np.bitwise_count

    def bitwise_count_spy(masks):
        comparison_counts.append(len(masks))
        return original_bitwise_count(masks)

    monkeypatch.setattr(np, "bitwise_count", bitwise_count_spy)
    sets = LINE_SIMILARITY.shingling.sets(pa.array([*lines, generate_text(1, 80)]))
    assert (
        len(list(stars._star_spanning_forest(list(sets.rows()), LINE_SIMILARITY)))
        == len(lines) - 1
    )
    assert sum(comparison_counts) < 10 * len(lines)
