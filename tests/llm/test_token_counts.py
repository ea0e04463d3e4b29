"""Test incremental token counts against a full re-encoding of the edited text."""

import random

import pytest

from orderloom.llm.token_counts import apply_edits, index_tokens
from orderloom.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows

EDIT_SCHEMA = "doc_id long, edit_no int, start long, length long, replacement string"
TEXT_FRAGMENTS = [*"''   \n\tstmd1é漢.,", "re", "ll", "l", " the", "ing"]


@pytest.mark.parametrize(
    ("words_per_leaf", "edits_per_pass"), [(1, 100), (4, 5), (32, 100)]
)
def test_counts_after_random_edits_match_full_reencoding(
    spark, vocabulary, tokens_of, words_per_leaf, edits_per_pass
):
    rng = random.Random(words_per_leaf)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(300)))
            for _ in range(300)
        ),
    ]
    edits, expected = [], []
    for doc_id, text in enumerate(texts):
        for edit_no in range(rng.randrange(11)):
            text = text or ""
            start = rng.randint(0, len(text) + 2)
            length = rng.choice([0, 0, 1, 3, 40, 500])
            replacement = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 200]))
            )
            edits.append((doc_id, edit_no, start, length, replacement))
            text = text[:start] + replacement + text[start + length :]
        expected.append((doc_id, text, len(tokens_of(text))))

    index = index_tokens(make_documents(spark, texts), vocabulary, words_per_leaf)
    assert_rows(
        index.select("text", "n_tokens"),
        [(text, len(tokens_of(text))) for text in texts],
    )
    shuffled_edits = create_literal_df(
        spark, rng.sample(edits, len(edits)), EDIT_SCHEMA
    )
    edited = apply_edits(
        index, shuffled_edits, vocabulary, words_per_leaf, edits_per_pass
    )
    assert_rows(edited.select("doc_id", "text", "n_tokens"), expected)


def test_stored_index_reencodes_only_around_each_edit(
    spark, vocabulary, tokens_of, tmp_path
):
    text = generate_text(0, 100_000)
    index = index_tokens(make_documents(spark, [text]), vocabulary)
    for start in (0, 300_000):
        index.write.parquet(str(tmp_path / f"before{start}"))
        edits = create_literal_df(spark, [(0, 1, start, 7, "[GONE]")], EDIT_SCHEMA)
        index = apply_edits(
            spark.read.parquet(str(tmp_path / f"before{start}")), edits, vocabulary
        )
        text = text[:start] + "[GONE]" + text[start + 7 :]
        row = index.first()
        assert row.n_tokens == len(tokens_of(text))
        assert 0 < row.reencoded_chars < 1_000


def test_handles_incomplete_tied_and_unmatched_edits(spark, vocabulary, tokens_of):
    rows = [(1, "abc"), (1, "abc"), (2, "abc"), (3, None), (4, None), (None, "abc")]
    edits = [
        (1, 1, 0, None, "y"),
        (1, 1, 0, None, "x"),
        (1, None, 1, 1, None),
        (2, 1, None, 3, "ignored"),
        (2, 2, -2, 3, "<"),
        (2, 3, 99, -5, ">"),
        (3, 1, 5, 5, "new"),
        (None, 1, 0, 3, ""),
        (9, 1, 0, 3, ""),
    ]
    index = index_tokens(
        create_literal_df(spark, rows, "doc_id int, text string"), vocabulary
    )
    edited = apply_edits(
        index, create_literal_df(spark, edits, EDIT_SCHEMA), vocabulary
    )
    expected_texts = [
        (1, "yxac"),
        (1, "yxac"),
        (2, "<bc>"),
        (3, "new"),
        (4, None),
        (None, "abc"),
    ]
    expected = [(doc_id, text, len(tokens_of(text))) for doc_id, text in expected_texts]
    assert_rows(edited.select("doc_id", "text", "n_tokens"), expected)
