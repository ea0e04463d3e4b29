"""Test the corpus pipeline end to end, checking the output of each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from orderloom.sources.literals import create_literal_df
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("interpreted")

FOOTER = generate_text(500, 15)


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch, tokens_of):
    languages = ["aa", "bb"] * 15
    clean_texts = [generate_text(i, 80, lang) for i, lang in enumerate(languages)]
    rows = [
        (i, f"{clean_texts[i]}\n{FOOTER} {i}", lang, f"s{i % 3}", 0)
        for i, lang in enumerate(languages)
    ]
    words = clean_texts[5].split()
    wrapped_copy = "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, 80, 20)
    )
    rows += [(40, "12345", "aa", "s0", 5), (41, None, None, None, None)]
    rows += [(42, clean_texts[4], "aa", "s1", 0), (43, wrapped_copy, "bb", "s2", 0)]
    create_literal_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == create_literal_df(spark, [], DOCUMENT_SCHEMA).dtypes
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    _, language_filtered, line_deduped, doc_deduped, mixed = stage_inputs

    assert_rows(language_filtered, [row for row in rows if row[0] not in (40, 41)])
    expected_texts = {**dict(enumerate(clean_texts)), 0: rows[0][1], 43: wrapped_copy}
    assert {row.doc_id: row.text for row in line_deduped} == expected_texts
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert_rows(doc_deduped, [row for row in line_deduped if row.doc_id != 43])
    assert set(mixed) <= set(doc_deduped)
    word_counts = [len(row.text.split()) for row in doc_deduped]
    targets = {
        f"s{i}": sum(word_counts) * weight / 8 for i, weight in enumerate([5, 2, 1])
    }
    words_by_source = Counter(row.source for row in mixed for _ in row.text.split())
    assert words_by_source == pytest.approx(targets, abs=max(word_counts) / 2)
    expected = [(row.doc_id, tokens_of(row.text)) for row in mixed]
    assert_rows(encoded.select("doc_id", "token_ids"), expected)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
