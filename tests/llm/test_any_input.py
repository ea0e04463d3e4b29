"""Test every operator on empty input, nulls, duplicates, invalid UTF-8 and column collisions."""

import pytest
from pyspark.sql.functions import create_map, expr, lit

from orderloom.llm.bpe import encode_texts
from orderloom.llm.fingerprints import with_fingerprints
from orderloom.llm.language_id import identify_languages, train_language_model
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.lm_scoring import score_texts, train_ngram_model
from orderloom.llm.mixing import cyclic_weights, mix_sources
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.quality_rules import apply_policy, compute_quality_metrics
from orderloom.llm.sharding import assign_shards
from orderloom.llm.token_counts import apply_edits, index_tokens
from orderloom.sources.literals import create_literal_df
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text

pytestmark = pytest.mark.usefixtures("interpreted")

ROWS = [
    (None, None, None, None, None),
    (None, generate_text(0, 30), None, None, None),
    *[(1, generate_text(1, 30), "aa", "s", 0)] * 2,
    (1, generate_text(2, 30, "bb"), "bb", None, 0),
    (2, "", "aa", "s", 0),
    (3, "y" * 400_000 + " " * 400_000, "aa", "s", 0),
    (4, "broken", "aa", "s", 0),
]
INTERNAL_COLUMNS = (
    "row digest place ticket draw count lines queue _record_0 _key_hash _salt".split()
)
OUTPUT_COLUMNS = (
    "score n_lines n_words kept shard SLOT n_tokens token_ids fingerprint".split()
)


def edit_every_row(docs, vocabulary):
    edits = docs.selectExpr(
        "doc_id", "1 edit_no", "2 start", "1 length", "'x' replacement"
    )
    return apply_edits(index_tokens(docs, vocabulary), edits, vocabulary)


# Each operator and its expected output row count for ROWS.
OPERATORS = {
    "languages": (
        lambda docs, _: identify_languages(docs, train_language_model(docs)),
        8,
    ),
    "lines": (lambda docs, _: remove_repeated_lines(docs), 8),
    "scores": (lambda docs, _: score_texts(docs, train_ngram_model(docs)), 8),
    "mix": (lambda docs, _: mix_sources(docs, cyclic_weights(1), max_epochs=1).rows, 6),
    "copies": (lambda docs, _: drop_near_duplicates(docs), 7),
    "quality": (lambda docs, _: apply_policy(compute_quality_metrics(docs)), 8),
    "tokens": (encode_texts, 8),
    "fingerprints": (lambda docs, _: with_fingerprints(docs), 8),
    "shards": (lambda docs, _: assign_shards(docs, 3), 8),
    "edits": (edit_every_row, 8),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Inject a synthetic invalid UTF-8 byte sequence.
    text = expr("if(doc_id = 4, string(X'61FFC3'), text)")
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMNS, *OUTPUT_COLUMNS, "a.b"], lit("mine")
    )
    docs = create_literal_df(spark, ROWS, DOCUMENT_SCHEMA).withColumns(
        {"text": text, "tags": create_map(lit("k"), lit(1)), **extra_columns}
    )
    folder = tmp_path_factory.mktemp("any_input")
    docs.coalesce(2).write.parquet(f"{folder}/odd")
    docs.limit(0).write.parquet(f"{folder}/empty")
    return [spark.read.parquet(f"{folder}/{name}") for name in ("odd", "empty")]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_and_edge_case_input(tables, vocabulary, name):
    operator, expected_count = OPERATORS[name]
    edge_case_df, empty_df = (operator(docs, vocabulary) for docs in tables)
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes
    assert len({column.lower() for column in edge_case_df.columns}) == len(
        edge_case_df.columns
    )
    rows = edge_case_df.collect()
    assert len(rows) == expected_count
    assert {row[column] for row in rows for column in [*INTERNAL_COLUMNS, "a.b"]} == {
        "mine"
    }
