"""Test byte-level BPE encoding against tiktoken, and round-trip decoding."""

import hashlib
import struct

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.bpe import decode_token_ids, encode_texts
from orderloom.llm.queries import token_round_trips
from orderloom.llm.vocabulary import SPLIT_PATTERN
from orderloom.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows

text_fragments = st.sampled_from(
    [*"'''   \n\t\u00a0\x1c\x85stmdS1²é漢.\u0301\U0001f600", "re", "ve", "ll", "l"]
)


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(text_fragments, max_size=12).map("".join), min_size=1, max_size=6)
)
def test_pretokenization_matches_split_regex(vocabulary, texts):
    pretokens = vocabulary.split(pa.array(texts))
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert pretokens.words.to_pylist() == sum(expected, [])
    assert [row.tolist() for row in pretokens.chars.rows()] == [
        list(map(len, e)) for e in expected
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 3_000, 2**24])
def test_token_ids_match_tiktoken_for_any_broadcast_limit(
    spark, vocabulary, tokens_of, broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 90_000),
        *(generate_text(seed, 40, "cc") for seed in range(50)),
    ]
    encoded = encode_texts(make_documents(spark, texts), vocabulary, broadcast_bytes)
    actual = encoded.select(
        "doc_id", "token_ids", decode_token_ids("token_ids", vocabulary)
    )
    assert_rows(
        actual, [(i, tokens_of(t), (t or "").encode()) for i, t in enumerate(texts)]
    )


def test_sample_digests_match_tiktoken(spark, sample, sample_docs, tokens_of):
    expected = []
    for row in sample_docs.collect():
        ids = tokens_of(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_rows(token_round_trips(spark, sample), expected)


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary, ranks):
    rows = [(None,), ([],), ([ranks[b"a"], None, -1, 10**6, ranks[b"\xc3"]],)]
    decoded = create_literal_df(spark, rows, "ids array<int>").select(
        decode_token_ids("ids", vocabulary)
    )
    assert_rows(decoded, [(b"",), (b"",), ("a\ufffd\ufffd\ufffd".encode() + b"\xc3",)])
