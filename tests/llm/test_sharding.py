"""Test stratified sharding against a pure Python reference sort."""

import zlib
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif, xxhash64

from orderloom.llm.queries import shard_layout
from orderloom.llm.sharding import assign_shards, write_shards
from orderloom.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("interpreted")


def test_shards_are_contiguous_ranges_of_interleaved_sources(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {None: 70, "a": 70, "b": 3, "hot": 600, "z": 258}
    rows = [(i, "copy", source) for i, source in enumerate(Counter(sizes).elements())]
    docs = create_literal_df(spark, rows, "doc_id long, text string, source string")
    ranks, sort_keys = Counter(), []
    for doc_id, _, source in docs.orderBy(xxhash64(lit(3), "doc_id", "text")).collect():
        sort_keys.append(
            (Fraction(2 * ranks[source] + 1, 2 * sizes[source]), source or "", doc_id)
        )
        ranks[source] += 1

    write_shards(assign_shards(docs, 6, seed=3), str(tmp_path / "shards"))
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={i}").to_pydict() for i in range(6)
    ]
    assert sum((shard["doc_id"] for shard in shards), []) == [
        key[2] for key in sorted(sort_keys)
    ]
    for shard in shards:
        assert shard["slot"] in (list(range(166)), list(range(167)))
        assert all(
            abs(shard["source"].count(name) - sizes[name] / 6) < 2 for name in sizes
        )


def test_edge_case_and_duplicate_rows_get_unique_positions(spark, tmp_path):
    docs = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", nullif("doc_id", lit(3))
    )
    docs.union(docs).write.parquet(str(tmp_path / "documents.parquet"))
    layout = shard_layout(spark, str(tmp_path)).collect()
    encoded = [(row.doc_id, (row.text or "").encode()) for row in docs.collect()] * 2
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in encoded
    ]
    assert_rows([row[:4] for row in layout], expected)
    assert len({row.shard for row in layout}) == len(layout) and {
        row.slot for row in layout
    } == {0}
