"""Convert a raw corpus to token ids: language filter, line and document deduplication, mixing, BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from orderloom.llm.bpe import encode_texts
from orderloom.llm.frames import has_word, unpack_row, pack_row
from orderloom.llm.language_id import filter_by_language, train_language_model
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.mixing import mix_sources
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.queries import SOURCE_WEIGHTS, read_documents
from orderloom.llm.vocabulary import Vocabulary, read_ranks
from orderloom.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the labelled languages.

    Texts that are null or have no letters are dropped. A null label excludes a row from training
    only.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars`` and drop documents with no words left."""
    deduped_df = remove_repeated_lines(docs.select(pack_row(), "doc_id", "text"))
    return unpack_row(
        deduped_df.filter(has_word("text")),
        text=col("text"),
        n_chars=length("text").cast("long"),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, in shuffled shards."""
    mixed_df = mix_sources(
        docs.select(pack_row(), "doc_id", "text", "source"), SOURCE_WEIGHTS
    ).rows
    return unpack_row(
        mixed_df.repartition("shard").sortWithinPartitions("shard", "slot")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, preserving duplicate rows."""
    encoded_df = encode_texts(docs, Vocabulary(spark, read_ranks()))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
