"""The operators with their production settings, as jobs over a folder's ``documents.parquet``."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from orderloom.llm import quality_rules
from orderloom.llm.arrays import from_lists
from orderloom.llm.bpe import decode_token_ids, encode_texts
from orderloom.llm.language_id import identify_languages, train_language_model
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.lm_scoring import score_texts, train_ngram_model
from orderloom.llm.mixing import cyclic_weights, mix_sources
from orderloom.llm.near_dedup import document_similarity, find_near_duplicates
from orderloom.llm.sharding import assign_shards
from orderloom.llm.vocabulary import Vocabulary, read_ranks

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_documents(spark, folder).withColumn("held_out", _in_fold(2, of=4))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability, holding out a fifth of the corpus from training."""
    docs = read_documents(spark, folder).withColumn("held_out", _in_fold(1, of=5))
    model = train_ngram_model(docs.filter(~col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mixture, capped at three epochs."""
    return mix_sources(
        read_documents(spark, folder), SOURCE_WEIGHTS, max_epochs=3
    ).ledger


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_documents(spark, folder), document_similarity(shingle_words=4)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failure bits, and base and standard policy results."""
    metrics = quality_rules.compute_quality_metrics(read_documents(spark, folder))
    return quality_rules.apply_policy(metrics, quality_rules.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.BASE.rejects().alias("base_failed"),
        "kept",
        "failure_bits",
        array_join("failed_rules", ",").alias("failed_rules"),
        "policy",
    )


def token_round_trips(
    spark: SparkSession, folder: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary(spark, read_ranks(ranks_file))
    encoded = encode_texts(read_documents(spark, folder), vocabulary)
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_sha256_of_ids, "string")("token_ids").alias("ids_sha256"),
        sha2(decode_token_ids("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def shard_layout(spark: SparkSession, folder: str, num_shards: int = 24) -> DataFrame:
    """Return each document's position in shards of equal row counts, with its size and checksum."""
    text = coalesce("text", lit("")).cast("binary")
    return assign_shards(read_documents(spark, folder), num_shards).select(
        "doc_id",
        (length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256_of_ids(token_ids: pa.Array) -> pa.Array:
    rows = from_lists(token_ids).rows()
    return pa.array(
        [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in rows], pa.string()
    )
