"""Byte-level BPE that encodes each distinct word in the corpus once.

Encoding joins the pre-tokens to the token ids of the distinct words. The join key is far too skewed
for a single shuffle join, so the join is split. The ids of frequent words are broadcast, within a
fixed size limit. All other pre-tokens are exploded with their positions, shuffled by word, encoded,
and joined back to their documents, where both parts are merged by position.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    log2,
    octet_length,
    sort_array,
    struct,
)

from orderloom.llm import arrays
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.frames import digest, map_texts, text_or_empty, unpack_row, pack_row
from orderloom.llm.vocabulary import PreTokens, Vocabulary
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialized

# Sentinel rank for words missing from the broadcast table, whose first row is null.
_RARE = 0
_CHUNKS_PER_COUNT = 64
_REPLACEMENT = "\ufffd".encode()


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = 64 * 2**20
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` in every row, matching tiktoken's encoding.

    Special tokens are treated as plain text, null or empty text yields no ids, and duplicate rows
    are preserved. ``broadcast_bytes`` caps the frequent-word table and does not affect the ids.
    """
    texts_df = docs.select(pack_row(), text_or_empty().alias("text"))
    sc = docs.sparkSession.sparkContext
    frequent_words = _frequent_words(
        texts_df.select("text"), vocabulary, broadcast_bytes
    )
    words_bc, ids_bc = map(sc.broadcast, frequent_words)
    del frequent_words
    arrays.release_memory()

    def rank_words(chunk: pa.Array) -> pa.Array:
        return _pack_varints(_lookup_word_ranks(vocabulary.split(chunk), words_bc))

    def reassemble(packed_ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        table = pa.concat_arrays(
            [ids_bc.value, rare_ids.flatten().cast(ids_bc.value.type)]
        )
        rare_offset, encoded = len(ids_bc.value), []
        for chunk in arrays.chunks(packed_ranks):
            ranks = _unpack_varints(chunk)
            rare_indices = np.flatnonzero(ranks.values == _RARE)
            ranks.values[rare_indices] = rare_offset + np.arange(len(rare_indices))
            rare_offset += len(rare_indices)
            tokens = arrays.from_lists(table.take(ranks.values))
            encoded.append(
                RaggedArray(tokens.values, tokens.bounds[ranks.bounds]).to_lists()
            )
        del table
        return pa.concat_arrays(encoded)

    keyed_df = texts_df.withColumn("digest", digest("text"))
    # Replace the text with packed frequent-word ranks, a third of its size, before the join.
    ranks_df = keyed_df.withColumn(
        "ranks", map_texts(rank_words, "binary", "text")
    ).drop("text")
    joined_df = lookup(
        ranks_df,
        _encode_rare_words(keyed_df.drop("row"), vocabulary, words_bc),
        "digest",
    )
    token_ids = arrow_udf(reassemble, "array<int>")("ranks", "rare_ids")
    return unpack_row(joined_df, token_ids=token_ids).drop("text")


def decode_token_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes using a map-side join with the broadcast token table.

    The result is binary because a truncated sequence may end mid-character. A null list decodes to
    empty bytes, and a null or unknown id to U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        table = pa.concat_arrays([vocabulary.token_bytes, pa.nulls(1, pa.binary())])
        table, unk_id = table.fill_null(_REPLACEMENT), len(table) - 1
        decoded = []
        for start in range(0, len(id_lists), 256):
            ids = arrays.from_lists(id_lists[start : start + 256])
            indices = np.where(
                (ids.values >= 0) & (ids.values < unk_id), ids.values, unk_id
            )
            tokens = arrays.to_utf8_bytes(table.take(indices.astype(np.int32)))
            decoded.append(
                RaggedArray(tokens.values, tokens.bounds[ids.bounds]).to_binary()
            )
        return pa.concat_arrays(decoded)

    return arrow_udf(decode, "binary")(token_ids)


def _encode_word_column(vocabulary: Vocabulary) -> Column:
    def encode_words(words: pa.Array) -> pa.Array:
        return vocabulary.encode_words(words)

    return arrow_udf(encode_words, "array<int>")("word").alias("ids")


def _frequent_words(
    texts_df: DataFrame, vocabulary: Vocabulary, max_bytes: int
) -> tuple[tuple[pa.Array, np.ndarray, np.ndarray], pa.Array]:
    """Return the most frequent repeated words and their token ids, by descending frequency.

    Index 0 is a null sentinel. The words are returned with their sorted hashes and the rank of each
    hash.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = (
                vocabulary.split(chunk).words for chunk in arrays.chunks(batch["text"])
            )
            for word_batch in map(pa.chunked_array, batched(words, _CHUNKS_PER_COUNT)):
                yield pa.record_batch(
                    word_batch.value_counts().flatten(), ["word", "n"]
                )

    counts_df = texts_df.mapInArrow(count_words, "word string, n long")
    repeated_df = (
        counts_df.groupBy("word").agg(F.sum("n").alias("n")).filter(col("n") > 1)
    )
    # At most 252 log-frequency buckets. A word's worst-case size is its bytes, a 4-byte id per
    # byte, and two offsets.
    bucket = floor(log2("n") * 4)
    size = octet_length("word").cast("long") * 5 + 8
    with materialized(repeated_df) as words_df:
        selected = []
        for bucket_id, num_bytes in sorted(
            words_df.groupBy(bucket).agg(F.sum(size)).collect()
        )[::-1]:
            if num_bytes <= max_bytes:
                selected.append(bucket_id)
                max_bytes -= num_bytes
        table = (
            words_df.filter(bucket.isin(selected))
            .select("*", _encode_word_column(vocabulary))
            .toArrow()
        )
    table = table.sort_by([("n", "descending")])
    words, ids = (
        pa.concat_arrays([pa.nulls(1, table[name].type), *table[name].chunks])
        for name in ("word", "ids")
    )
    hashes = np.concatenate([_hashes(chunk) for chunk in arrays.chunks(words)])
    ranks = hashes.argsort().astype(np.int32)
    return (words, hashes[ranks], ranks), ids


def _hashes(words: pa.Array) -> np.ndarray:
    data = arrays.to_utf8_bytes(words)
    return arrays.hash_spans(data.values, data.bounds[:-1], data.lengths)


def _lookup_word_ranks(pre_tokens: PreTokens, words_bc: Broadcast) -> RaggedArray:
    """Look up each pre-token's frequent-word rank by hash, then verify that the words match."""
    words, hashes, ranks = words_bc.value
    distinct = pre_tokens.words.dictionary_encode()
    query_hashes = _hashes(distinct.dictionary)
    order = query_hashes.argsort()
    candidates = np.empty(len(query_hashes), np.int32)
    candidates[order] = ranks.take(
        hashes.searchsorted(query_hashes[order]), mode="clip"
    )
    is_match = pc.equal(words.take(candidates), distinct.dictionary).fill_null(False)
    return RaggedArray(
        pc.if_else(is_match, candidates, _RARE).take(distinct.indices).to_numpy(),
        pre_tokens.chars.bounds,
    )


def _encode_rare_words(
    df: DataFrame, vocabulary: Vocabulary, words_bc: Broadcast
) -> DataFrame:
    """Return the token ids of the rare words for each text ``digest``, ordered by position."""

    def explode_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["digest"]
            for pre_tokens in map(vocabulary.split, arrays.chunks(batch["text"])):
                ranks = _lookup_word_ranks(pre_tokens, words_bc)
                rare_indices = np.flatnonzero(ranks.values == _RARE)
                row_indices = (
                    np.searchsorted(ranks.bounds, rare_indices, side="right") - 1
                )
                positions = pa.array(
                    rare_indices - ranks.bounds[row_indices], pa.int32()
                )
                cols = [
                    digests.take(row_indices),
                    positions,
                    pre_tokens.words.take(rare_indices),
                ]
                yield pa.record_batch(cols, ["digest", "position", "word"])
                digests = digests[len(ranks.lengths) :]

    return (
        df.mapInArrow(explode_rare_words, "digest binary, position int, word string")
        .repartition("word")
        .sortWithinPartitions("word")
        .select("digest", "position", _encode_word_column(vocabulary))
        .groupBy("digest")
        .agg(
            sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare_ids")
        )
    )


def _pack_varints(ranks: RaggedArray) -> pa.Array:
    """Encode each row of ranks as LEB128 varints, so the most frequent words take one byte."""
    sizes = 1 + sum(
        (ranks.values >= 1 << bits).view(np.uint8) for bits in (7, 14, 21, 28)
    )
    starts = arrays.bounds_from_lengths(sizes)
    packed = np.empty(starts[-1], np.uint8)
    offsets, remaining = starts[:-1], ranks.values
    while len(remaining):
        active = np.flatnonzero(remaining > 0x7F)
        packed[offsets] = remaining & 0x7F
        packed[offsets[active]] |= 0x80
        offsets = offsets[active] + 1
        remaining = remaining[active] >> 7
    return RaggedArray(packed, starts[ranks.bounds]).to_binary()


def _unpack_varints(packed: pa.Array) -> RaggedArray:
    data = arrays.to_utf8_bytes(packed)
    ends = np.flatnonzero(data.values < 0x80)
    ranks = data.values[ends].astype(np.int32)
    sizes = np.diff(ends, prepend=-1)
    for offset in range(1, sizes.max(initial=0)):
        active = np.flatnonzero(sizes > offset)
        ranks[active] = ranks[active] << 7 | data.values[ends[active] - offset] & 0x7F
    return RaggedArray(ranks, np.searchsorted(ends, data.bounds))
