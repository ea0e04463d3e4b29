"""Test word hashes, shingle sets and MinHash signatures against pure Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import arrays
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.line_dedup import LINE_SIMILARITY
from orderloom.llm.minhash import EMPTY_BIN, Shingling, band_keys, signatures
from orderloom.llm.near_dedup import document_similarity
from tests.llm.corpus import shingles, split_words

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
text_fragments = st.sampled_from(
    [*"aAb é\n\t\x0b\x00\x1c\u00a0\U0001f600", "c" * 7, "d" * 31]
)
text_batches = st.lists(
    st.none() | st.lists(text_fragments, max_size=14).map("".join),
    min_size=1,
    max_size=8,
)


@deterministic_settings
@given(text_batches)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = arrays.word_hashes(
        arrays.to_utf8_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    )
    words_by_text = [split_words(text) for text in texts]
    assert hashes.lengths.tolist() == [len(words) for words in words_by_text]
    pairs = set(zip(sum(words_by_text, []), hashes.values))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashes.values))


@deterministic_settings
@given(text_batches, st.sampled_from(["word", "character"]), st.integers(1, 5))
def test_shingle_set_overlaps_match_reference(texts, unit, width):
    actual = list(Shingling(unit, width).sets(pa.array(texts, pa.string())).rows())
    expected = [shingles(text, unit, width) for text in texts]
    overlaps = [[len(np.intersect1d(a, b)) for a in actual] for b in actual]
    assert overlaps == [[len(a & b) for a in expected] for b in expected]


def test_chunking_does_not_split_drop_or_duplicate_texts():
    texts = pa.array(["a" * 500, None, "", "b" * 5_000, "c"] * 20)
    chunks = list(arrays.chunks(texts, 2_000))
    assert len(chunks) > 10 and pa.concat_arrays(chunks) == texts


def make_set_pairs(
    num_shared: int, num_extra: int, num_pairs: int
) -> list[RaggedArray]:
    """Build two batches of random sets; the first of each pair has ``num_extra`` more elements."""
    supersets = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, num_shared + num_extra), np.uint64
    )
    batches = supersets, supersets[:, :num_shared]
    return [
        RaggedArray(rows.ravel(), np.arange(num_pairs + 1) * rows.shape[1])
        for rows in batches
    ]


@pytest.mark.parametrize(("common", "own"), [(1, 1), (4, 1), (30, 70), (900, 100)])
def test_signature_match_rate_approximates_jaccard_similarity(common, own):
    first, second = (signatures(rows, 128) for rows in make_set_pairs(common, own, 400))
    assert EMPTY_BIN not in second
    assert np.mean(first == second) == pytest.approx(common / (common + own), abs=0.015)


@pytest.mark.parametrize("size", [5, 50, 1_000])
@pytest.mark.parametrize(
    ("similarity", "recall"), [(LINE_SIMILARITY, 0.99), (document_similarity(), 0.9995)]
)
def test_lsh_bands_meet_recall_target_at_similarity_threshold(similarity, recall, size):
    batches = make_set_pairs(size * 4 // 5, size // 5, 4_000)
    first, second = (
        band_keys(rows, similarity.bands, similarity.band_size) for rows in batches
    )
    assert (first == second).any(axis=1).mean() >= recall
