"""Test source mixing: per-source targets, shard quota allocation and sampled rows."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.mixing import (
    capped_targets,
    cyclic_weights,
    mix_sources,
    shard_quotas,
)
from orderloom.sources.literals import create_literal_df
from tests.llm.corpus import generate_text, split_words
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("interpreted")

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 12 + ["Z", "a", "a", "a", "a", "é", None, None]
ROWS = [(i, generate_text(i, 5 + i % 23), SOURCES[i % 20]) for i in range(2_000)]
ROWS += [
    (None, "no id", "a"),
    (-1, None, "a"),
    (-2, "", "blank"),
    *[(-3, "said twice", "Z")] * 2,
]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 10**6), max_size=9))
def test_capped_targets_match_iterative_redistribution(word_counts):
    sizes = dict(enumerate(word_counts))
    weights = cyclic_weights(5, 2, 1)(list(sizes))
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        remaining, total_weight = sum(word_counts) - sum(capped.values()), sum(
            weights[name] for name in uncapped
        )
        shares = {
            name: Fraction(remaining * weights[name], total_weight) for name in uncapped
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if shares[name] > 3 * sizes[name]
            }
        ):
            break
        capped |= newly_capped
    assert capped_targets(sizes, weights, sum(word_counts), 3) == shares | capped


@pytest.mark.parametrize("shards", [1, 5, 64])
def test_shard_quotas_are_exact_balanced_and_disjoint(shards):
    quotas = np.array([400_000_000, 0, 3, 977])
    offsets, counts = map(
        np.array,
        zip(*(shard_quotas(quotas, shards, shard, 0) for shard in range(shards))),
    )
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_shard_quota_distribution_matches_global_shuffle():
    samples = [
        shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0] for seed in range(2_000)
    ]
    assert np.mean(samples) == pytest.approx(60, abs=0.5)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_mixing_is_deterministic_and_meets_targets_in_every_shard(spark):
    def mix(rows):
        docs = create_literal_df(spark, rows, SCHEMA)
        return mix_sources(docs, cyclic_weights(5, 2, 1), shards=4, block_words=32)

    mixture = mix(ROWS)
    sampled_rows = mixture.rows.collect()
    audit_rows = mixture.ledger.collect()
    assert_rows(mix(ROWS[::-1]).rows, sampled_rows)
    assert_rows(
        [row[:3] for row in audit_rows],
        [(doc_id, s, len(split_words(t))) for doc_id, t, s in ROWS],
    )

    by_source = defaultdict(list)
    for row in audit_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    weights = {"Z": 5, "a": 2, "blank": 1, "hot": 5, "é": 2, None: 1}
    total = sum(sizes.values())
    for source, target in capped_targets(sizes, weights, total, 3).items():
        rows = by_source[source]
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], float(target))
        }
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)
        for shard in range(4):
            texts = [
                row.text
                for row in sampled_rows
                if (row.shard, row.source) == (shard, source)
            ]
            assert len(split_words(" ".join(texts))) == pytest.approx(
                target / 4, abs=0.025 * total
            )

    expected_counts = Counter()
    for row in audit_rows:
        expected_counts[row.doc_id] += row.taken // (row.size or 1)
    assert Counter(row.doc_id for row in sampled_rows) == expected_counts
    for shard, count in Counter(row.shard for row in sampled_rows).items():
        assert sorted(row.slot for row in sampled_rows if row.shard == shard) == list(
            range(count)
        )


def test_oversized_budget_repeats_weighted_sources_up_to_max_epochs(spark):
    docs = create_literal_df(
        spark, [(1, "a b", "x"), (2, "c", "x"), (3, "d", "unweighted")], SCHEMA
    )
    mixture = mix_sources(
        docs, {"x": 0.5, "absent": 0.5}, total_words=100, max_epochs=2
    )
    assert_rows(
        mixture.rows.select("doc_id", "epoch"), [(1, 0), (1, 1), (2, 0), (2, 1)]
    )
