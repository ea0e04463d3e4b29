"""Document quality rules, with failures recorded in a bitmask.

Texts are scanned once to compute metrics and evaluate every rule. A policy is just a mask over the
stored bits, so changing it or running rule ablations never rescans the texts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from orderloom.llm import arrays
from orderloom.llm.arrays import RaggedArray
from orderloom.llm.frames import map_texts, with_struct_fields

# Failure condition for each rule. A rule's position sets its bit, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "one_word_dominates": "100 * top_word_count > 30 * n_words",
    "abusive": "n_blocked_words >= 2 AND 1000 * n_blocked_words > n_words",
    "mostly_bullets": "n_lines >= 3 AND 100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_lines >= 3 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "short": "n_words < 50",
}

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letters",
    "n_capitals",
    "top_word_count",
    "n_blocked_words",
)

# Default blocklist of common English insults. Replace it with a list that suits the corpus.
INSULTS = tuple(
    """asshole bastard bitch cretin disgusting dumb fool idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag stupid trash worthless""".split()
)

_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
_REPEAT_WINDOW = 8


class Policy(NamedTuple):
    """A versioned set of rejection rules. Published versions must not change."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def rejects(self) -> Column:
        """Return a predicate for rows whose ``failure_bits`` include any of this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask) != 0


BASE = Policy("base-1", ("too_few_words", "repeated_passages"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "many_symbols",
        "odd_word_length",
        "duplicate_lines",
        "shouting",
        "few_letters",
        "one_word_dominates",
        "mostly_bullets",
        "cut_off_lines",
    ),
)
STRICT = Policy("strict-1", (*STANDARD.rules, "abusive", "short"))


def compute_quality_metrics(
    docs: DataFrame, blocked_words: Sequence[str] = INSULTS
) -> DataFrame:
    """Replace each row's ``text`` with the :data:`MEASUREMENTS` columns and ``failure_bits``.

    Lines are split on line feeds, and blank lines are ignored. ``n_repeat_words`` counts the words
    in 8-word windows that occur more than once in the text. Every non-ASCII character counts as a
    letter, so no script is penalised. Blocklist matching ignores ASCII case and punctuation. Null
    or empty texts get 0 for every metric and so fail ``too_few_words``. Duplicate rows are kept.
    """
    blocked_hashes = _letter_run_hashes(
        arrays.to_utf8_bytes(pa.array([" ".join(blocked_words)]))
    ).values

    def compute_metrics(texts: pa.Array) -> pa.Array:
        data = arrays.to_utf8_bytes(texts)
        counts = (
            _character_counts(data)
            | _word_counts(data, blocked_hashes)
            | _line_counts(data)
        )
        return pa.StructArray.from_arrays(
            [counts[name] for name in MEASUREMENTS], MEASUREMENTS
        )

    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    metrics = with_struct_fields(docs, map_texts(compute_metrics, schema, "text")).drop(
        "text"
    )
    bits = (
        expr(condition).cast("long") * (1 << bit)
        for bit, condition in enumerate(RULES.values())
    )
    return metrics.withColumn("failure_bits", sum(bits))


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, the policy's ``failed_rules`` and the ``policy`` version."""
    failed_rules = [
        when(Policy(rule, (rule,)).rejects(), rule) for rule in policy.rules
    ]
    return metrics.withColumns(
        {
            "kept": ~policy.rejects(),
            "failed_rules": array_compact(array(*failed_rules)).cast("array<string>"),
            "policy": lit(policy.version),
        }
    )


def rule_ablations(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count, per rule, the documents that fail it and those whose outcome depends on it alone.

    ``docs_decided`` and ``words_decided`` are what the policy would recover by removing the rule
    or, for a rule outside the policy, lose by adding it. ``metrics`` is first aggregated to one row
    per bitmask. Empty input returns no rows.
    """
    bitmask_totals = metrics.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(name).alias("rule"), lit(1 << bit).cast("long").alias("flag"))
        for bit, name in enumerate(RULES)
    ]
    bits, flag = col("failure_bits"), col("flag")
    is_failure = (bits.bitwiseAND(flag) != 0).cast("long")
    is_sole_failure = (bits.bitwiseAND(flag.bitwiseOR(policy.mask)) == flag).cast(
        "long"
    )
    return (
        bitmask_totals.select("*", inline(array(*rules)))
        .groupBy("rule", (flag.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(is_failure * col("docs")).alias("docs_failed"),
            F.sum(is_sole_failure * col("docs")).alias("docs_decided"),
            F.sum(is_sole_failure * col("words")).alias("words_decided"),
        )
    )


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 32) - np.uint8(ord("a")) < 26


def _character_counts(data: RaggedArray) -> dict[str, np.ndarray]:
    values = data.values
    return {
        "word_chars": data.totals(
            arrays.is_word_byte(values) & arrays.is_code_point_start(values)
        ),
        "n_symbols": data.totals(
            np.any([values == symbol for symbol in _SYMBOLS], axis=0)
        ),
        "n_letters": data.totals(_is_ascii_letter(values) | (values >= 0xC0)),
        "n_capitals": data.totals(values - np.uint8(ord("A")) < 26),
    }


def _letter_run_hashes(data: RaggedArray) -> RaggedArray:
    """Hash each run of letters after ASCII lowercasing."""
    is_letter = _is_ascii_letter(data.values) | (data.values >= 0x80)
    letters = np.maximum(arrays.lower_ascii(data).values * is_letter, ord(" "))
    return arrays.word_hashes(RaggedArray(letters, data.bounds))


def _word_counts(
    data: RaggedArray, blocked_hashes: np.ndarray
) -> dict[str, np.ndarray]:
    words = arrays.word_hashes(data)
    normalized_words = _letter_run_hashes(data)
    row_ids = words.owners
    # Salt the hashes per text so the same word in different texts is counted separately.
    salts = arrays.mix64(row_ids.astype(np.uint64))
    top_word_count = np.zeros(len(words.lengths), np.int64)
    np.maximum.at(top_word_count, row_ids, _occurrence_counts(words.values + salts))

    starts = np.flatnonzero(
        np.arange(len(row_ids)) + _REPEAT_WINDOW <= words.bounds[1:][row_ids]
    )
    windows = (arrays.window_hashes(words.values, _REPEAT_WINDOW) + salts)[starts]
    in_repeat = np.zeros(len(row_ids), bool)
    in_repeat[
        starts[_occurrence_counts(windows) > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True

    is_blocked = pc.is_in(normalized_words.values, pa.array(blocked_hashes)).to_numpy(
        zero_copy_only=False
    )
    return {
        "n_words": words.lengths,
        "n_repeat_words": words.totals(in_repeat),
        "top_word_count": top_word_count,
        "n_blocked_words": normalized_words.totals(is_blocked),
    }


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, how many times its value occurs in the array."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]


def _line_counts(data: RaggedArray) -> dict[str, np.ndarray]:
    counts = []
    for text in data.rows():
        lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
        bullets = sum(line.lstrip().startswith(_BULLETS) for line in lines)
        ellipses = sum(line.rstrip().endswith(_ELLIPSES) for line in lines)
        counts.append((len(lines), len(lines) - len(set(lines)), bullets, ellipses))
    names = ("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines")
    return dict(zip(names, np.array(counts, np.int64).T))
