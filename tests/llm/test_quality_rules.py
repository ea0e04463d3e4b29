"""Test quality metrics against reference SQL, and policies on synthetic low-quality texts."""

import pytest

from orderloom.llm.quality_rules import (
    RULES,
    STANDARD,
    STRICT,
    Policy,
    apply_policy,
    compute_quality_metrics,
    rule_ablations,
)
from orderloom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    run_sql_file,
)
from tests.support import assert_rows

CLEAN_TEXT = generate_text(0, 80)
LINES = [generate_text(seed, 20) for seed in range(4)]
FAILING_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {LINES[1]} {LINES[1]}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "duplicate_lines": CLEAN_TEXT + "\nmenu" * 5,
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1_000, 1_080))),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "abusive": f"{CLEAN_TEXT} Stupid, idiot!",
    "mostly_bullets": "\n".join(f" - {line}" for line in LINES),
    "cut_off_lines": "...\n".join(LINES),
    "short": generate_text(1, 20),
}


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        *FAILING_TEXTS.values(),
        CLEAN_TEXT,
        generate_text(0, 80, "cc"),
        CLEAN_TEXT.upper().replace(" ", "# "),
    ]
    return spark.createDataFrame(
        compute_quality_metrics(make_documents(spark, texts)).toArrow()
    )


def test_each_rule_flags_its_violation(ledger):
    failed_rules = [
        row.failed_rules for row in sorted(apply_policy(ledger, STRICT).collect())
    ]
    single_failures = [[rule] for rule in RULES if rule != "too_few_words"]
    assert failed_rules == [
        ["too_few_words", "short"],
        *single_failures,
        [],
        [],
        ["many_symbols", "shouting"],
    ]


def test_rule_ablation_matches_difference_between_policies(ledger):
    rows = ledger.collect()

    def get_passing_rows(rules):
        return {
            row
            for row in rows
            if not row.failure_bits & Policy("trial", tuple(rules)).mask
        }

    expected = []
    for rule in RULES:
        affected_rows = get_passing_rows(
            set(STANDARD.rules) - {rule}
        ) - get_passing_rows({*STANDARD.rules, rule})
        num_words = sum(row.n_words for row in affected_rows)
        num_failed = len(rows) - len(get_passing_rows([rule]))
        expected.append(
            (rule, rule in STANDARD.rules, num_failed, len(affected_rows), num_words)
        )
    assert_rows(rule_ablations(ledger, STANDARD), expected)


def test_metrics_match_reference_sql(spark, sample, tmp_path):
    passage = "a b c d e f g h"
    repetition_cases = [
        f"{passage} x {passage}",
        f"{passage} {passage.upper()}",
        "z " * 8,
        "z " * 9,
        passage,
        passage,
    ]
    boundary_cases = [
        "same\nsame\r\nsame\n \n \nsame",
        "z " * 30 + generate_text(0, 70),
        "z " * 31 + generate_text(0, 69),
    ]
    edge_case_df = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *FAILING_TEXTS.values(),
            *repetition_cases,
            *boundary_cases,
            generate_text(0, 60_000) * 2,
        ],
    )
    edge_case_df.write.parquet(str(tmp_path / "documents.parquet"))
    for folder in (sample, tmp_path):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, expected = run_sql_file("quality_measurements", documents=docs)
        assert_rows(quality_verdicts(spark, folder).select(columns), expected)


def test_filter_results_match_sample_labels(spark, sample):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    results = quality_verdicts(spark, sample).join(labels, "doc_id")
    pass_rates = dict(
        results.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.05
