"""Small synthetic test corpora and brute-force reference implementations of shared steps."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from importlib.resources import files
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sol", "vi", "na"],
    "bb": ["sch", "ung", "ei", "ör", "zu", "pf", "ach", "be"],
    "cc": ["да", "ни", "ро", "ша", "ев", "ку", "зо", "лы"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\r\nthree\n\n",
    "12 34 !!! ###",
    "non\u00a0breaking\u2003spaces\x85stay\x1cin\x00words",
    "ÉCOLE école İ ß 漢字とカナ \U0001f600\U0001f600",
    "it's we'LL I'd've 'tis ''s <|endoftext|>",
    "x" * 5_000,
    " " * 3_000 + "late",
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], marker: Hashable) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{marker}x{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, coalesced to three partitions."""
    rows = [
        (i, text, "aa", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, unit: str, width: int) -> set[tuple]:
    units = (
        split_words(ascii_lower(text))
        if unit == "word"
        else ascii_lower(text).strip(" \t\n\r\x0b\x0c")
    )
    starts = range(max(len(units) - width + 1, min(len(units), 1)))
    return {tuple(units[start : start + width]) for start in starts}


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_similarity_clusters(
    sets: Mapping[Hashable, set], threshold: Fraction = Fraction(4, 5)
) -> dict:
    """Map each key to the smallest key in its cluster, using all-pairs Jaccard similarity."""
    edges = (
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    )
    return reference_connected_components(sets, edges)


def run_sql_file(name: str, **tables: DataFrame) -> tuple[list[str], list[tuple]]:
    """Run a packaged SQL file in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        result = connection.execute(
            (files("orderloom.llm") / "sql" / f"{name}.sql").read_text()
        )
        return [column[0] for column in result.description], result.fetchall()
