"""Test CSV ingestion into bronze. All file contents, including malformed ones, are synthetic."""

import csv
import gzip
import io
import os
from datetime import date, datetime, time

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from orderloom.cli import main
from orderloom.datasets import PAYMENTS, REVIEWS
from orderloom.plans.bronze import ingest, ingest_lines
from orderloom.sources.csv_lines import read_lines
from orderloom.sources.literals import create_literal_df
from tests.samples import FEBRUARY, JANUARY, make_malformed_lines
from tests.support import assert_rows

HEADER = "order_id,payment_sequential,payment_value\n"


def write_landing_file(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


text = st.none() | st.text(' \t\n\r",\\#a0é\U0001f600', max_size=6)


def test_header_only_file_does_not_trigger_write_on_rerun(tmp_path, warehouse):
    write_landing_file(tmp_path, "order_payments/2024-01-01/a.csv", HEADER)
    for _ in range(2):
        ingest(tmp_path, warehouse, [PAYMENTS])
    assert warehouse.bronze(PAYMENTS).version().number == 1


def test_new_undated_file_gets_current_export_date(tmp_path, warehouse):
    write_landing_file(tmp_path, "order_payments.csv", HEADER + "o1,1,5\n")
    ingest(tmp_path, warehouse, [PAYMENTS])
    assert (
        abs((warehouse.bronze(PAYMENTS).read().first().export_date - date.today()).days)
        <= 1
    )


def test_overwritten_file_is_reingested_unless_folder_is_dated(tmp_path, warehouse):
    ingested_counts = []
    for day, value in [(JANUARY, "5"), (FEBRUARY, "6"), (FEBRUARY, "6")]:
        mtime = datetime.combine(day, time(12)).timestamp()
        for name in ("order_payments.csv", "order_payments/2023-12-01/a.csv"):
            os.utime(
                write_landing_file(tmp_path, name, f"{HEADER}o1,1,{value}\n"),
                (mtime, mtime),
            )
        ingested_counts.append(
            ingest(tmp_path, warehouse, [PAYMENTS])["order_payments"]
        )
    assert ingested_counts == [2, 1, 0]
    raw_df = warehouse.raw(PAYMENTS).select("payment_value", "export_date")
    assert_rows(raw_df, [("5", date(2023, 12, 1)), ("5", JANUARY), ("6", FEBRUARY)])


def test_ingests_compressed_file_with_unusual_column_names(tmp_path, warehouse):
    content = "ORDER_ID,Payment_Value,paid.by\no1,5,card\n"
    (tmp_path / "order_payments.csv.gz").write_bytes(gzip.compress(content.encode()))
    ingest(tmp_path, warehouse, [PAYMENTS])
    raw_df = warehouse.raw(PAYMENTS).select(*PAYMENTS.csv_columns, "`paid.by`")
    assert_rows(raw_df, [("o1", None, "5", "card")])


def test_missing_landing_zone_raises(tmp_path, warehouse):
    with pytest.raises(FileNotFoundError):
        ingest(tmp_path / "nowhere", warehouse)


MALFORMED_CSV_CASES = {
    "unclosed quote": 'o,1,"5\n',
    "two stray quotes": 'o,1,"5\no,2,5\no,"3,5\n',
    "text after a quote": 'o,"1"x,5\n',
    "surplus field": "o,1,12,50\n",
    "missing field": "o,1\n",
    "surplus field beside a line break": 'o,1,"a\nb"\no,1,12,50\n',
}


@pytest.mark.parametrize("damage", ["unclosed quote", "surplus field"])
def test_stream_fails_on_malformed_file_until_fixed(
    tmp_path, warehouse, capsys, damage
):
    name = "order_payments/2024-01-01/a.csv"
    command = ["stream", "bronze_order_payments", str(tmp_path), warehouse.root]
    write_landing_file(tmp_path, name, HEADER + MALFORMED_CSV_CASES[damage] + "o,2,5\n")
    assert main(command) == 1 and name in capsys.readouterr().err
    write_landing_file(
        tmp_path, name, HEADER.replace("\n", "\r\n") + 'o,1,"a\r\nb"\r\n'
    )
    assert main(command) == 0
    assert_rows(
        warehouse.raw(PAYMENTS).select(PAYMENTS.csv_columns), [("o", "1", "a\r\nb")]
    )


def test_quarantines_malformed_lines_and_ingests_valid_lines(spark, warehouse):
    lines_df = create_literal_df(
        spark,
        make_malformed_lines(),
        "file_name string, line_no long, line_text string",
    )
    bronze = warehouse.table("bronze", "lines")
    quarantine = warehouse.quality("lines")
    for _ in range(2):
        single_file_df = lines_df.filter("file_name = 'plain.csv'")
        ingest_lines(
            single_file_df, ["customer_id", "customer_city"], bronze, quarantine
        )
    cities = {row.customer_id: row.customer_city for row in bronze.read().collect()}
    assert bronze.read().count() == 5
    assert cities == {
        "c1": "porto, velho",
        "c2": 'say "hi"',
        "c8": " padded ",
        "c9": 'long "text", ' * 5000,
        None: None,
    }
    quarantined_ids = sorted(row.line_text[:2] for row in quarantine.read().collect())
    assert quarantined_ids == ["c3", "c4", "c5", "c6", "c7"]


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    line_counts = {"a.csv": 900, "b.csv": 3}
    for name, line_count in line_counts.items():
        write_landing_file(
            tmp_path, name, "".join(f"{i + 1}\r\n" for i in range(line_count))
        )
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == sum(line_counts.values())
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_salvage_appends_valid_rows_to_bronze_idempotently(tmp_path, warehouse):
    write_landing_file(tmp_path, "order_payments/2024-01-01/a.csv", HEADER + "o1,1,5\n")
    ingest(tmp_path, warehouse, [PAYMENTS])
    malformed_path = write_landing_file(
        tmp_path, "damaged/2024-02-01/a.csv", HEADER + '"o2,1,5\no3,1,7\n'
    )
    for _ in range(2):
        assert (
            main(["salvage", PAYMENTS.name, str(malformed_path), warehouse.root]) == 0
        )
    raw_df = warehouse.raw(PAYMENTS).select(PAYMENTS.raw_schema.names)
    assert_rows(raw_df, [("o1", "1", "5", JANUARY), ("o3", "1", "7", FEBRUARY)])
    quarantined_df = warehouse.quality("malformed_lines").read()
    assert_rows(quarantined_df.select("line_no", "line_text"), [(2, '"o2,1,5')])
