"""Test export builders. All IDs, locations and malformed values are synthetic."""

import csv
import random
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom import datasets
from orderloom.datasets import DATASETS, Dataset

RawRows = Mapping[Dataset, Sequence[tuple]]

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
EXPORT_DAYS = [
    date(2023, 9, 1),
    JANUARY,
    date(2024, 6, 1),
    date(2024, 8, 1),
    date(2024, 12, 1),
]


def make_raw_row(dataset: Dataset, *values: str | None, on: date = JANUARY) -> tuple:
    """Build a raw row from the leading values, padded with nulls, with export date ``on``."""
    return (*values, *[None] * (len(dataset.csv_columns) - len(values)), on)


def write_raw(path: Path, dataset: Dataset, rows: Iterable[tuple]) -> None:
    columns = [(name, pa.string()) for name in dataset.csv_columns]
    _write(path, pa.schema([*columns, ("export_date", pa.date32())]), rows)


def _write(path: Path, schema: pa.Schema, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_exports(folder: Path, rows: RawRows, lines: Iterable[tuple] = ()) -> str:
    """Write a Parquet export archive. Datasets missing from ``rows`` are written empty."""
    for dataset in DATASETS:
        write_raw(
            folder / f"{dataset.raw_table}.parquet", dataset, rows.get(dataset, [])
        )
    fields = [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ]
    _write(folder / "landing_lines.parquet", pa.schema(fields), lines)
    return str(folder)


def write_landing(folder: Path, rows: RawRows, file_name: str = "part.csv") -> str:
    """Write a landing zone with one CSV file per dataset and export date."""
    partitions = defaultdict(list)
    for dataset, dataset_rows in rows.items():
        for *values, export_date in dataset_rows:
            partitions[dataset, export_date].append(values)
    for (dataset, export_date), records in partitions.items():
        path = folder / dataset.name / f"export_date={export_date}" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [dataset.csv_columns, *records]
            )
    return str(folder)


def make_edge_case_rows(seed: int) -> dict[Dataset, list[tuple]]:
    """Generate random rows from small value pools to force ties, orphans and invalid values."""
    rng = random.Random(seed)

    def make_sampler(
        typical: Sequence, edge_cases: Sequence, edge_case_rate: float = 0.15
    ):
        return lambda: rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical
        )

    def make_id_sampler(prefix: str, count: int):
        edge_cases = [None, "", f" {prefix}1", f"{prefix.upper()}1"]
        edge_cases += [prefix + chr(code_point) for code_point in (0xFF5E, 0x1F600)]
        return make_sampler(
            [f"{prefix}{number}" for number in range(count)], edge_cases, 0.1
        )

    unparseable = [None, "", " ", "n/a", "12,50", "Infinity", "9" * 400]
    count = make_sampler(
        [*"123456"], [" 2", "2.0", "2.7", "-1", "0", "99999999999", *unparseable]
    )
    amount = make_sampler(
        ["10.00", "10", "19.99", "33.335", "0.01", "7.5", "48.20"],
        [
            "0",
            "-0.0",
            "-4.005",
            " 250 ",
            "9999999999999999.99",
            "99999999999999999",
            *unparseable,
        ],
    )
    size = make_sampler(
        ["10", "25.5", "300", "1200"], ["0", "-0", "-3", " 8 ", *unparseable]
    )
    degrees = make_sampler(
        [f"{rng.uniform(-30, -5):.6f}" for _ in range(40)], ["0", "200", *unparseable]
    )
    edge_case_prefixes = ["1037", " 01037 ", "", None]
    zip_prefix = make_sampler(
        ["01037", "20040", "30110", "40020", "50030"], edge_case_prefixes
    )
    city = make_sampler(
        ["vale alto", "VALE ALTO", " Vále Alto", "porto, velho", "serra"],
        [None, "", " ", "serra\t", 'the "old" mill', "two\nlines", "back\\slash"],
    )
    state = make_sampler(["AA", "bb", " CC "], [None, "", " "])
    category = make_sampler(
        ["casa", "jogos", " livros ", "moda"], [None, "", "CASA", "*", "novo"]
    )
    status = make_sampler(
        ["delivered", " Shipped", "DELIVERED"], [None, "", "canceled", "unavailable "]
    )
    invalid_times = [
        None,
        "",
        "pending",
        "2024",
        "2024-02-30 10:15:00",
        "27/03/2024 16:40",
    ]
    edge_case_times = [
        "2024-03-10 02:30:00",
        " 2024-06-01 ",
        "2023-12-31T23:59:59",
        *invalid_times,
    ]

    def make_order() -> tuple:
        purchased_at = datetime(2023, 8, 1) + timedelta(
            hours=rng.randrange(15 * 30 * 24)
        )
        times = [
            purchased_at + timedelta(hours=rng.randrange(-9, max_hours))
            for max_hours in (30, 90, 400)
        ]
        estimated_date = (purchased_at + timedelta(days=rng.randrange(-1, 14))).date()
        raw_times = [
            make_sampler([str(time)], edge_case_times)()
            for time in (purchased_at, *times, estimated_date)
        ]
        return order_id(), customer_id(), status(), *raw_times

    order_id = make_id_sampler("o", 70)
    customer_id = make_id_sampler("c", 30)
    product_id = make_id_sampler("p", 18)
    seller_id = make_id_sampler("s", 5)
    buyer_id = make_id_sampler("b", 40)
    review_id = make_id_sampler("r", 3)
    comment = make_sampler(
        [None, "fine"], ["", 'a "b", c\\', "one\r\ntwo\n\nthree \U0001f600", " "], 0.5
    )
    english_category = make_sampler(["home", "games ", "home"], [None, ""], 0.3)
    family = make_sampler(["Living", " Play"], [None, "", "Unassigned"], 0.3)
    row_factories = {
        datasets.ORDERS: (150, make_order),
        datasets.ITEMS: (
            420,
            lambda: (
                order_id(),
                count(),
                product_id(),
                seller_id(),
                amount(),
                amount(),
            ),
        ),
        datasets.PAYMENTS: (120, lambda: (order_id(), count(), amount())),
        datasets.REVIEWS: (110, lambda: (review_id(), order_id(), count(), comment())),
        datasets.CUSTOMERS: (
            60,
            lambda: (customer_id(), buyer_id(), zip_prefix(), city(), state()),
        ),
        datasets.SELLERS: (10, lambda: (seller_id(), zip_prefix(), city(), state())),
        datasets.PRODUCTS: (
            50,
            lambda: (
                product_id(),
                category(),
                *(sampler() for sampler in [count] * 3 + [size] * 4),
            ),
        ),
        datasets.CATEGORIES: (10, lambda: (category(), english_category(), family())),
        datasets.GEOLOCATION: (
            70,
            lambda: (zip_prefix(), degrees(), degrees(), city(), state()),
        ),
    }
    tables = {}
    for dataset, (row_count, make_row) in row_factories.items():
        rows = [(*make_row(), rng.choice(EXPORT_DAYS)) for _ in range(row_count)]
        sampled_rows = rng.sample(rows, row_count // 5)
        duplicate_rows = [(*row[:-1], rng.choice(EXPORT_DAYS)) for row in sampled_rows]
        tables[dataset] = rows + duplicate_rows
    return tables


def make_malformed_lines() -> list[tuple]:
    """Return numbered customer CSV lines covering every malformed case the loader handles."""
    header = "customer_id,customer_city,customer_state"
    files = {
        "plain.csv": [
            header,
            'c1,"porto, velho",AA',
            'c2,"say ""hi""",',
            "",
            header,
            "c3,short",
            "c4,a,b,surplus",
            'c5,"unclosed,AA',
            'c6,in"side,AA',
            'c7,"closed"early,AA',
            'c8," padded ",""',
            'c9,"' + 'long ""text"", ' * 5000 + '",AA',
            ",,",
        ],
        "marked.csv": [
            '\ufeff"customer_segment","customer_id","customer_id"\r',
            '"gold","first","second"\r',
            "\r",
            "a,b,c\r\r",
            '"customer_segment","customer_id","customer_id"',
        ],
        "bad_header.csv": ['customer_id,"city', "c1,x", 'customer_id,"city'],
        "header_only.csv": [header],
    }
    return [
        (name, 5 + 2 * i, line) for name in files for i, line in enumerate(files[name])
    ]
