"""Test the string parsing, date and distance expressions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, to_date

from orderloom.functions import dates, parsing
from orderloom.functions.geo import distance_km
from orderloom.sources.literals import create_literal_df

UNPARSEABLE_CASES = dict.fromkeys(
    [None, "", "  ", "n/a", "12,50", "Infinity", "1d", "0x10", "9" * 400]
)

CASES = {
    parsing.trimmed: {" a\t ": "a\t", "  ": "", None: None},
    parsing.upper_cased: {" são josé ": "SÃO JOSÉ", "a\t": "A\t"},
    parsing.number: {
        " -1.5 ": -1.5,
        ".5": 0.5,
        "+2.": 2.0,
        "1e3": 1000.0,
        **UNPARSEABLE_CASES,
    },
    parsing.integer: {
        "40.0": 40,
        " 2.7": 2,
        "-2.7": -2,
        "2147483647.9": 2147483647,
        "2147483648": None,
        **UNPARSEABLE_CASES,
    },
    parsing.money: {
        "1.005": Decimal("1.01"),
        "-1.005 ": Decimal("-1.01"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        **UNPARSEABLE_CASES,
    },
    parsing.wall_clock: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-02-29T23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "2024-05-01": datetime(2024, 5, 1),
        **dict.fromkeys(
            ["2024", "2023-02-29", "27/03/2024 16:40", "0000-00-00 00:00:00"]
        ),
        **UNPARSEABLE_CASES,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES)
def test_parser_returns_typed_value_or_null(spark, configure, parse, ansi):
    configure(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    df = create_literal_df(spark, [(text,) for text in CASES[parse]], "text string")
    assert dict(df.select("text", parse(col("text"))).collect()) == CASES[parse]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_date_arithmetic_is_unaffected_by_day_skipped_in_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [(datetime(1994, 12, 31, 23, 59), datetime(1995, 1, 1, 0, 1))]
    actual_df = create_literal_df(
        spark, timestamps, "a timestamp_ntz, b timestamp_ntz"
    ).select(
        dates.year_month("a"),
        dates.month_label(dates.month_number("a")),
        dates.days_between("a", "b"),
        dates.seconds_between("a", "b"),
        dates.date_key(to_date("a")),
    )
    assert tuple(actual_df.first()) == ("1994-12", "1994-12", 1, 120, 19941231)


def test_distance_is_great_circle_or_null_for_invalid_coordinates(spark):
    endpoints = [
        (0.0, 0.0, 0.0, 180.0),
        (10.0, 20.0, 11.0, 20.0),
        (91.0, 0.0, 0.0, 0.0),
        (None,) * 4,
    ]
    df = create_literal_df(spark, endpoints, "a double, b double, c double, d double")
    actual = [km for (km,) in df.select(distance_km(("a", "b"), ("c", "d"))).collect()]
    assert actual == [pytest.approx(20015.087), pytest.approx(111.19493), None, None]
