"""Tests for column expressions and typed rental facts."""

import re
from calendar import timegm
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan, pi

import pytest
from pyspark.sql import functions as F

from kerbline.facts import rental_facts, filter_positive_duration
from kerbline.functions import (
    csv_fields,
    decimal_number,
    epoch_seconds,
    exact_cent_sums,
    finite,
    great_circle_km,
    utc_day,
)
from kerbline.session import settings
from kerbline.sources.tables import Tables
from tests.comparing import to_tuples
from tests.samples import INVALID_TIMESTAMPS, make_df, make_rental


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in to_tuples(df.select(expression))]


@pytest.mark.parametrize(
    "session",
    [
        {},
        {"spark.sql.session.timeZone": "America/New_York"},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        },
    ],
)
def test_timestamps_parse_strictly_as_utc_regardless_of_session_config(spark, session):
    valid_timestamps = [
        "1970-01-01 00:00:01",
        "1969-12-31 23:59:59",
        "2024-03-10 02:30:00",
    ]
    with settings(spark, session):
        assert evaluate(spark, epoch_seconds("value"), valid_timestamps) == [
            1,
            -1,
            1_710_037_800,
        ]
        assert set(evaluate(spark, epoch_seconds("value"), INVALID_TIMESTAMPS)) == {
            None
        }
        days = evaluate(spark, utc_day(epoch_seconds("value")), valid_timestamps)
    assert days == [date(1970, 1, 1), date(1969, 12, 31), date(2024, 3, 10)]


def test_epoch_seconds_rejects_malformed_timestamps(spark):
    """Check strings within edit distance 2 of a timestamp against a regex and Python's parser."""

    def generate_edits(text):
        return {
            text[:pos] + char + text[pos + num_deleted :]
            for pos in range(len(text) + 1)
            for char in ("", *"09-+: .TZ\t")
            for num_deleted in (0, 1)
        }

    def parse_strict(text):
        with suppress(ValueError):
            if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text):
                return timegm(datetime.fromisoformat(text).timetuple())
        return None

    texts = sorted(
        {
            edit2
            for edit1 in generate_edits("2124-12-21 13:45:56")
            for edit2 in generate_edits(edit1)
        }
    )
    texts += [
        f"2024-01-01 {time}"
        for time in ("1:2:3:00", "1:2+3:00", "10 +1:00", "1:2:3+01")
    ]
    assert evaluate(spark, epoch_seconds("value"), texts) == [
        parse_strict(text) for text in texts
    ]


def test_finite_replaces_nan_and_infinities_with_null(spark):
    values = [1.5, -1e308, nan, inf, -inf, None]
    assert evaluate(spark, finite("value"), values, "double") == [
        1.5,
        -1e308,
        *[None] * 4,
    ]


def test_exact_cent_sums_rounds_half_up_and_sums_oversized_amounts_separately(spark):
    amounts = spark.createDataFrame(
        [(1.005,), (2.675,), (-0.015,), (1e30,), (None,)], "a double"
    )
    assert to_tuples(amounts.agg(*exact_cent_sums("a"))) == [(Decimal("3.67"), 1e30)]


def test_decimal_number_parses_only_decimal_strings(spark):
    texts = [
        "-1.5",
        "2.",
        ".5",
        "1.0E7",
        "45f",
        "3d",
        "0x1p3",
        "$5",
        "1,200.50",
        "NaN",
        ".",
    ]
    assert evaluate(spark, decimal_number("value"), texts) == [
        -1.5,
        2,
        0.5,
        1e7,
        *[None] * 7,
    ]


def test_csv_fields_splits_on_unquoted_commas(spark):
    lines = ["", "a,,b,", ',"a,b",c', 'a,"never closed,b']
    expected = [[""], ["a", "", "b", ""], ["", '"a,b"', "c"], ["a", '"never closed,b']]
    assert evaluate(spark, csv_fields("value"), lines) == expected


def test_csv_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'x""' * 200_000 + '",end'
    assert evaluate(spark, F.size(csv_fields("value")), [line]) == [2]


def test_great_circle_distances(spark):
    position_type = "struct<latitude: double, longitude: double>"
    pairs = [
        ((0.0, 179.5), (0.0, -179.5)),
        ((90.0, 0.0), (-90.0, 0.0)),
        ((1.0, 2.0), None),
    ]
    df = spark.createDataFrame(pairs, f"here {position_type}, there {position_type}")
    distances = [km for (km,) in to_tuples(df.select(great_circle_km("here", "there")))]
    assert distances == [pytest.approx(6371 * pi / 180), pytest.approx(6371 * pi), None]


def test_facts_keep_non_positive_durations_until_filtered(spark):
    rows = [make_rental("a", 0, 1.5), make_rental("b", 2, 1), make_rental("c", 2, 2)]
    facts = rental_facts(make_df(spark, "rental_transactions", rows))
    assert to_tuples(facts.select("seconds", "hours")) == [
        (5400, 1.5),
        (-3600, -1),
        (0, 0),
    ]
    assert to_tuples(filter_positive_duration(facts).select("rental_id")) == [("a",)]


def test_duration_filter_parses_timestamps_once_and_prunes_columns(
    spark, small_dir, capsys
):
    filter_positive_duration(Tables.parquet(spark, small_dir).facts).select(
        "hours"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("try_cast(rental_start_time") == 1
    assert "ReadSchema: struct<rental_start_time:string,rental_end_time:string>" in plan
