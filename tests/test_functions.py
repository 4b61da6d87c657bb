"""Tests of the date, CSV field, money and name functions against plain Python results."""

import datetime
import math
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, IntegerType

from sellthrough.functions import dates
from sellthrough.functions.fields import parse_field
from sellthrough.functions.money import (
    DECIMAL_TYPE,
    is_positive,
    safe_divide,
    round_to_cents,
    decimal_sum,
    decimal_sum_or_null,
)
from sellthrough.functions.text import normalize_name
from tests.support import assert_same_rows, make_df, settings


def parse_date_strict(text: str) -> datetime.date | None:
    for pattern, date_format in [
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        (r"\d\d/\d\d/\d{4}", "%d/%m/%Y"),
    ]:
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def one_edit_away(text: str) -> set[str]:
    return {
        text[:index] + character + text[index + skip :]
        for index in range(len(text) + 1)
        for character in ["", *"0139-/+ T:.\t\n\0é٣"]
        for skip in (0, 1)
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_requires_valid_date_and_exact_format(spark, ansi):
    seeds = [
        "2024-02-29",
        "29/02/2024",
        "2023-12-31",
        "31/12/2023",
        "0001-01-01",
        "01/01/1000",
        "2024-1-5",
        "5/1/2024",
    ]
    texts = sorted(set().union(*map(one_edit_away, seeds)))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = (
            make_df("text string", zip(texts))
            .repartition(2)
            .select("text", dates.parse_date("text"))
            .collect()
        )
    assert dict(parsed) == {text: parse_date_strict(text) for text in texts}


def test_alternative_date_formats_are_opt_in():
    df = make_df("text string", [("05.01.2024",), ("05/01/2024",), (None,)])
    day = datetime.date(2024, 1, 5)
    parsed_df = df.select(
        dates.parse_date("text"), dates.parse_date("text", ["dd.MM.yyyy"])
    )
    assert_same_rows(parsed_df, [(None, day), (day, day), (None, None)])


def test_calendar_arithmetic():
    df = make_df(
        "day date", [(datetime.date(2024, 2, 29),), (datetime.date(1900, 2, 3),)]
    )
    result_df = df.select(
        dates.month_label("day"),
        dates.parse_month_label(dates.month_label("day")) == dates.month_start("day"),
        dates.month_key("day"),
        dates.days_in_month("day"),
        dates.calendar_months_between(lit(datetime.date(2024, 3, 1)), "day"),
        dates.is_weekday("day"),
    )
    assert_same_rows(
        result_df,
        [
            ("2024|02", True, 202402, 29, 1, True),
            ("1900|02", True, 190002, 28, 1489, False),
        ],
    )


@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            IntegerType(),
            {"007": 7, "+3": 3, "-2147483648": -(2**31)},
            [" 2", "2 ", "2\n", "7.0", "2147483648", "C7"],
        ),
        (
            DoubleType(),
            {" 2.5 ": 2.5, "1e2": 100.0, ".5": 0.5, "NaN": math.nan},
            ["1,5", "$3", "12d", "0x1p3", " "],
        ),
    ],
)
def test_unparseable_field_becomes_null(data_type, readable, unreadable):
    expected = {**readable, **dict.fromkeys(unreadable)}
    parsed_df = make_df("text string", zip(expected)).select(
        "text", parse_field(col("text"), data_type)
    )
    assert_same_rows(parsed_df, expected.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_sum_matches_python_decimal_across_magnitudes(spark, ansi):
    rng = random.Random(7)
    values = [
        (
            digits,
            float(
                Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(
                    -rng.choice([0, 2, 6])
                )
            ),
        )
        for digits in range(1, 26)
        for _ in range(200)
    ]
    values += [
        (0, value)
        for value in (
            999_999_999.999999,
            1e9,
            -1e9,
            1_000_000_000.5,
            0.5,
            1.5,
            -2.5,
            0.000001,
        )
    ]
    expected = defaultdict(int)
    for group, value in values:
        expected[group] += int(Decimal(repr(value)).scaleb(6))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        totals_df = (
            make_df("size int, value double", values)
            .repartition(5)
            .groupBy("size")
            .agg(decimal_sum("value"))
        )
        assert totals_df.dtypes[1][1] == DECIMAL_TYPE
        micros = {
            group: int(f"{value:.6f}".replace(".", ""))
            for group, value in totals_df.collect()
        }
    # Above 2 ** 53, a double has no unique shortest decimal representation, so only its leading digits are comparable.
    assert {group: value for group, value in micros.items() if group <= 15} == {
        g: expected[g] for g in range(16)
    }
    assert micros == pytest.approx(dict(expected), rel=1e-13)


def test_decimal_sum_preserves_decimal_and_integer_precision():
    decimals = [
        Decimal("123456789012345678901.123456"),
        Decimal("-999999999.999999"),
        Decimal("0.000002"),
    ]
    integers = [2**63 - 1, 2**63 - 1, -5]
    totals_df = make_df(f"a {DECIMAL_TYPE}, b bigint", zip(decimals, integers)).agg(
        decimal_sum("a"), decimal_sum("b")
    )
    assert tuple(totals_df.first()) == (sum(decimals), sum(integers))


def test_decimal_sum_nets_refunds_exactly_and_skips_null_and_non_finite_values():
    groups = {
        "cancel": [0.1, 0.2, -0.3],
        "mixed": [1.5, None, math.nan, math.inf],
        "none": [None, -math.inf],
    }
    df = make_df(
        "name string, value double",
        [(name, value) for name in groups for value in groups[name]],
    )
    totals_df = df.groupBy("name").agg(
        decimal_sum("value"), decimal_sum_or_null("value")
    )
    assert_same_rows(
        totals_df,
        [
            ("cancel", 0, 0),
            ("mixed", Decimal("1.5"), Decimal("1.5")),
            ("none", 0, None),
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_sum_raises_on_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="cannot be summed exactly"
    ):
        make_df("value double", [(1e33,), (5.0,)]).agg(decimal_sum("value")).collect()


def test_cents_round_half_away_from_zero():
    df = make_df("value double", [(1.005,), (0.285,), (-1.005,)])
    rounded_df = df.groupBy("value").agg(
        round_to_cents(decimal_sum("value")).cast("string")
    )
    assert dict(rounded_df.collect()) == {1.005: "1.01", 0.285: "0.29", -1.005: "-1.01"}


def test_is_positive_requires_finite_value_and_safe_divide_requires_positive_divisor():
    df = make_df("value double", zip([4.0, 0.0, -1.0, math.nan, math.inf, None]))
    assert_same_rows(df.filter(is_positive("value")), [(4.0,)])
    assert [row[0] for row in df.select(safe_divide(lit(2), "value")).take(3)] == [
        0.5,
        None,
        None,
    ]


def test_normalize_name_lowercases_strips_accents_and_collapses_whitespace():
    spellings = ["João  SÁ", "joa\u0303o\tsa\u0301", "\u00a0Joao\u00a0Sa\t"]
    normalized_df = make_df("name string", zip([*spellings, None])).select(
        normalize_name("name")
    )
    assert_same_rows(normalized_df, [("joao sa",)] * 3 + [(None,)])
