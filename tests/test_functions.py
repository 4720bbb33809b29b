import csv
import io
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.support import configured, collect_tuples
from tillbook.functions import dates, money, text
from tillbook.rules import DEFAULT_RULES, Rules, ShortageRules

fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(collect_tuples(df, "value", column_fn(col("value"))))


def round_half_up(fraction, digits):
    magnitude = int(abs(fraction) * 10**digits + Fraction(1, 2))
    return Decimal(magnitude if fraction >= 0 else -magnitude).scaleb(-digits)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_requires_exact_format_and_valid_date(spark, ansi):
    valid = dict.fromkeys(
        ["2020-07-04", "7/4/2020", "07/04/2020", "7/04/2020"], date(2020, 7, 4)
    )
    invalid = [
        "2020-7-4",
        "2/30/2020",
        "2021-02-29",
        "13/1/2020",
        "7/4/20",
        "2020-07-04 10:00:00",
        "0000-01-01",
    ]
    invalid += [
        "",
        " 2020-07-04",
        "2020-07-04 ",
        "2020-07-04\n",
        "+12020-07-04",
        "007/4/2020",
        None,
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = apply(
            spark,
            lambda value: dates.parse_date(value, DEFAULT_RULES.date_formats),
            [*valid, *invalid],
        )
    assert parsed == valid | dict.fromkeys(invalid)


def test_parse_date_uses_first_matching_custom_format(spark):
    formats = [
        "M/d/yyyy",
        "d/M/yyyy",
        "dd.MM.yyyy",
        "d MMM yyyy",
        "yyyy-MM-dd'T'HH:mm:ss",
    ]
    expected = {
        "3/4/2022": date(2022, 3, 4),
        "13/4/2022": date(2022, 4, 13),
        "02.05.2023": date(2023, 5, 2),
        "02x05x2023": None,
        "9 Feb 2022": date(2022, 2, 9),
        "2022-02-09T23:30:00": date(2022, 2, 9),
    }
    assert (
        apply(spark, lambda value: dates.parse_date(value, formats), expected)
        == expected
    )


def test_standard_time_requires_valid_time_of_day(spark):
    expected = {"0:00:00": "00:00:00", "7:06:11": "07:06:11", "23:59:59": "23:59:59"}
    expected |= dict.fromkeys(
        ["24:00:00", "7:6:11", "07:60:00", "07:00", "noon", "", "07:00:00 ", None]
    )
    assert apply(spark, dates.standard_time, expected) == expected


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**13)), min_size=50
    )
)
def test_division_rounding_matches_exact_fractions(spark, pairs):
    ties_and_near_ties = [
        (1, 2000),
        (-1, 2000),
        (1, 2),
        (-3, 2),
        (10**12, 2 * 10**12 + 1),
        (10**10, 2 * 10**13 + 1),
    ]
    pairs = pairs + ties_and_near_ties
    rows = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100, denominator)
        for numerator, denominator in pairs
    ]
    df = spark.createDataFrame(
        rows, f"part {money.MONEY_TYPE}, whole {money.MONEY_TYPE}, count bigint"
    )
    numerator = col("part")
    denominator = col("whole")
    sql_exprs = expr(money.percent_sql("part", "whole")), expr(
        money.ratio_sql("part", "whole")
    )
    quotients = [Fraction(*pair) for pair in pairs]
    assert collect_tuples(
        df,
        money.divide_by_count(numerator, col("count")),
        money.percent(numerator, denominator),
        *sql_exprs,
    ) == [
        (
            round_half_up(exact / 100, 2),
            *[float(round_half_up(100 * exact, 1))] * 2,
            float(round_half_up(exact, 1)),
        )
        for exact in quotients
    ]


@fast_settings
@given(
    st.lists(st.lists(st.text(' ,"\\$1aé☕\r'), min_size=1, max_size=6), min_size=40)
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    expected = {
        to_csv_line(fields): fields for fields in [*records, ['x"' * 100_000, "after"]]
    }
    assert apply(spark, text.csv_fields, expected) == expected
    assert not any(apply(spark, text.has_broken_quotes, expected).values())


def test_detects_malformed_quotes(spark):
    assert all(
        apply(
            spark, text.has_broken_quotes, ['"open,1', 'a"b,1', '"a"b,1', '1,"a""']
        ).values()
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "int",
            {"007": 7, "-0": 0, "2147483647": 2**31 - 1},
            ["2147483648", "+1", "1.0", " 1", "1\n", "١"],
        ),
        (
            "bigint",
            {"-9223372036854775808": -(2**63), "0" * 50 + "1": 1},
            ["9223372036854775808", "1e3"],
        ),
        (
            money.MONEY_TYPE,
            {"-4.5": Decimal("-4.50"), "0" * 50 + "1": 1},
            ["$4.50", "4.505", "4.", ".5", "1" + "0" * 16],
        ),
    ],
)
def test_cast_field_requires_well_formed_numbers_in_range(spark, data_type, good, bad):
    assert apply(
        spark, lambda value: text.cast_field(value, data_type), [*good, *bad]
    ) == good | dict.fromkeys(bad)


def test_sql_string_escapes_special_characters_in_templates(spark):
    literal = "it's {x} ${y} \\u0041 é"
    assert (
        spark.sql(
            f"SELECT {text.sql_string(literal)} FROM {{rows}}", rows=spark.range(1)
        ).first()[0]
        == literal
    )


def test_rules_from_dict_parses_primitive_values():
    rules = Rules.from_dict(
        {
            "calendar_end": "2024-12-31",
            "shortage": {"expense_spike": 1.35, "baseline_months": 6},
        }
    )
    assert rules == Rules(
        calendar_end=date(2024, 12, 31),
        shortage=ShortageRules(6, expense_spike=Decimal("1.35")),
    )
    assert (
        rules.shortage.explanations["EXPENSE_SPIKE"]
        == "Expenses are 35%+ above the 6-month average"
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"calender_end": "2024-12-31"},
        {"calendar_end": "2001-01-01"},
        {"date_formats": []},
        {"categories": [[1, "Rent", "Expense"]]},
        {"shortage": {"baseline_months": 0}},
    ],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        Rules.from_dict(settings)
