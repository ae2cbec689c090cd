"""Example-based and round-trip tests for cell parsers and report calculations. Malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions import dates, headers, money, ratios, text
from ledgerloom.sources.tables import literal_table

few_examples = settings(max_examples=5, deadline=None, database=None)


def apply(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = literal_table(spark, [(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("cell"))).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts a function's expected output for each input, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases, data_type="string"):
        assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases

    return assert_cases


def test_clean_money(check):
    valid_cases = {
        "R$ 1.234,56": "1234.56",
        "-R$ 10,00": "-10",
        "R$ - 1 0 , 5": "-10.5",
        "R$\N{NO-BREAK SPACE}7\r\n": "7",
        "1234.5": "12345",
        "0,005": "0.01",
        "-0,005": "-0.01",
        "9" * 16 + ",99": "9" * 16 + ".99",
    }
    invalid_inputs = [
        None,
        "",
        "R$ -",
        "(10,00)",
        "1,2,3",
        ",5",
        "5,",
        "1e3",
        "--1",
        "RR$$ 1",
        "9" * 17,
        "NaN",
    ]
    check(
        money.clean_money,
        {
            **{k: Decimal(v) for k, v in valid_cases.items()},
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_parse_money_cell_prefers_finite_number_over_text(check):
    cases = {
        350.5: Decimal("350.5"),
        1.005: Decimal("1.01"),
        float("inf"): Decimal(9),
        None: Decimal(9),
        1e30: None,
    }
    check(lambda number: money.parse_money_cell(number, F.lit("R$ 9")), cases, "double")


def test_contract_total_is_null_on_overflow(check):
    instalment = F.lit(Decimal("10.50"))
    check(
        lambda count: money.contract_total(count, instalment),
        {-2: Decimal(-21), 2**62: None, None: None},
        "bigint",
    )


def test_clean_dates(check):
    invalid_inputs = [
        "31/02/2025",
        "5/1/25",
        "2025-1-5",
        "1/1/0000",
        "005/1/2025",
        "5/1/2025\n",
        "2025-01-05 10:00",
        None,
    ]
    valid_cases = dict.fromkeys(
        ["5/1/2025", " 05/01/2025 ", "2025-01-05"], date(2025, 1, 5)
    )
    check(dates.clean_dates, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_serial_to_date(check):
    cases = {
        45658.0: date(2025, 1, 1),
        45658.99: date(2025, 1, 1),
        -0.5: date(1899, 12, 29),
        1e12: None,
    }
    check(dates.serial_to_date, cases, "double")


def test_integer_parsing(check):
    check(
        text.clean_whole,
        {
            " 07 ": 7,
            "9" * 9: 10**9 - 1,
            "9" * 10: None,
            "-1": None,
            "2.0": None,
            "": None,
        },
    )


def test_month_label_parsing(check):
    cases = {
        "MARÇO/25": 3,
        "\t dezembro 2024": 12,
        "Maiores": 5,
        "marco": None,
        "jan": None,
        "Total": None,
        None: None,
    }
    check(dates.month_of_label, cases)


def test_date_from_parts_is_null_for_invalid_month(check):
    cases = {12: date(2025, 12, 1), 0: None, 13: None, 2**40: None}
    check(lambda month: dates.date_from_parts(F.lit(2025), month), cases, "bigint")


def test_shift_months_clamps_to_month_end_and_is_null_on_overflow(check):
    def get_shifted_key(months):
        return dates.date_to_key(dates.shift_months(F.lit(date(2024, 1, 31)), months))

    check(
        get_shifted_key,
        {1: 20240229, 2: 20240331, -2: 20231130, 100_000: None, -(2**63): None},
        "bigint",
    )


def test_period_keys(check):
    check(dates.month_key, {20250131: 20250101, 11231: 11201}, "int")
    check(dates.year_key, {20251231: 20250101}, "int")


def test_in_month_end_matches_last_ten_days(check):
    cases = {
        date(2025, 2, 18): False,
        date(2025, 2, 19): True,
        date(2024, 2, 19): False,
        date(2025, 1, 22): True,
    }
    check(lambda date_col: dates.in_month_end(date_col, 10), cases, "date")


def test_attainment_tiers(check):
    check(
        lambda actual: ratios.attainment_tier(actual, F.lit(10), F.lit(20)),
        {9: 0, 10: 1, 19: 1, 20: 2},
        "int",
    )
    check(
        lambda actual: ratios.attainment_tier(actual, F.lit(0), F.lit(0)), {0: 2}, "int"
    )


def test_safe_ratio_is_null_for_zero_denominator(check):
    check(
        lambda denominator: ratios.safe_ratio(F.lit(1), denominator, ratios.PERCENT),
        {4: 25.0, -4: -25.0, 0: None},
        "int",
    )


def test_actual_and_forecast_labels(check):
    cases = {20250531: "realizada", 20250601: "estimada", None: "estimada"}
    check(
        lambda key: ratios.label_actual_forecast(key, date(2025, 5, 31)), cases, "int"
    )


def test_clean_phone(check):
    # Synthetic phone numbers.
    cases = {
        "(00) 90000-0001": "00900000001",
        "(00) 00000-0000": None,
        "90000-0001": None,
        "não tem": None,
    }
    check(text.clean_phone, cases)


def test_name_normalization(check):
    cases = {
        "  JOÃO   da Luz ": "joao da luz",
        "Joa\N{COMBINING TILDE}o": "joao",
        "a\tb": "a\tb",
        " ": "",
        None: None,
    }
    check(text.fold_name, cases)


def test_header_expressions(spark):
    header = [["Meta", None, "Nome (À vista)", "Meta", None, "Meta"]]
    deduplicated = ["Meta", None, "Nome (À vista)", "Meta.1", None, "Meta.2"]
    assert apply(spark, headers.number_repeats, header, "array<string>") == [
        deduplicated
    ]
    assert apply(spark, headers.named_positions, header, "array<string>") == [
        [0, 2, 3, 5]
    ]
    assert apply(spark, headers.storable_name, ["Nome (À vista)", "a\n\t,;{}=b"]) == [
        "Nome__À_vista_",
        "a_______b",
    ]


def test_required_labels_must_appear_exactly_once(spark):
    candidates = [["B", None, "x", "A"], ["A"], ["A", "B", "A"], [], None]
    results = apply(
        spark,
        lambda header: headers.has_each_label_once(header, ["A", "B"]),
        candidates,
        "array<string>",
    )
    assert results == [True, False, False, False, False]


@few_examples
@given(st.lists(st.decimals(-(10**15), 10**15, places=2), min_size=30))
def test_formatted_money_round_trips(spark, amounts):
    formatted = [
        f"R$ {amount:,}".translate(str.maketrans(",.", ".,")) for amount in amounts
    ]
    assert apply(spark, money.clean_money, formatted) == amounts


@few_examples
@given(st.lists(st.dates(), min_size=30))
def test_dates_round_trip_through_text_keys_and_month_numbers(spark, input_dates):
    formatted = [f"{d.day}/{d.month}/{d.year:04}" for d in input_dates]
    date_keys = apply(
        spark, lambda cell: dates.date_to_key(dates.clean_dates(cell)), formatted
    )
    assert date_keys == [dates.py_date_to_key(d) for d in input_dates]
    assert apply(spark, dates.key_to_date, date_keys, "int") == input_dates
    month_keys = apply(
        spark,
        lambda key: dates.month_number_to_key(dates.month_number(key)),
        date_keys,
        "int",
    )
    assert month_keys == [dates.py_date_to_key(d.replace(day=1)) for d in input_dates]
