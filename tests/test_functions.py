"""Tests for row-level expressions against hand-computed results. Malformed inputs are synthetic."""

from datetime import date
from math import inf, nan

import pytest

from phaseband.functions import arrays, csv_cells, grid, literals, numbers, times
from tests.support import at, make_df

VOLTAGE_SCHEMA = "voltage_r double, voltage_y double, voltage_b double"
CURRENT_SCHEMA = "current_r double, current_y double, current_b double"


@pytest.fixture
def check(spark):
    def assert_expression(expression, schema, cases):
        rows = [
            inputs if isinstance(inputs, tuple) else (inputs,) for inputs, _ in cases
        ]
        actual = (
            make_df(spark, rows, schema).selectExpr(expression).toArrow()[0].to_pylist()
        )
        assert actual == [expected for _, expected in cases]

    return assert_expression


def test_parse_number_accepts_only_well_formed_finite_decimals(check):
    valid = [
        ("12", 12),
        ("+18", 18),
        (".5", 0.5),
        ("7.", 7),
        ("1E2", 100),
        ("  -3 ", -3),
    ]
    invalid = [
        None,
        "",
        "n/a",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "1_0",
        "0x1F",
        "12,5",
        "４２",
        "−7",
        "1\n",
    ]
    check(
        numbers.parse_number("x"),
        "x string",
        valid + [(text, None) for text in invalid],
    )


def test_parse_rate_requires_space_and_exact_unit(check):
    valid = [("500 Kbps", 0.5), ("2.5 Mbps", 2.5), (" -1   Mbps ", -1), ("2e3 Kbps", 2)]
    invalid = [None, "5", "1 Gbps", "5 kbps", "5Mbps", "1,5 Mbps", "Mbps", "1e999 Kbps"]
    check(
        numbers.parse_rate("x"), "x string", valid + [(text, None) for text in invalid]
    )


def test_parse_time_of_day_zero_pads_and_validates(check):
    valid = [("9:5:3", "09:05:03"), ("09:05:03", "09:05:03"), ("23:59:59", "23:59:59")]
    invalid = [
        "24:00:00",
        "10:00",
        "12:61:00",
        " 7:30:00",
        "7:05:09 PM",
        "001:00:00",
        "1:1:1.5",
    ]
    check(
        times.parse_time_of_day("x"),
        "x string",
        valid + [(text, None) for text in invalid],
    )


def test_to_utc_date_handles_midnight_and_pre_epoch_timestamps(check):
    cases = [
        (at(0), date(2025, 3, 2)),
        (at(-1e-6), date(2025, 3, 1)),
        (at(-2e9), date(1961, 10, 15)),
    ]
    check(times.to_utc_date("x"), "x timestamp", cases)


def test_two_decimals_rounds_half_away_from_zero_and_preserves_sign(check):
    cases = [
        (0.125, "0.13"),
        (-0.125, "-0.13"),
        (-0.001, "-0.00"),
        (12345678.0, "12345678.00"),
    ]
    check(numbers.two_decimals("x"), "x double", cases)


def test_format_shortest_decimal_avoids_scientific_notation(check):
    cases = [(0.0, "0.0"), (8.351, "8.351"), (40.0, "40.0"), (-0.00012, "-0.00012")]
    cases += [
        (0.1 + 0.2, "0.30000000000000004"),
        (2e23, "2" + "0" * 23 + ".0"),
        (1.25e7, "12500000.0"),
    ]
    check(numbers.format_shortest_decimal("x"), "x double", cases)


def test_parse_csv_line_unquotes_fields(check):
    valid = [("", [""]), ("a,,", ["a", "", ""]), (',"a,""b""",""', ["", 'a,"b"', ""])]
    long_lines = [
        ('"' + '""x' * 50_000 + '"', ['"x' * 50_000]),
        ('"a"' + ',"a"' * 9_999, ["a"] * 10_000),
    ]
    invalid = ['"open', 'a"b', '"a"b', '"a" ,b', '"a""']
    check(
        csv_cells.parse_csv_line("x"),
        "x string",
        valid + long_lines + [(line, None) for line in invalid],
    )


def test_rule_class_uses_strict_thresholds_and_defaults_to_normal(check):
    faults = [
        ((10, 230, 230), 1),
        ((10, 10, 230), 2),
        ((10, 10, 10), 3),
        ((10, inf, 230), 1),
    ]
    normal = [
        (50, 230, 230),
        (10, 210, 230),
        (230, 10, 230),
        (10, 230, 10),
        (10, nan, 230),
        (None, 1, 1),
    ]
    check(
        grid.rule_class(),
        VOLTAGE_SCHEMA,
        faults + [(voltages, 0) for voltages in normal],
    )


def test_neutral_current(check):
    cases = [
        ((10, 40, 0), 10),
        ((30, 30, 30), 10),
        ((-3, 0, 0), 1),
        ((inf, 1, 1), None),
        ((1, nan, 1), None),
    ]
    check(grid.neutral_current(), CURRENT_SCHEMA, cases)


def test_argmax_returns_first_index_on_ties(check):
    check(
        arrays.argmax("x"), "x array<double>", [([0.1, 0.4, 0.4, 0.1], 1), (None, None)]
    )


def test_indicators_one_hot_encodes_index(check):
    check(
        arrays.indicators("x", 3),
        "x int",
        [(0, [1, 0, 0]), (2, [0, 0, 1]), (-1, [0, 0, 0])],
    )


@pytest.mark.parametrize("n_bounds", [0, 1, 4, 7])
def test_binary_search_counts_bounds_below_value(check, n_bounds):
    bounds = list(range(0, 2 * n_bounds, 2))
    cases = [(value, sum(bound < value for bound in bounds)) for value in range(-1, 16)]
    check(arrays.count_below(bounds, "int", "x"), "x int", cases)


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "a\\'b\\",
        "${spark.master}",
        "line\nbreak",
        '"𝒳"',
        "\\u0041",
        "",
        None,
    ]
    row = (
        spark.range(1)
        .selectExpr(
            arrays.array_of(map(literals.text, values)),
            literals.array_literal(values, "string"),
            f"{literals.number(0.1 + 0.2)} AS {literals.quoted('a`.b')}",
        )
        .first()
    )
    assert (row[0], row[1], row["a`.b"]) == (values, values, 0.1 + 0.2)
