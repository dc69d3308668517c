"""Missing-value handling, and parsing and formatting of numbers and bandwidths.

A value is *missing* if it is null, NaN or infinite.
"""

# A decimal string: ASCII digits with an optional sign, decimal point and exponent.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"r'\A *+{_DECIMAL_PATTERN} *+\z'"
_RATE_PATTERN = rf"r'\A *+{_DECIMAL_PATTERN} ++[KM]bps *+\z'"
_INTEGER_PATTERN = r"r'\A *+[+-]?[0-9]{1,18} *+\z'"


def _is_below_infinity(value: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({value}) < double('inf')"


def is_finite(value: str) -> str:
    """Check that the value is non-null and finite. Never returns null."""
    return f"({value} IS NOT NULL AND {_is_below_infinity(value)})"


def finite_or_null(value: str) -> str:
    """Replace a missing value with null."""
    return f"if({_is_below_infinity(value)}, {value}, NULL)"


def finite_or_zero(value: str) -> str:
    """Replace a missing value with 0."""
    return f"if({_is_below_infinity(value)}, {value}, 0D)"


def parse_number(cell: str) -> str:
    """Parse the entire cell as a finite decimal, ignoring surrounding spaces; null if invalid.

    A plain cast is too permissive: it also accepts ``12d``, ``NaN`` and ``inf``.
    """
    return f"if({cell} RLIKE {_NUMBER_PATTERN}, {finite_or_null(f'try_cast({cell} AS double)')}, NULL)"


def is_integer(cell: str) -> str:
    """Check that the cell is an integer of at most 18 digits, which always fits in a bigint."""
    return f"({cell} RLIKE {_INTEGER_PATTERN})"


def parse_rate(cell: str) -> str:
    """Parse a number followed by spaces and ``Mbps`` or ``Kbps`` into Mbps; null if invalid."""
    amount = finite_or_null(
        f"try_cast(substring_index(trim({cell}), ' ', 1) AS double)"
    )
    return f"if({cell} RLIKE {_RATE_PATTERN}, {amount} / if(contains({cell}, 'Kbps'), 1000D, 1D), NULL)"


def parse_bandwidth(cell: str) -> str:
    """Parse a bandwidth, with or without a unit, into Mbps; null if invalid."""
    return f"if(contains({cell}, 'bps'), {parse_rate(cell)}, {parse_number(cell)})"


def rounded_sort_key(value: str) -> str:
    """Build a rounded sort key so that values differing only by floating-point noise tie."""
    return f"rint({value} * 1e9D)"


def two_decimals(value: str) -> str:
    """Format with two decimal places, rounding half away from zero and keeping any minus sign."""
    return f"format_string('%.2f', {value})"


def format_shortest_decimal(value: str) -> str:
    """Format a finite value as its shortest round-trip fixed-point string (at least one decimal)."""
    candidates = f"transform(sequence(0, 16), n -> format_string(concat('%.', n, 'e'), abs({value})))"
    scientific = f"filter({candidates}, attempt -> double(attempt) = abs({value}))[0]"
    digits = "replace(substring_index(form, 'e', 1), '.', '')"
    point_pos = "(int(substring_index(form, 'e', -1)) + 1)"
    fixed_point = f"""CASE
        WHEN {point_pos} <= 0 THEN concat('0.', repeat('0', -{point_pos}), {digits})
        WHEN {point_pos} >= length({digits}) THEN concat(rpad({digits}, {point_pos}, '0'), '.0')
        ELSE concat(left({digits}, {point_pos}), '.', substr({digits}, {point_pos} + 1)) END"""
    sign = f"if(startswith(string({value}), '-'), '-', '')"
    return f"concat({sign}, transform(array({scientific}), form -> {fixed_point})[0])"
