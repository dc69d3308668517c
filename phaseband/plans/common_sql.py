"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define the expected results by brute force, favouring simplicity over
scalability. They share no code with the Spark jobs, and the tests compare the two.
"""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Numerator and denominator coefficients, highest power first, of a rational approximation to the
# normal tail probability that is accurate to double precision (Hart, 1968).
NORMAL_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
NORMAL_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def as_number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    value = finite_or_null(f"try_cast(trim({expr}, ' ') AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({expr}, ' *{DECIMAL} *') THEN {value} END)"


def as_rate(expr: str) -> str:
    """Return SQL that parses a number with an Mbps or Kbps suffix into Mbps."""
    mbps, kbps = (
        as_number(f"regexp_extract({expr}, '^(.*) {unit} *$', 1)")
        for unit in ("Mbps", "Kbps")
    )
    return f"coalesce({mbps}, {kbps} / 1000)"


def as_bandwidth(expr: str) -> str:
    """Return SQL that parses a number with an optional unit into Mbps."""
    return f"coalesce({as_number(expr)}, {as_rate(expr)})"


def as_time(expr: str) -> str:
    """Return SQL that zero-pads an H:M:S string to HH:MM:SS, or null if invalid."""
    hour, minute, second = (
        f"try_cast(split_part({expr}, ':', {position}) AS INT)"
        for position in (1, 2, 3)
    )
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?')
                      AND {hour} < 24 AND {minute} < 60 AND {second} < 60
                     THEN printf('%02d:%02d:%02d', {hour}, {minute}, {second}) END)"""


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def network_outputs(model_name: str, n_layers: int, input_table: str) -> str:
    """Return SQL for a deployed network's forward pass on column ``x`` of ``input_table``."""

    def polynomial_sql(coefficients: tuple[float, ...]) -> str:
        terms = (
            f"{coeff}e0 * abs(z) ** {power}"
            for power, coeff in enumerate(coefficients[::-1])
        )
        return f"({' + '.join(terms)})"

    ratio = f"{polynomial_sql(NORMAL_TAIL_NUMERATOR)} / {polynomial_sql(NORMAL_TAIL_DENOMINATOR)}"
    tail_probability = f"exp(-z * z / 2) * {ratio}"
    query = f"SELECT id, x FROM {input_table}"
    for layer in range(n_layers):
        query = f"""
            SELECT id, CASE activation
                WHEN 'linear' THEN zs
                WHEN 'relu' THEN [greatest(z, 0) FOR z IN zs]
                WHEN 'gelu' THEN [greatest(z, 0) - abs(z) * {tail_probability} FOR z IN zs]
                WHEN 'softmax'
                    THEN [1 / list_sum([exp(least(other - z, 700)) FOR other IN zs]) FOR z IN zs]
                END AS x
            FROM (SELECT id, activation,
                         list(bias + list_dot_product(weights, x) ORDER BY unit_no) AS zs
                  FROM ({query})
                  JOIN model_units ON model_name = '{model_name}' AND layer_no = {layer}
                  GROUP BY id, activation)"""
    return query
