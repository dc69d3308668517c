"""Encoding, decoding and validation of JSON request bodies for time-series database writes."""

from pyspark.sql import DataFrame

from phaseband.functions.grid import FEATURE_COLUMNS, is_valid_class_tag, is_complete
from phaseband.functions.literals import text
from phaseband.functions.numbers import finite_or_null, is_finite
from phaseband.operators.sizing import repartition_if_small

MEASUREMENT = "grid_data"

# Maps each feature column to its JSON field name.
FIELD_NAMES = {
    "voltage_r": "voltage_R",
    "voltage_y": "voltage_Y",
    "voltage_b": "voltage_B",
    "current_r": "current_R",
    "current_y": "current_Y",
    "current_b": "current_B",
    "neutral_current": "neutral_current",
    "frequency": "frequency",
}

_WRITE_COLUMNS = ("write_id", "sensor_id", "point_time")


def encode_bodies(points: DataFrame) -> DataFrame:
    """Add each point's JSON ``body`` and ``n_fields``, omitting missing values and a null tag."""
    fields = ", ".join(
        f"{text(field)}, {finite_or_null(name)}" for name, field in FIELD_NAMES.items()
    )
    point_expr = f"""named_struct('measurement', {text(MEASUREMENT)},
                             'tags', named_struct('fault_type', fault_type),
                             'fields', named_struct({fields}))"""
    return points.selectExpr(
        "*",
        f"{' + '.join(f'int({is_finite(name)})' for name in FEATURE_COLUMNS)} AS n_fields",
        f"to_json(array({point_expr}), map('ignoreNullFields', 'true')) AS body",
    )


def decode_writes(writes: DataFrame) -> DataFrame:
    """Decode write requests into ``fault_type`` and the feature columns.

    ``reason`` holds the validation error and is null for a valid write. Only invalid writes keep
    their ``body``. Values are validated as JSON text, because Spark's typed extraction would
    accept ``"1.5"`` as a number and ``1`` as a string.

    If a body has duplicate keys, the last value is used. Spark's parser allows duplicates only
    through a session config, which this function enables.
    """
    writes.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append a sentinel to detect trailing text.
    sentinel = "string(xxhash64(body))"
    parsed = repartition_if_small(writes).selectExpr(
        *_WRITE_COLUMNS,
        "body",
        f"try_parse_json(concat('[', body, ',', {sentinel}, ']')) AS wrapped",
    )

    def extract_variant(path: str) -> str:
        return f"try_variant_get(wrapped, '${path}', 'variant')"

    def extract_json(path: str) -> str:
        return f"to_json({extract_variant(path)})"

    def extract_string(path: str) -> str:
        return f"""regexp_extract({extract_json(path)}, r'\\A"(\\w*+)"\\z', 1)"""

    extracted = parsed.selectExpr(
        *_WRITE_COLUMNS,
        "body",
        f"{extract_json('[1]')} <=> {sentinel} AND {extract_variant('[2]')} IS NULL AS is_json",
        f"{extract_variant('[0][0]')} IS NOT NULL AND {extract_variant('[0][1]')} IS NULL AS is_single",
        f"{extract_string('[0][0].measurement')} AS measurement",
        f"{extract_string('[0][0].tags.fault_type')} AS fault_type",
        *(
            f"try_cast({extract_json(f'[0][0].fields.{field}')} AS double) AS {name}"
            for name, field in FIELD_NAMES.items()
        ),
    )
    validated = extracted.selectExpr(
        "*",
        f"""CASE WHEN NOT is_json THEN 'the body is not JSON'
                 WHEN NOT is_single THEN 'the body is not a list of one point'
                 WHEN NOT measurement <=> {text(MEASUREMENT)} THEN 'unknown measurement'
                 WHEN NOT {is_valid_class_tag("fault_type")} THEN 'the tag is not a fault class'
                 WHEN NOT {is_complete()} THEN 'a field is absent or not a finite number'
            END AS reason""",
    )
    return validated.selectExpr(
        *_WRITE_COLUMNS,
        *(
            f"if(reason IS NULL, {name}, NULL) AS {name}"
            for name in ("fault_type", *FEATURE_COLUMNS)
        ),
        "if(reason IS NULL, NULL, body) AS body",
        "reason",
    )


def valid_writes(decoded: DataFrame) -> DataFrame:
    """Return the decoded writes that passed validation, as typed points."""
    return decoded.filter("reason IS NULL").drop("body", "reason")


def invalid_writes(decoded: DataFrame) -> DataFrame:
    """Return the writes that failed validation, with their raw ``body`` and the ``reason``."""
    return decoded.filter("reason IS NOT NULL").select(
        *_WRITE_COLUMNS, "body", "reason"
    )
