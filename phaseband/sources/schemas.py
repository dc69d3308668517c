"""Input table schemas, keyed by table name."""

from collections.abc import Iterable

from phaseband.functions.grid import FEATURE_COLUMNS, MEASUREMENT_COLUMNS

MEASURES = ("signal_strength", "latency", "required_bandwidth")
APPLICATION = "application_type"
LABEL = "allocated_bandwidth"
BANDWIDTHS = ("required_bandwidth", LABEL)


def format_schema(column_names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in column_names)


_REQUEST_SCHEMA = (
    f"time_of_day string, {APPLICATION} string, {format_schema(MEASURES, 'double')}"
)
_RAW_COLUMNS = ("time_of_day", APPLICATION, *MEASURES, LABEL, "cell_load", "remark")

SCHEMAS = {
    "traffic_lines": "file_id bigint, line_no bigint, line string",
    "traffic_text": f"row_id bigint, {format_schema(_RAW_COLUMNS, 'string')}",
    "traffic": f"row_id bigint, {_REQUEST_SCHEMA}, {LABEL} double",
    "traffic_requests": f"request_id bigint, {_REQUEST_SCHEMA}",
    "grid_labelled": f"sample_id bigint, {format_schema(FEATURE_COLUMNS, 'double')}, fault_type int",
    "grid_readings": (
        "reading_id bigint, sensor_id bigint, read_at timestamp, received_at timestamp, "
        + format_schema(MEASUREMENT_COLUMNS, "double")
    ),
    "grid_points": (
        "point_id bigint, sensor_id bigint, point_time timestamp, fault_type string, "
        + format_schema(FEATURE_COLUMNS, "double")
    ),
    "point_writes": "write_id bigint, sensor_id bigint, point_time timestamp, body string",
    "saved_models": (
        "model_name string, model_order bigint, task string, kind string, centers array<double>, "
        "spreads array<double>, categories array<string>, intercept double, tree_weight double, "
        "gamma double"
    ),
    "model_units": (
        "model_name string, layer_no bigint, unit_no bigint, activation string, bias double, "
        "weights array<double>"
    ),
    "model_trees": (
        "model_name string, tree_no bigint, input_nos array<int>, thresholds array<double>, "
        "left_nos array<int>, right_nos array<int>, leaf_values array<double>"
    ),
    "model_points": "model_name string, point_no bigint, coords array<double>, point_value double",
}
