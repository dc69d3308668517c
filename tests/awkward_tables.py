"""Edge-case input tables that the jobs must handle.

All rows, including the corrupted text and JSON, are synthetic. Ids include very large and negative
values and are non-contiguous. The data is skewed: a single sensor, file, application or duplicate
group accounts for about a third of its table.
"""

import json
import random
import shutil
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from phaseband.operators.point_bodies import FIELD_NAMES
from tests.support import make_arrow_table, at

APPLICATIONS = [
    "web",
    "voice",
    "gaming",
    "Web",
    "web ",
    "",
    None,
    "télé",
    "𝒳",
    "￮",
    "it's ${x} \\",
]
TIMES = [
    "9:5:3",
    "09:05:40",
    "23:59:59",
    "0:0:0",
    "24:00:00",
    "1:60:1",
    "1:2:3\n",
    " 1:2:3",
    "",
    None,
]
NUMBERS = [
    "12",
    "+18",
    ".5",
    "7.",
    "1E2",
    " -3.5 ",
    "-0",
    "1e-400",
    "1234567890123456789",
]
RATES = [
    "5 Mbps",
    " 250   Kbps ",
    "-1 Mbps",
    "2e3 Kbps",
    "1e999 Mbps",
    "5Mbps",
    "5 kbps",
    "5\tMbps",
]
INVALID_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "null",
    "inf",
    "1e999",
    "1d",
    "1_0",
    "0x1F",
    "４２",
    "−7",
    ".",
    "1e",
    "\t1",
]
VOLTS = [(230, 231, 232), (10, 230, 230), (10, 20, 230), (10, 20, 30)]
EDGE_CASE_VOLTS = [
    (50, 230, 230),
    (10, 210, 230),
    (230, 10, 230),
    (120, 120, 240),
    (10, inf, 230),
    (-inf, 1, 2),
]


def write_edge_case_tables(output_dir: Path, models_from: Path) -> None:
    rng = random.Random(7)
    points = _generate_points(rng)
    tables = {
        "traffic_lines": _generate_traffic_lines(rng),
        "traffic_text": _generate_traffic_text(rng),
        "traffic": [
            (row_id, *_generate_measurement(rng)) for row_id in _generate_ids(rng, 900)
        ],
        "traffic_requests": _generate_requests(rng),
        "grid_labelled": _generate_labelled_readings(rng),
        "grid_readings": _generate_readings(rng),
        "grid_points": points,
        "point_writes": _generate_writes(rng, points),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(rows, name), output_dir / f"{name}.parquet")
    for name in ("saved_models", "model_units", "model_trees", "model_points"):
        shutil.copyfile(models_from / f"{name}.parquet", output_dir / f"{name}.parquet")


def make_write_body(tag="1", measurement="grid_data", **fields) -> str:
    values = dict.fromkeys(FIELD_NAMES.values(), 1.5) | fields
    return json.dumps(
        [{"measurement": measurement, "tags": {"fault_type": tag}, "fields": values}]
    )


def _generate_ids(rng, count):
    random_ids = (rng.randrange(-(2**62), 2**62) for _ in range(count // 2))
    return sorted({-(2**63), 2**63 - 1, *random_ids, *range(2**60, 2**60 + count // 2)})


def _add_duplicates(rng, rows):
    return [*rows, *rng.sample(rows, len(rows) // 10), *[rows[7]] * (len(rows) // 2)]


def _maybe_missing(rng, value, missing_rate=0.04):
    return (
        rng.choice([None, nan, inf, -inf])
        if rng.random() < missing_rate
        else float(value)
    )


def _generate_measurement(rng):
    if rng.random() < 1 / 3:
        return (
            rng.choice(TIMES),
            "web",
            -80.0,
            20.0,
            0.0,
            _maybe_missing(rng, rng.randrange(3) / 4),
        )
    signal = rng.randrange(-110, -50, 5)
    latency = rng.randrange(10, 90, 10)
    required = rng.randrange(30)
    values = (signal, latency, required, round(required * (1.4 + signal / 200), 3))
    return (
        rng.choice(TIMES),
        rng.choice(APPLICATIONS),
        *(_maybe_missing(rng, value) for value in values),
    )


def _generate_requests(rng):
    rows = [
        (row_id, *_generate_measurement(rng)[:-1]) for row_id in _generate_ids(rng, 200)
    ]
    outlier_rows = [
        (1, None, "new", -70.0, 30.0, 3.0),
        (2, None, "web", 900.0, -5e3, 1e3),
        (3, *[None] * 5),
    ]
    return _add_duplicates(rng, rows + outlier_rows)


def _generate_traffic_text(rng):
    field_values = [*NUMBERS, *RATES, *INVALID_NUMBERS, "1\n", "5 Mbps\n", None]
    return [
        (
            row_id,
            rng.choice(TIMES),
            rng.choice(APPLICATIONS),
            *rng.choices(field_values, k=6),
        )
        for row_id in _generate_ids(rng, 400)
    ]


def _generate_traffic_lines(rng):
    standard_header = "Timestamp,Application_Type,Signal_Strength,Latency,Required_Bandwidth,Allocated_Bandwidth"
    headers = [
        standard_header,
        ",".join(f'"{name}"' for name in reversed(standard_header.split(","))),
        standard_header.replace("Application_Type,", ""),
        standard_header.replace("Required_Bandwidth,", ""),
        f'{standard_header},"Note, long",',
        f"{standard_header},Required_Bandwidth,Application_Type",
        f'{standard_header},"broken',
        standard_header.lower(),
        "",
    ]
    field_values = [
        *NUMBERS,
        *RATES,
        *INVALID_NUMBERS,
        "9:5:3",
        '"7"',
        '""',
        '"a,""b"""',
        '"' + 'x,""' * 5000 + '"',
    ]
    rows = [
        (-1, 1, standard_header),
        (-2, 2, "1,2,3"),
        (-3, 1, "whole,mixed"),
        (-3, 2, " -4 ,1"),
        (-3, 9, "n/a,2."),
    ]
    for file_id, header in zip(_generate_ids(rng, 10), headers, strict=False):
        n_columns = header.replace("Note,", "").count(",") + 1
        records = [
            ",".join(rng.choices(field_values, k=n_columns))
            for _ in range(300 if header == standard_header else 50)
        ]
        trailing_fields = ",1" * (n_columns - 1)
        records += [
            "",
            " ",
            header,
            "1,2",
            f"1,1{trailing_fields}",
            f'"open{trailing_fields}',
            f'a"b{trailing_fields}',
            f'"a"b{trailing_fields}',
        ]
        rows += [
            (file_id, line_number**2, line)
            for line_number, line in enumerate([header, *records], start=1)
        ]
    return rows


def _generate_features(rng, fault_type, neutral=True):
    voltages = (
        rng.choice(EDGE_CASE_VOLTS)
        if rng.random() < 0.1
        else [v + rng.random() for v in VOLTS[fault_type]]
    )
    currents = [rng.uniform(-1, 50) for _ in range(4 if neutral else 3)]
    return [
        _maybe_missing(rng, value, 0.01)
        for value in (*voltages, *currents, rng.choice([49.9, 50.2, 50.0]))
    ]


def _generate_sensor_id(rng):
    return 2**62 if rng.random() < 1 / 3 else rng.randrange(-3, 9)


def _generate_labelled_readings(rng):
    fault_types = {row_id: rng.randrange(4) for row_id in _generate_ids(rng, 600)}
    return [
        (
            row_id,
            *_generate_features(rng, fault_type),
            rng.choice([None, -1, 4]) if rng.random() < 0.05 else fault_type,
        )
        for row_id, fault_type in fault_types.items()
    ]


def _generate_readings(rng):
    event_times, fault_types, rows = {}, {}, []
    row_ids = _generate_ids(rng, 2400)
    rng.shuffle(row_ids)
    for row_id in row_ids:
        sensor_id = _generate_sensor_id(rng)
        interval = rng.choices([0, 1, 60, 60.000001, 4000], [10, 25, 3, 1, 1])[0]
        event_times[sensor_id] = event_times.get(sensor_id, -600) + interval
        if sensor_id not in fault_types or rng.random() < 0.1:
            fault_types[sensor_id] = rng.randrange(4)
        read_at = None if rng.random() < 0.03 else at(event_times[sensor_id])
        received_at = at(event_times[sensor_id] + rng.choice([0, 1, 90_000]))
        rows.append(
            (
                row_id,
                sensor_id,
                read_at,
                received_at,
                *_generate_features(rng, fault_types[sensor_id], neutral=False),
            )
        )
    return _add_duplicates(
        rng,
        [
            *rows,
            (5, 77, at(-1.8e9 - 0.5), at(0), 10.0, 301.0, 230.0, 1.0, 2.0, 3.0, 50.0),
        ],
    )


def _generate_points(rng):
    tags = [
        "0",
        "0",
        "1",
        "2",
        "3",
        None,
        "",
        "01",
        "2.0",
        "None",
        "a/b=c",
        "other",
        "x" * 400,
    ]
    point_keys = {
        (_generate_sensor_id(rng), at(rng.randrange(-400, 400) * 300.000001))
        for _ in range(900)
    }
    point_keys |= {(1, at(130_000)), (2, at(130_000))}
    return [
        (
            row_id,
            *point_key,
            rng.choice(tags),
            *_generate_features(rng, rng.randrange(4)),
        )
        for row_id, point_key in zip(
            _generate_ids(rng, 1000), sorted(point_keys), strict=False
        )
    ]


def _generate_writes(rng, points):
    valid_body = make_write_body()
    invalid_bodies = [
        None,
        "",
        "[]",
        "null",
        "[1]",
        valid_body[:-9],
        valid_body[1:-1],
        f"[{valid_body}]",
        f"{valid_body} x",
        f"{valid_body},1",
    ]
    invalid_bodies += [
        f"{valid_body[:-1]},{valid_body[1:]}",
        f"{valid_body[:-1]},null]",
        valid_body.replace('"', "'"),
        valid_body.lower(),
    ]
    invalid_bodies += [
        make_write_body(tag=tag) for tag in (1, "4", "01", " 1", "1\n", None)
    ]
    invalid_bodies += [
        make_write_body(frequency=value) for value in ("50", None, True, [1], nan, inf)
    ]
    invalid_bodies += [
        make_write_body(measurement="Grid_Data"),
        valid_body.replace("1.5", "1e999", 1),
    ]
    point_keys = [point[1:3] for point in points[::9]] + [
        (4, at(n * 50_000.5)) for n in range(-9, 9)
    ]

    def generate_body():
        if rng.random() < 0.4:
            return rng.choice(invalid_bodies)
        value = rng.choice([7, -0.25, 1e-30, 10**40, rng.random()])
        return make_write_body(
            str(rng.randrange(4)), voltage_R=value, note="é"
        ).replace(", ", ",\n ")

    rows = [
        (
            row_id,
            *(point_keys[0] if rng.random() < 1 / 3 else rng.choice(point_keys)),
            generate_body(),
        )
        for row_id in _generate_ids(rng, 500)
    ]
    return _add_duplicates(rng, rows)
