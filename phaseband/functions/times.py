"""Time-of-day parsing and UTC timestamp bucketing."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIME_OF_DAY_PATTERN = r"r'\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z'"


def parse_time_of_day(cell: str) -> str:
    """Strictly parse an H:M:S time, zero-padded or not, into ``HH:MM:SS``; null if invalid."""
    parts = ", ".join(
        f"lpad(split_part({cell}, ':', {index}), 2, '0')" for index in (1, 2, 3)
    )
    return f"if({cell} RLIKE {_TIME_OF_DAY_PATTERN}, concat_ws(':', {parts}), NULL)"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Round the timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = f"unix_micros({timestamp})"
    return (
        f"timestamp_micros({micros} - pmod({micros}, {seconds * MICROS_PER_SECOND}L))"
    )


def to_utc_date(timestamp: str) -> str:
    """Return the timestamp's date in UTC."""
    midnight = f"unix_seconds({floor_timestamp(timestamp, SECONDS_PER_DAY)})"
    return f"date_from_unix_date(int({midnight} div {SECONDS_PER_DAY}))"


def follows_within(later: str, earlier: str, seconds: int) -> str:
    """Check that ``later`` is at most ``seconds`` after ``earlier``; null if either is null."""
    return f"(unix_micros({later}) - unix_micros({earlier}) <= {seconds * MICROS_PER_SECOND}L)"
