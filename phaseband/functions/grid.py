"""Features, rule-based fault classification and status messages for three-phase readings.

The expressions read the columns listed in ``FEATURE_COLUMNS``.
"""

from collections.abc import Sequence

from phaseband.functions.arrays import array_of
from phaseband.functions.literals import text
from phaseband.functions.numbers import finite_or_null, is_finite

VOLTAGE_COLUMNS = ("voltage_r", "voltage_y", "voltage_b")
CURRENT_COLUMNS = ("current_r", "current_y", "current_b")
MEASUREMENT_COLUMNS = (*VOLTAGE_COLUMNS, *CURRENT_COLUMNS, "frequency")
FEATURE_COLUMNS = (*VOLTAGE_COLUMNS, *CURRENT_COLUMNS, "neutral_current", "frequency")

# A phase voltage is low (a sag) below the first threshold and high (normal) above the second.
SAG_THRESHOLD_VOLTS = 50
NORMAL_THRESHOLD_VOLTS = 210

# Indexed by fault class (0-3): the stored tag, the low/high levels of R, Y and B, and the message.
CLASS_TAGS = ("0", "1", "2", "3")
CLASS_PATTERNS = ("HHH", "LHH", "LLH", "LLL")
CLASS_MESSAGES = (
    "✅ Normal Condition",
    "⚠️ Line-to-Ground (LG) Fault Detected!",
    "⚠️ Line-to-Line (LL) Fault Detected!",
    "⚠️ Three-Phase (LLLG) Fault Detected!",
)
N_CLASSES = len(CLASS_TAGS)


def neutral_current() -> str:
    """Compute the neutral current as abs(R - Y + B) / 3, or null if any current is missing."""
    return finite_or_null("abs(current_r - current_y + current_b) / 3D")


def feature_array() -> str:
    """Build an ordered array of the eight features, with null for missing values."""
    return array_of(finite_or_null(name) for name in FEATURE_COLUMNS)


def is_complete(columns: Sequence[str] = FEATURE_COLUMNS) -> str:
    """Check that all of the columns are non-null and finite."""
    return f"({' AND '.join(is_finite(name) for name in columns)})"


def is_valid_class(label: str) -> str:
    """Check that the label is a known fault class. Never returns null."""
    return f"({label} IS NOT NULL AND {label} >= 0 AND {label} < {N_CLASSES})"


def is_valid_class_tag(tag: str) -> str:
    """Check that the string exactly matches a fault class tag. Never returns null."""
    return f"({tag} IS NOT NULL AND {tag} IN ({', '.join(map(text, CLASS_TAGS))}))"


def is_valid_sample() -> str:
    """Check that a labelled reading has a known class and no missing features."""
    return f"({is_valid_class('fault_type')} AND {is_complete()})"


def _is_at_voltage_level(level: str, voltage: str) -> str:
    if level == "L":
        return f"{voltage} < {SAG_THRESHOLD_VOLTS}"
    return f"{voltage} > {NORMAL_THRESHOLD_VOLTS} AND NOT isnan({voltage})"


def sag_pattern() -> str:
    """Encode each phase voltage as a letter: ``L`` for a sag, ``H`` for normal, otherwise ``M``."""
    levels = (
        f"CASE WHEN {_is_at_voltage_level('L', phase)} THEN 'L' WHEN {_is_at_voltage_level('H', phase)} THEN 'H' ELSE 'M' END"
        for phase in VOLTAGE_COLUMNS
    )
    return f"concat({', '.join(levels)})"


def rule_class() -> str:
    """Classify the fault by voltage pattern. Unmatched patterns and missing data default to 0."""
    when_clauses = (
        f"WHEN {' AND '.join(map(_is_at_voltage_level, pattern, VOLTAGE_COLUMNS))} THEN {fault_class}"
        for fault_class, pattern in enumerate(CLASS_PATTERNS)
        if fault_class
    )
    return f"CASE {' '.join(when_clauses)} ELSE 0 END"


def status_message(fault_class: str) -> str:
    """Look up the status message for a fault class."""
    return f"get({array_of(map(text, CLASS_MESSAGES))}, {fault_class})"


def reward(predicted: str, expected: str) -> str:
    """Return 1 for a correct prediction, -1 for an incorrect one, or null if there is none."""
    return f"(2D * int({predicted} = {expected}) - 1D)"
