"""Safe conversion of Python values and names to Spark SQL literals and identifiers."""

import json
import re
from collections.abc import Sequence


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Build a double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str | None) -> str:
    """Build a string literal, escaping quotes, backslashes and ``$`` (variable substitution)."""
    if value is None:
        return "string(NULL)"
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def array_literal(values: Sequence, element_type: str) -> str:
    """Build an array literal that is a single query plan node regardless of its length."""
    return f"from_json({text(json.dumps(list(values)))}, 'array<{element_type}>')"
