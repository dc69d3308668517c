"""Strict parsing of one CSV line."""

# A cell is either quoted, with inner quotes doubled, or free of quotes and commas. Possessive
# quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def parse_csv_line(line: str) -> str:
    """Split a CSV line into unquoted cells, or return null if its quoting is malformed.

    ``from_csv`` is unsuitable: it needs a fixed column count and silently repairs malformed quotes.
    """
    raw_cells = f"regexp_extract_all(concat(',', {line}), r',({_CELL_PATTERN})', 1)"
    unquoted = """replace(substr(_cell, 2, length(_cell) - 2), '""', '"')"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z'
            THEN transform({raw_cells}, _cell -> if(startswith(_cell, '"'), {unquoted}, _cell))
        END"""


def get_cell_by_name(header: str, cells: str, name: str) -> str:
    """Return the cell in the first column called ``name``, or null if there is none."""
    return f"get({cells}, int(array_position({header}, {name})) - 1)"
