"""DuckDB reference SQL for the queries in ``exports``."""

from phaseband.plans.common_sql import as_bandwidth, as_number, as_time

_CELL = '("(?:[^"]|"")*"|[^",]*)'

_LINES = f"""
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line, '(,{_CELL})+') THEN
        [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(',' || line, ',{_CELL}', 1)] END AS cells
    FROM traffic_lines),
headers AS (SELECT file_id, cells AS header FROM parsed WHERE line_no = 1),
records AS (
    SELECT * FROM parsed LEFT JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''),
data_lines AS (SELECT * FROM records WHERE len(cells) = len(header))
"""


def _cell(column_name: str) -> str:
    return f"cells[list_position(header, '{column_name}')]"


TYPED_RECORDS = f"""{_LINES},
judged AS (
    SELECT file_id, line_no, header,
           CASE WHEN header IS NULL OR list_unique(header) < len(header)
                  OR NOT list_has_all(header, ['Timestamp', 'Signal_Strength', 'Latency',
                                               'Required_Bandwidth', 'Allocated_Bandwidth'])
                THEN 'bad_header'
                WHEN len(cells) = len(header) THEN 'ok' ELSE 'bad_line' END AS status,
           if(status = 'ok', cells, NULL) AS cells
    FROM records)
SELECT file_id, line_no, status,
       {as_time(_cell("Timestamp"))} AS time_of_day,
       nullif({_cell("Application_Type")}, '') AS application_type,
       {as_number(_cell("Signal_Strength"))} AS signal_strength,
       {as_number(_cell("Latency"))} AS latency,
       {as_bandwidth(_cell("Required_Bandwidth"))} AS required_bandwidth,
       {as_bandwidth(_cell("Allocated_Bandwidth"))} AS allocated_bandwidth
FROM judged
"""

COLUMN_TYPES = f"""{_LINES},
names AS (
    SELECT file_id, generate_subscripts(header, 1) - 1 AS column_no, unnest(header) AS column_name
    FROM headers),
cells AS (
    SELECT file_id, generate_subscripts(cells, 1) - 1 AS column_no, unnest(cells) AS cell
    FROM data_lines),
counted AS (
    SELECT file_id, column_no, column_name,
           count(*) FILTER (cell IN ('', 'NaN', 'n/a', 'null')) AS n_missing,
           count({as_number("cell")}) AS n_numbers,
           count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *')) AS n_whole,
           count(cell) - n_missing - n_numbers AS n_text
    FROM names LEFT JOIN cells USING (file_id, column_no)
    GROUP BY file_id, column_no, column_name)
SELECT file_id, column_no::INT AS column_no, column_name,
       CASE WHEN n_text > 0 THEN 'string'
            WHEN n_numbers > 0 AND n_whole = n_numbers THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       n_missing, n_numbers, n_text
FROM counted
"""

OPTIONAL_STEPS = f"""{_LINES}
SELECT file_id, count(cells) AS n_rows,
       coalesce('Application_Type' IN header, false) AS encoded,
       if(encoded, count(DISTINCT {_cell("Application_Type")}), NULL) AS n_indicators,
       coalesce('Required_Bandwidth' IN header, false) AS converted,
       if(converted, coalesce(sum({as_bandwidth(_cell("Required_Bandwidth"))}), 0), NULL)
           AS required_mbps
FROM (SELECT DISTINCT file_id FROM traffic_lines)
LEFT JOIN headers USING (file_id)
LEFT JOIN (SELECT file_id, cells FROM data_lines) USING (file_id)
GROUP BY file_id, header
"""

RECORD_INDEX = """
SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) - 1 AS sample_index
FROM traffic_lines WHERE line_no > 1 AND line <> ''
"""
