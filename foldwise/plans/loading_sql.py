"""DuckDB reference queries for the loading jobs."""

from foldwise.plans.logged_sql import ANSWER_LIST
from foldwise.schema import ANSWERS, REQUIRED_COLUMNS, TARGETS

_FILE_CTES = f"""
lines AS (
    SELECT file_id, line_no,
           list_transform(string_split(line_text, ','),
                          lambda field: trim(field, ' ' || chr(13) || chr(65279))) AS fields
    FROM (SELECT DISTINCT * FROM export_lines)
),
files AS (
    SELECT *, list_filter(required, lambda name: NOT list_contains(names, name)) AS missing_columns
    FROM (
        SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
               count(*) FILTER (line_no > 1) AS n_lines, {list(REQUIRED_COLUMNS)} AS required
        FROM lines GROUP BY file_id
    )
)"""

HEADER_CHECKS = f"""
WITH {_FILE_CTES}
SELECT file_id, len(missing_columns) = 0 AS is_valid, missing_columns,
       list_filter(names, lambda name, i: name <> '' AND NOT list_contains(required, name)
                                          AND list_position(names, name) = i) AS extra_columns,
       n_lines
FROM files"""


def _integer_field_sql(name: str, sql_type: str) -> str:
    return f"nullif(split_part(kept[{REQUIRED_COLUMNS.index(name) + 1}], '.', 1), '')::{sql_type} AS {name}"


PARSED_LINES = rf"""
WITH {_FILE_CTES},
picked AS (
    SELECT *, list_transform(required, lambda name: fields[list_position(names, name)]) AS cells
    FROM lines JOIN files USING (file_id) WHERE line_no > 1 AND fields <> ['']
),
checked AS (
    SELECT file_id, line_no, cells,
           CASE WHEN len(missing_columns) > 0 THEN 'missing_columns'
                WHEN len(fields) <> len(names) THEN 'wrong_width'
                WHEN regexp_full_match(cells[1], '(-?[0-9]{{1,18}}(\.[0-9]+)?)?')
                     AND list_bool_and([regexp_full_match(cell, '(-?[0-9]{{1,9}}(\.[0-9]+)?)?') FOR cell IN cells[2:]])
                THEN 'ok' ELSE 'bad_number' END AS status
    FROM picked
)
SELECT file_id, line_no, status, {_integer_field_sql("respondent_id", "BIGINT")},
       [nullif(cell, '')::DOUBLE FOR cell IN kept[2:{len(ANSWERS) + 1}]] AS answers,
       {", ".join(_integer_field_sql(name, "INT") for name in TARGETS)}
FROM (SELECT *, CASE WHEN status = 'ok' THEN cells END AS kept FROM checked)"""

FORMS_BY_FORMAT = f"""
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, row_id, respondent_id,
       [if(isnan(answer), NULL, answer) FOR answer IN {ANSWER_LIST}] AS answers, {", ".join(TARGETS)},
       nullif(remark, '') AS remark
FROM screenings"""
