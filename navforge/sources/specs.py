"""SQL specifications for parsing landed CSV lines."""

from navforge.sources.schemas import COMPANY_DATA, FUND_DATA, RECORD_SCHEMAS
from navforge.sqlspec import with_ctes

_CELL_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_TYPE_PATTERNS = {
    "string": "(?s).*",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
}


def record_cells_sql(source_name: str) -> str:
    """Build SQL that splits an extract's records into string columns. ``fits`` flags the expected cell count."""
    column_names = RECORD_SCHEMAS[source_name].names
    record_pattern = ",".join([_CELL_PATTERN] * len(column_names))
    string_columns = [
        f"""nullif(if(cells.{name} LIKE '"%', replace(cells.{name}[2:-2], '""', '"'), cells.{name}), '') AS {name}"""
        for name in column_names
    ]
    return with_ctes(
        f"SELECT source_filename, fits, {', '.join(string_columns)} FROM lines",
        lines=f"""
            SELECT source_filename, regexp_full_match(line_text, '{record_pattern}') AS fits,
                   regexp_extract(line_text, '^{record_pattern}$', {column_names}) AS cells
            FROM landing_lines WHERE source_name = '{source_name}' AND line_no <> 1 AND trim(line_text, ' ') <> ''
        """,
    )


def typed_records_sql(source_name: str) -> str:
    """Build SQL that casts an extract's records where possible. ``is_sound`` flags the well-formed records."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in RECORD_SCHEMAS[source_name]
    }
    typed_columns = [
        f"TRY_CAST(t.{name} AS {sql_type}) AS {name}"
        for name, sql_type in column_types.items()
    ]
    type_checks = [
        f"(t.{name} IS NULL OR regexp_full_match(t.{name}, '{_TYPE_PATTERNS[sql_type]}') AND TRY_CAST(t.{name} AS {sql_type}) NOTNULL)"
        for name, sql_type in column_types.items()
    ]
    return with_ctes(
        f"SELECT {', '.join(typed_columns)}, source_filename, fits AND {' AND '.join(type_checks)} AS is_sound FROM texts t",
        texts=record_cells_sql(source_name),
    )


WELL_FORMED_FUND_RECORDS = (
    f"SELECT * EXCLUDE (is_sound) FROM ({typed_records_sql(FUND_DATA)}) WHERE is_sound"
)

WELL_FORMED_COMPANY_RECORDS = f"SELECT * EXCLUDE (is_sound) FROM ({typed_records_sql(COMPANY_DATA)}) WHERE is_sound"
