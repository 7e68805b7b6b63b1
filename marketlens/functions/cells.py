"""SQL expressions for splitting CSV records, casting cells to column types and validating field constraints."""

from __future__ import annotations

from collections.abc import Sequence

from marketlens.functions.sql_text import Sql, literal, is_in, quoted
from marketlens.functions.text import pad_zip
from marketlens.schema import INT, STRING, TIMESTAMP, Field

# RFC 4180 grammar. Possessive quantifiers keep matching linear in time and avoid stack growth.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
RECORD_PATTERN = rf"{CELL_PATTERN}(?:,{CELL_PATTERN})*+"

# Make Spark's CSV writer follow RFC 4180 and preserve leading and trailing whitespace.
WRITER_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Accepted formats for typed cells. Spark's casts alone would also accept spaces, exponents and date-only values.
INT_FORMAT = r"-?[0-9]+"
DECIMAL_FORMAT = r"-?[0-9]+(\.[0-9]+)?"
WHOLE_SECONDS_FORMAT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
MICROSECONDS_FORMAT = WHOLE_SECONDS_FORMAT + r"(\.[0-9]{1,6})?"


def full_match(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string matches the pattern. A ``$`` anchor would allow a trailing newline."""
    return rf"rlike({text}, r'\A(?:{pattern})\z')"


def raw_header_names(header_line: Sql) -> Sql:
    """Split a header into unquoted column names without normalizing them."""
    return rf"""transform(split({header_line}, ','), name -> regexp_replace(name, r'\A"([^"]*)"\z', '$1'))"""


def normalize_header_name(name: Sql) -> Sql:
    """Normalize a header name to match the schema. Product files misspell ``length`` as ``lenght``."""
    return f"replace({name}, 'lenght', 'length')"


def normalized_header_names(header_line: Sql) -> Sql:
    """Split a header into column names normalized for schema matching."""
    return raw_header_names(normalize_header_name(header_line))


def split_record(record: Sql) -> Sql:
    """Split a record into cells, preserving quotes. Return null unless it is a single valid UTF-8 CSV record."""
    is_simple = rf"""NOT (contains({record}, '"') OR contains({record}, '\n') OR contains({record}, '\r'))"""
    return f"""CASE
        WHEN NOT is_valid_utf8({record}) THEN NULL
        WHEN {is_simple} THEN split({record}, ',')
        WHEN {full_match(record, RECORD_PATTERN)} THEN regexp_extract_all({record} || ',', r'({CELL_PATTERN}),', 1)
    END"""


def to_csv_record(columns: Sequence[str]) -> Sql:
    """Serialize the given columns as a CSV record."""
    string_columns = ", ".join(f"string({quoted(name)})" for name in columns)
    options = ", ".join(
        literal(part) for option in WRITER_OPTIONS.items() for part in option
    )
    return f"to_csv(struct({string_columns}), map({options}))"


def unquote_cell(cell: Sql) -> Sql:
    """Unquote and unescape a cell from ``split_record``. Empty cells, quoted or not, become null."""
    return f"""CASE
        WHEN {cell} IN ('', '""') THEN NULL
        WHEN startswith({cell}, '"') THEN replace(substr({cell}, 2, length({cell}) - 2), '""', '"')
        ELSE {cell}
    END"""


def parse_value(
    text: Sql, field: Field, time_format: str = WHOLE_SECONDS_FORMAT
) -> Sql:
    """Cast a cell's text to the field's type without trimming. Return null if it is malformed or out of range."""
    if field.type == STRING:
        return pad_zip(text) if field.is_zip else text
    pattern = {INT: INT_FORMAT, TIMESTAMP: time_format}.get(field.type, DECIMAL_FORMAT)
    return f"if({full_match(text, pattern)}, try_cast({text} AS {field.type}), NULL)"


def first_violation(field: Field, text: Sql | None = None) -> Sql:
    """Return the first violated rule (``required``, ``type``, ``value`` or ``length``), or null if the value is valid.

    For a parsed column, the raw ``text`` distinguishes an empty cell from a parse failure.
    """
    value = quoted(field.name)
    cases = [
        (f"{text or value} IS NULL", "'required'" if field.required else "NULL"),
        (f"{value} IS NULL", "'type'"),
    ]
    if field.pattern:
        cases.append((f"NOT {full_match(value, field.pattern)}", "'value'"))
    if field.allowed:
        cases.append((f"NOT {is_in(value, field.allowed)}", "'value'"))
    if field.minimum is not None:
        cases.append((f"{value} < {field.minimum}", "'value'"))
    if field.max_length is not None:
        cases.append((f"length({value}) > {field.max_length}", "'length'"))
    return (
        "CASE "
        + " ".join(f"WHEN {condition} THEN {rule}" for condition, rule in cases)
        + " END"
    )
