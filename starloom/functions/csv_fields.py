"""SQL expressions that parse a CSV line and cast its fields.

Spark's CSV reader requires the same column order in all files and does not report why a record is
malformed, so order files are read as text and split here, inside the JVM. A quote opens a quoted
section only at the start of a field; anywhere else it is a literal character.
"""

from starloom.functions.text import literal

# Field values treated as null, whether quoted or not.
NULL_VALUES = ("", "NA", "N/A", "NULL", "NaN")

# Possessive quantifiers keep the regex engine from recursing, so fields may be of any length.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf"\G((?:{_QUOTED})?+[^,]*+),"
_QUOTED_SECTION = rf"(?<![^,]){_QUOTED}"
_SPACE = r"[\s\x1c-\x1f\x85\xa0]+"
_ZERO_FRACTION = r"\.0*\z"
_REAL_NUMBER = r"(?i)\A\s*[-+]?((\d+\.?\d*|\.\d+)(e[-+]?\d+)?|inf|infinity)\s*\z"

_SLASHED_TIME = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?):(\d\d)\z"
# Timestamp formats in order of preference, as (regex, replacement in ISO field order).
DATE_FORMATS = {
    "month_first": (_SLASHED_TIME, "$3-$1-$2 $4:$5"),
    "day_first": (_SLASHED_TIME, "$3-$2-$1 $4:$5"),
    "iso": (r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?\z", "$0"),
}
DEFAULT_DATE_FORMAT = "month_first"


def _unquote(field: str) -> str:
    pattern = literal(rf"\A{_QUOTED}")
    unescaped = f"""replace(regexp_extract({field}, {pattern}, 1), '""', '"')"""
    suffix = f"regexp_replace({field}, {pattern}, '')"
    return f"""if(startswith({field}, '"'), concat({unescaped}, {suffix}), {field})"""


def split_fields(line: str) -> str:
    """Split a line into a field array, removing enclosing quotes and unescaping doubled quotes."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(_FIELD)}, 1)"
    return f"""
        if(contains({line}, '"'),
           transform({raw_fields}, field -> {_unquote("field")}),
           split({line}, ','))"""


def strip_quoted_sections(line: str) -> str:
    """Remove quoted sections so that every remaining comma is a field delimiter."""
    stripped = f"regexp_replace({line}, {literal(_QUOTED_SECTION)}, '')"
    return f"""if(contains({line}, '"'), {stripped}, {line})"""


def field_count(stripped_line: str) -> str:
    """Count the fields in the output of ``strip_quoted_sections`` without splitting it."""
    return f"(octet_length({stripped_line}) - octet_length(replace({stripped_line}, ',')) + 1)"


def has_unclosed_quote(stripped_line: str) -> str:
    """Check the output of ``strip_quoted_sections`` for an unterminated quoted field."""
    return f"""(startswith({stripped_line}, '"') OR contains({stripped_line}, ',"'))"""


def normalize_column_name(name: str) -> str:
    """Trim and lowercase a header name, replace spaces with ``_`` and remove ``()/``."""
    trim_pattern = literal(rf"\A{_SPACE}|{_SPACE}\z")
    return f"translate(lower(regexp_replace({name}, {trim_pattern}, '')), ' ()/', '_')"


def null_if_missing(field: str) -> str:
    """Replace the field with null if it is one of ``NULL_VALUES``."""
    return f"if({field} IN ({', '.join(map(literal, NULL_VALUES))}), NULL, {field})"


def cast_field(
    field: str, data_type: str, date_format: str = DEFAULT_DATE_FORMAT
) -> str:
    """Cast the field to a SQL type, returning null if it cannot be parsed.

    Timestamps use one of ``DATE_FORMATS``. Integers may end in ``.0``, which happens when a
    spreadsheet has stored them in a floating-point column.
    """
    if data_type == "timestamp_ntz":
        pattern, iso_replacement = map(literal, DATE_FORMATS[date_format])
        reordered = f"regexp_replace({field}, {pattern}, {iso_replacement})"
        cleaned = f"if({field} RLIKE {pattern}, {reordered}, NULL)"
    elif data_type == "double":
        cleaned = f"if({field} RLIKE {literal(_REAL_NUMBER)}, {field}, NULL)"
    elif data_type in ("int", "bigint"):
        integer_text = f"regexp_replace({field}, {literal(_ZERO_FRACTION)}, '')"
        cleaned = f"if(contains({field}, '.'), {integer_text}, {field})"
    else:
        return field
    return f"try_cast({cleaned} AS {data_type})"
