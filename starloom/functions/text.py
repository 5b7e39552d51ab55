"""String expressions, and quoting helpers for SQL built from names found in the data."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, lower, octet_length, translate, when


def identifier(name: str) -> str:
    """Quote a column or database name for SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def format_plain_number(value: str) -> Column:
    """Format a finite double without an exponent or trailing decimal zeros (725.0 becomes 725)."""
    return expr(f"""
        CASE WHEN NOT abs({value}) < double('Infinity') THEN NULL
             WHEN abs({value}) >= 1e16 THEN format_string('%.0f', {value})
             WHEN {value} = rint({value}) THEN string(bigint({value}))
             ELSE trim(TRAILING '0' FROM string(CAST({value} AS DECIMAL(38, 22))))
        END""")
