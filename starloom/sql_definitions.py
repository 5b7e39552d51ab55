"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each job whose output can be expressed in SQL has a ``<job>.sql`` file next to its module. These
queries favor clarity over scalability, and the tests validate the Spark jobs against them.
``{{name; a; b}}`` expands to another file's SQL in parentheses, with ``a`` substituted for ``$1``
and ``b`` for ``$2``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_INNERMOST_PLACEHOLDER = re.compile(r"\{\{([^{}]*)\}\}")


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _SQL_FILES


def load_definition(name: str, *arguments: str) -> str:
    """Load a definition and expand its placeholders into one statement over the input tables."""
    sql = re.sub(
        r"(?m)^--.*\n", "", _SQL_FILES[name].read_text(encoding="utf-8")
    ).strip()
    sql = re.sub(r"\$(\d)", lambda match: arguments[int(match[1]) - 1], sql)
    while placeholder := _INNERMOST_PLACEHOLDER.search(sql):
        included_sql = load_definition(*map(str.strip, placeholder[1].split(";")))
        sql = f"{sql[: placeholder.start()]}({included_sql}){sql[placeholder.end() :]}"
    return sql
