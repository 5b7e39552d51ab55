"""Constraints that loads enforce or report on before publishing a table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, to_json

from starloom.errors import DataQualityError
from starloom.model import MAX_TEXT_LENGTHS, Dimension
from starloom.operators.joins import union_by_name
from starloom.sources.warehouse import Audit

IS_ORPHAN = "customer_sk IS NULL OR product_sk IS NULL"


def is_dangling(dimension: Dimension) -> str:
    """Return a SQL predicate for non-null foreign keys not in the dimension.

    Requires the columns added by ``Star.with_found_flags``.
    """
    return f"({dimension.key} IS NOT NULL AND {dimension.key}_found IS NULL)"


def overlong_counts(columns: Iterable[str]) -> dict[str, Column]:
    """Return an aggregate for each length-limited column that counts values over the limit."""
    return {
        name: expr(f"count(if(length({name}) > {MAX_TEXT_LENGTHS[name]}, 1, NULL))")
        for name in columns
        if name in MAX_TEXT_LENGTHS
    }


def _key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    has_null = " OR ".join(f"{column} IS NULL" for column in key)
    violations = df.groupBy(*key).count().filter(f"count > 1 OR {has_null}")
    return violations.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("example")
    )


def require_keys(*keys: str | Sequence[str]) -> Audit:
    """Return an audit that requires each single-column or composite key to be non-null and unique."""
    column_lists = [[key] if isinstance(key, str) else key for key in keys]

    def audit(df: DataFrame) -> None:
        violations = union_by_name(_key_violations(df, key) for key in column_lists)
        if sample_rows := violations.orderBy("example").take(3):
            examples = ", ".join(row.example for row in sample_rows)
            raise DataQualityError(f"A key is null or repeated, for example {examples}")

    return audit
