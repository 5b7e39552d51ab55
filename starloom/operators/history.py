"""Slowly changing dimensions: SCD Type 2 versioning and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, expr, lit, struct

from starloom.errors import DataQualityError
from starloom.operators.joins import union_by_name
from starloom.operators.ordered import (
    Ordered,
    lead_value,
    last_non_null,
    lag_value,
    running_count,
)


def detect_changes(
    observations: DataFrame, key: str, time_col: str, attributes: Sequence[str]
) -> Ordered:
    """Return each key's first observation and every observation where its attributes change.

    ``observations`` has one row per key and timestamp. The struct column ``before`` holds the
    previous attributes and is null for a key's first observation. Comparisons are null-safe.
    """
    current_values = struct(*attributes)
    timeline = Ordered.by(
        observations.select(key, time_col, *attributes), [key], [time_col]
    )
    return timeline.scan(before=lag_value(current_values)).keep(
        ~current_values.eqNullSafe(col("before"))
    )


def build_scd2_versions(
    observations: DataFrame, key: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build one numbered SCD2 version per run of unchanged attributes, valid until the next starts."""
    changes = detect_changes(observations, key, time_col, attributes)
    return changes.scan(
        version=running_count(), valid_to=lead_value(col(time_col))
    ).rows.selectExpr(
        key,
        "int(version) AS version",
        *attributes,
        f"{time_col} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def verify_versions(history: DataFrame, key: str) -> None:
    """Raise unless every key has exactly one current version and contiguous validity intervals.

    Each ``valid_to`` is grouped with the next version's ``valid_from`` under that next version's
    number, so the check needs no window over a key's versions.
    """
    boundaries = history.selectExpr(
        key,
        """stack(2, version, valid_from, NULL, int(is_current), valid_to <= valid_from,
                    version + 1, NULL, valid_to, 0, false)
           AS (seam, starts, ends, current, backwards)""",
    )
    boundary_checks = boundaries.groupBy(key, "seam").agg(
        expr("sum(current) AS current"),
        expr("""
            count(starts) > 1 OR count_if(backwards) > 0
            OR (seam > 1 AND NOT min(starts) <=> max(ends)) AS broken"""),
    )
    key_checks = boundary_checks.groupBy(key).agg(
        expr("sum(current) != 1 OR any(broken) AS faulty")
    )
    violation = key_checks.filter("faulty").first()
    if violation:
        raise DataQualityError(
            f"The versions of {key} {violation[key]} do not form one timeline."
        )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``value_cols`` from the key's version valid at ``time_col``, or nulls if there is none.

    A range join would compare each row with every version of its key. Sorting both inputs into one
    timeline and forward-filling the latest version costs the same per row for hot keys as for
    others. Validity intervals must have no gaps.
    """
    version_starts = history.select(
        key, col("valid_from").alias(time_col), struct(*value_cols).alias("_version")
    )
    events = union_by_name([version_starts, df.withColumn("_is_probe", lit(True))])
    # Sort by the remaining columns too, so rows with the same key and time can span several slices.
    order = [time_col, asc_nulls_first("_is_probe"), *df.drop(key, time_col).columns]
    timeline = Ordered.by(events, [key], order)
    forward_filled = timeline.scan(_in_force=last_non_null(col("_version"))).rows
    return forward_filled.filter("_is_probe").select(*df.columns, "_in_force.*")
