"""The fact table: one row per order line, with surrogate keys and exact measures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, when

from starloom.errors import DataQualityError
from starloom.functions.calendar import date_key
from starloom.functions.decimals import overflows, to_decimal
from starloom.model import (
    CUSTOMER,
    DECIMAL_TYPES,
    DIMENSIONS,
    FACT_ORDERS,
    FACT_VALUE_COLUMNS,
    LOOKUP_DIMENSIONS,
    ORDER_TIME,
    PASS_THROUGH_COLUMNS,
    PRODUCT,
    SHIPPING,
    REJECTED_LINES,
)
from starloom.operators.joins import Lookup, join_lookups, filter_by_batch_keys
from starloom.quality.constraints import (
    IS_ORPHAN,
    is_dangling,
    overlong_counts,
    require_keys,
)
from starloom.quality.fanout import require_no_fanout
from starloom.reporting import report, warn_nonzero
from starloom.runtime import run_concurrently, pin_columnar
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Audit, Warehouse
from starloom.staging.lines import deduplicate_wide_lines
from starloom.star.dimensions import load_dimensions
from starloom.star.schema import Star

FACT_KEYS = ("order_item_id", "order_id", *(dimension.key for dimension in DIMENSIONS))


def fact_value(name: str) -> Column:
    """Return the expression that derives the named fact value column from a staged line."""
    source = FACT_VALUE_COLUMNS[name]
    value = (
        to_decimal(source, *DECIMAL_TYPES[source])
        if source in DECIMAL_TYPES
        else col(source)
    )
    return value.alias(name)


def has_out_of_range_measure() -> Column:
    """Return whether any of a line's decimal measures is non-finite or overflows its fact column."""
    measures = [
        source for source in FACT_VALUE_COLUMNS.values() if source in DECIMAL_TYPES
    ]
    return greatest(*(overflows(source, *DECIMAL_TYPES[source]) for source in measures))


def rejection_reason() -> Column:
    """Return the reason a staged line is rejected from the fact table, or null if it is valid."""
    return (
        when(isnull("order_item_id"), "no_item_id")
        .when(isnull("customer_id"), "no_customer")
        .when(isnull("product_card_id"), "no_product")
        .when(has_out_of_range_measure(), "unfit_number")
    )


def unknown_member_reason() -> Column:
    """Return which required lookup in ``with_dimension_keys`` failed, or null if both matched."""
    return expr("""
        CASE WHEN customer_sk IS NULL THEN 'unknown_customer'
             WHEN product_sk IS NULL THEN 'unknown_product'
        END""")


def loadable_lines(staged: DataFrame) -> DataFrame:
    """Return the staged lines that can be loaded into the fact table."""
    return staged.filter(rejection_reason().isNull())


def rejected_lines(staged: DataFrame) -> DataFrame:
    """Return the staged lines that cannot be loaded, each with its rejection ``reason``."""
    return staged.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def with_dimension_keys(
    lines: DataFrame, star: Star, gated: bool = False, spread_by: str = "order_item_id"
) -> DataFrame:
    """Add the five dimension keys to every line, with null where a lookup has no match.

    If a dimension has duplicate lookup keys, the lowest surrogate key is used to prevent fan-out.
    Set ``gated`` to skip this deduplication when the fan-out check has already passed.
    """
    lookups = []
    # Join customers last, so the long string keys are already pruned if that join shuffles.
    for dimension in reversed(LOOKUP_DIMENSIONS):
        keys = star.dimension(dimension).select(*dimension.lookup_key, dimension.key)
        if not gated:
            min_surrogate_key = F.min(dimension.key).alias(dimension.key)
            keys = keys.groupBy(*dimension.lookup_key).agg(min_surrogate_key)
        lookups.append(Lookup(keys, dimension.lookup_key))
    lines_with_join_keys = lines.withColumns(
        {"product_id": col("product_card_id"), "date_id": date_key(ORDER_TIME)}
    )
    return join_lookups(lines_with_join_keys, lookups, spread_by).drop("product_id")


def fact_columns() -> list[Column | str]:
    """Return the nineteen fact columns to select from lines that have their dimension keys."""
    return [*FACT_KEYS, *map(fact_value, FACT_VALUE_COLUMNS)]


def build_facts(staged: DataFrame, star: Star) -> DataFrame:
    """Build fact rows from all loadable lines. Raises if a dimension join would fan out."""
    require_no_fanout(staged, star)
    return with_dimension_keys(loadable_lines(staged), star, gated=True).select(
        *fact_columns()
    )


def audit_facts(star: Star) -> None:
    """Raise on duplicate items, orphans or dangling keys; report yearly counts and overlong text."""
    facts = star.with_found_flags(DIMENSIONS)
    integrity_checks = {"orphans": expr(f"count_if({IS_ORPHAN})")} | {
        f"dangling_{d.key}": expr(f"count_if({is_dangling(d)})") for d in DIMENSIONS
    }
    length_checks = overlong_counts(facts.columns)
    counts_by_year = facts.groupBy(expr("date_id div 10000 AS year")).agg(
        F.count("*").alias("facts"),
        *(
            count.alias(name)
            for name, count in (integrity_checks | length_checks).items()
        ),
    )
    year_rows, _ = run_concurrently(
        facts.sparkSession,
        counts_by_year.collect,
        lambda: require_keys("order_item_id")(star.facts),
    )
    totals = {
        name: sum(row[name] for row in year_rows)
        for name in (*integrity_checks, *length_checks)
    }
    if failures := {name: totals[name] for name in integrity_checks if totals[name]}:
        raise DataQualityError(f"The new fact table has broken references: {failures}")
    warn_nonzero(
        "fact_orders values over their limit",
        {name: totals[name] for name in length_checks},
    )
    for year_row in sorted(year_rows, key=lambda row: (row.year is None, row.year)):
        report("facts by year", year=year_row.year, rows=year_row.facts)


def audit_added_facts(star: Star, new_facts: DataFrame) -> Audit:
    """Return an audit of an updated fact table that validates only the items in ``new_facts``."""

    def audit(stored: DataFrame) -> None:
        audit_facts(
            star.with_table(
                FACT_ORDERS, filter_by_batch_keys(stored, new_facts, "order_item_id")
            )
        )

    return audit


def load_facts(target: Warehouse, staged: DataFrame, tag: str | None = None) -> Star:
    """Rebuild the fact table from staged lines and the target's dimensions; return the star schema.

    Nothing is written if the fan-out check fails, and nothing is published if the audit fails.
    Rejected lines are quarantined in ``audit.unloaded_lines`` before the new table becomes visible.
    """
    star = Star.from_warehouse(target)

    def audit_and_quarantine(stored: DataFrame) -> None:
        nonlocal star
        star = star.with_table(FACT_ORDERS, stored)
        run_concurrently(
            target.spark,
            lambda: audit_facts(star),
            lambda: target.replace(REJECTED_LINES, rejected_lines(staged)),
        )

    target.replace(FACT_ORDERS, build_facts(staged, star), audit_and_quarantine, tag)
    return star


def pin_for_star(staged: DataFrame) -> DataFrame:
    """Drop unused columns and materialize, so a star schema build deduplicates only once."""
    return pin_columnar(staged.drop(*PASS_THROUGH_COLUMNS))


def fact_orders(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load the five dimensions and the fact table from an extract.

    Returns the stored facts, with customer id, product id and delay joined from the dimensions.
    """
    target = target or Warehouse.scratch(spark)
    staged = pin_for_star(deduplicate_wide_lines(read_extract(spark, data_dir)))
    load_dimensions(target, staged)
    dim_columns = {
        CUSTOMER: ["customer_id"],
        PRODUCT: ["product_id"],
        SHIPPING: ["delay_days"],
    }
    facts = load_facts(target, staged).join(dim_columns, how="left")
    return facts.select(
        *FACT_KEYS, *FACT_VALUE_COLUMNS, "customer_id", "product_id", "delay_days"
    )
