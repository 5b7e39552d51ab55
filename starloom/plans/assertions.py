"""Star schema load that runs data quality assertions after each step and persists the results."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    expr,
    lit,
    struct,
)

from starloom.errors import DataQualityError
from starloom.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT_ORDERS,
    GEOGRAPHY,
    ORDER_TIME,
    PRODUCT,
    SHIPPING_TIME,
    REJECTED_LINES,
    Dimension,
)
from starloom.operators.joins import union_by_name
from starloom.quality.constraints import IS_ORPHAN
from starloom.reporting import warn_nonzero
from starloom.runtime import run_concurrently, with_observation
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.lines import deduplicate_wide_lines
from starloom.star.dimensions import build_dimension
from starloom.star.facts import build_facts, pin_for_star, rejected_lines
from starloom.star.schema import Star

ASSERTION_RESULTS = Table("audit", "load_assertions")

# Row-level assertions, mapping each name to the SQL predicate that matches failing rows.
STAGING_RULES = {
    "order_dated": f"{ORDER_TIME} IS NULL",
    "customer_filled": "customer_id IS NULL",
    "product_filled": "product_card_id IS NULL",
    "shipped_after_order": f"{SHIPPING_TIME} < {ORDER_TIME}",
}
FACT_RULES = {
    "no_orphans": IS_ORPHAN,
    "geography_found": "geography_id IS NULL",
    "shipping_found": "shipping_id IS NULL",
}
UNIQUE_KEY_RULES = {
    "customer_once": CUSTOMER,
    "product_once": PRODUCT,
    "geography_once": GEOGRAPHY,
}

# These failures mean the star schema is invalid; the others only indicate dirty source data.
BLOCKING_ASSERTIONS = frozenset({*UNIQUE_KEY_RULES, "no_orphans"})

_TOTAL_COUNT_SQL = "coalesce(sum(count), 0)"


def _evaluate_assertions(
    rows: DataFrame, failures: dict[str, str], checked: str = "count(*)"
) -> DataFrame:
    """Evaluate failure count expressions in one pass and return (assertion, checked, failed) rows."""
    stack_args = ", ".join(
        f"'{name}', {checked}, {failed_sql}" for name, failed_sql in failures.items()
    )
    return rows.selectExpr(
        f"stack({len(failures)}, {stack_args}) AS (assertion, checked, failed)"
    )


def row_assertions(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Count the rows that fail each rule."""
    return _evaluate_assertions(
        rows, {name: f"count_if({predicate})" for name, predicate in rules.items()}
    )


def extract_assertions(extract: DataFrame) -> DataFrame:
    """Count extract rows with a null item id, and duplicates superseded by a later row."""
    failures = {
        "item_id_filled": "coalesce(sum(count) FILTER (WHERE order_item_id IS NULL), 0)",
        "item_id_once": "coalesce(sum(count - 1), 0)",
    }
    return _evaluate_assertions(
        extract.groupBy("order_item_id").count(), failures, _TOTAL_COUNT_SQL
    )


def dimension_assertions(star: Star) -> DataFrame:
    """Count the dimension rows that have a duplicate lookup key."""
    duplicate_count_sql = "coalesce(sum(count) FILTER (WHERE count > 1), 0)"
    return union_by_name(
        _evaluate_assertions(
            star.dimension(d).groupBy(*d.lookup_key).count(),
            {name: duplicate_count_sql},
            checked=_TOTAL_COUNT_SQL,
        )
        for name, d in UNIQUE_KEY_RULES.items()
    )


@dataclass(frozen=True)
class AssertionLog:
    """Audit log of the assertion results for a single run."""

    target: Warehouse
    run_id: str

    def check(self, step: str, results: DataFrame) -> None:
        """Persist a step's results, warn about failures, and raise if a blocking assertion failed."""
        audit_rows = results.select(
            lit(self.run_id).alias("run_id"),
            current_timestamp().alias("checked_at"),
            lit(step).alias("step"),
            "*",
            expr("failed = 0").alias("passed"),
        )
        audit_rows, observation = with_observation(
            audit_rows, failures=collect_list(struct("assertion", "failed"))
        )
        self.target.append(ASSERTION_RESULTS, audit_rows)
        failures = {
            assertion: failed
            for assertion, failed in observation.get["failures"]
            if failed
        }
        warn_nonzero(f"failed assertions after {step}", failures)
        if blocking := sorted(BLOCKING_ASSERTIONS & failures.keys()):
            raise DataQualityError(
                f"The load stopped after {step}: {', '.join(blocking)} failed."
            )

    def results(self) -> DataFrame:
        """Return the persisted assertion results for this run."""
        run_results = self.target.read(ASSERTION_RESULTS).filter(
            col("run_id") == self.run_id
        )
        return run_results.drop("run_id", "checked_at")


def load_with_assertions(
    target: Warehouse, extract: DataFrame, run_id: str
) -> DataFrame:
    """Build the star schema from an extract, validating each step before starting the next."""
    log = AssertionLog(target, run_id)
    log.check("extract", extract_assertions(extract))

    staged = pin_for_star(deduplicate_wide_lines(extract))
    log.check("staging", row_assertions(staged, STAGING_RULES))

    def write_dimension(dimension: Dimension) -> None:
        target.replace(dimension.table, build_dimension(staged, dimension))

    write_rejected = partial(target.replace, REJECTED_LINES, rejected_lines(staged))
    run_concurrently(
        target.spark, write_rejected, *(partial(write_dimension, d) for d in DIMENSIONS)
    )
    star = Star.from_warehouse(target)
    log.check("dimensions", dimension_assertions(star))

    def audit_facts(facts: DataFrame) -> None:
        log.check("fact", row_assertions(facts, FACT_RULES))

    target.replace(FACT_ORDERS, build_facts(staged, star), audit_facts)
    return log.results()


def load_assertions(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load a star schema with assertions after each step and return this run's results."""
    target = target or Warehouse.scratch(spark)
    return load_with_assertions(target, read_extract(spark, data_dir), uuid.uuid4().hex)
