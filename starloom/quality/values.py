"""Value-level checks for column type limits and consistency between fact measures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from starloom.functions.decimals import overflows
from starloom.model import DECIMAL_TYPES, SHIPPING, MAX_TEXT_LENGTHS
from starloom.staging.lines import read_staged
from starloom.star.dimensions import CUSTOMER_NAME
from starloom.star.schema import Star

# Maps each staged text column to the warehouse column whose length limit applies.
_TEXT_TARGET_COLUMNS = {
    "customer_name": "customer_name",
    "customer_segment": "segment",
    "customer_city": "city",
    "customer_state": "state",
    "customer_country": "country",
    "product_name": "product_name",
    "category_name": "category_name",
    "department_name": "department_name",
    "order_status": "order_status",
    "type": "payment_type",
}

# Maps each rule to its violation condition. The ratio check uses multiplication to stay exact.
MEASURE_RULES = {
    "quantity_positive": "quantity < 1",
    "discount_rate_range": "discount_rate NOT BETWEEN 0 AND 1",
    "line_total_adds_up": "abs(line_total - (quantity * unit_price - discount_amount)) > 0.01",
    "profit_ratio_matches": "sales != 0 AND abs(profit_ratio * sales - profit) > 0.01 * abs(sales)",
    "late_flag_range": "late_delivery_risk NOT IN (0, 1)",
    "late_flag_has_delay": "late_delivery_risk = 1 AND delay_days <= 0",
}


def find_violations(
    df: DataFrame, rules: dict[str, Column], rule_column: str
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``rule_column``.

    A true condition is a violation. Valid rows are filtered out before the explode, so many rules
    need only one cheap pass.
    """
    violated_rules = array(
        *(when(condition, rule) for rule, condition in rules.items())
    )
    invalid_rows = df.filter(greatest(lit(False), *rules.values()))
    return invalid_rows.withColumn(rule_column, explode(violated_rules)).filter(
        isnotnull(rule_column)
    )


def find_values_over_limit(staged: DataFrame) -> DataFrame:
    """Find staged values that exceed their target column's length or numeric range."""
    rules = {
        column: expr(f"length({column}) > {MAX_TEXT_LENGTHS[target_column]}")
        for column, target_column in _TEXT_TARGET_COLUMNS.items()
    } | {
        column: overflows(column, *decimal_type)
        for column, decimal_type in DECIMAL_TYPES.items()
    }
    lines = staged.withColumn("customer_name", expr(CUSTOMER_NAME))
    violation_type = when(
        col("column_name").isin(*DECIMAL_TYPES), "too_large"
    ).otherwise("too_long")
    return find_violations(lines, rules, "column_name").select(
        "source_row", "column_name", "order_item_id", violation_type.alias("problem")
    )


def find_inconsistent_measures(star: Star) -> DataFrame:
    """Return each fact's measure rule violations. A null condition is not a violation."""
    facts = star.join({SHIPPING: ["delay_days"]}, how="left")
    rules = {rule: expr(condition) for rule, condition in MEASURE_RULES.items()}
    return find_violations(facts, rules, "rule_name").select(
        "order_item_id", "rule_name", "order_id"
    )


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that do not fit the warehouse's declared column types."""
    return find_values_over_limit(read_staged(spark, data_dir))


def check_measure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose measures are out of range or contradict each other."""
    return find_inconsistent_measures(Star.from_folder(spark, data_dir))
