"""Line profit quantiles and outliers per category, which the mart's averages do not show."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, percentile_approx

from starloom.functions.decimals import safe_divide
from starloom.model import PRODUCT
from starloom.operators.joins import Lookup, join_lookups, total_bytes
from starloom.runtime import pin, pin_with_metrics
from starloom.sources.warehouse import Table, Warehouse
from starloom.star.schema import Star

PROFIT_OUTLIERS = Table("audit", "profit_outliers")

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

OUTLIER_STDDEVS = 3
MAX_PASSES = 10

# Null-safe join key, so that a null category name matches itself.
_CATEGORY = "coalesce(concat('=', category_name), '') AS category"


def profit_quantiles(star: Star) -> DataFrame:
    """Estimate five quantiles per department and category using mergeable sketches, not a sort."""
    group_columns = ["department_name", "category_name"]
    facts = star.join({PRODUCT: group_columns}).filter("profit IS NOT NULL")
    estimates = percentile_approx("profit", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return facts.groupBy(*group_columns).agg(
        count("*").alias("line_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def _clip_bound_sql(sign: int, num_stddevs: int) -> str:
    """Build SQL for the inclusive upper (``sign`` 1) or lower (-1) clipping bound in whole cents.

    Doubles find the cent nearest to ``num_stddevs`` from the mean, but could misclassify a profit
    exactly on the bound. That cent is checked with exact arithmetic unless it overflows 38 digits.
    """
    approx_bound = f"(double(total) / n + {sign * num_stddevs} * deviation)"
    nearest_cent = f"bigint(rint({approx_bound}))"
    scaled_distance = f"(n * {nearest_cent} - total)"
    scaled_variance = "try_multiply(n, squares) - total * total"
    is_out_of_bounds = f"""coalesce(
        try_multiply(try_multiply({scaled_distance}, {scaled_distance}), n - 1)
            > try_multiply({num_stddevs**2} * n, {scaled_variance}),
        {sign} * ({nearest_cent} - {approx_bound}) > 0)"""
    return f"centre + {nearest_cent} - if({is_out_of_bounds}, {sign}, 0)"


def _sigma_clip_pass(inliers: DataFrame, num_stddevs: int) -> DataFrame:
    """Run one clipping pass; return each category's new bounds and whether they exclude values."""
    stats = inliers.groupBy("category").agg(
        expr("CAST(sum(lines) AS DECIMAL(18, 0)) AS n"),
        expr("sum(CAST(cents AS DECIMAL(12, 0)) * lines) AS total"),
        expr("sum(CAST(cents AS DECIMAL(12, 0)) * cents * lines) AS squares"),
        expr("min(cents) AS least"),
        expr("max(cents) AS greatest"),
        expr("max(cuts) AS cuts"),
    )
    # Centre on a whole cent near the mean so the sums stay exact and keep precision as doubles.
    centred = stats.withColumn("centre", expr("total div n")).withColumns(
        {
            "total": expr("total - n * centre"),
            "squares": expr("squares - centre * (2 * total - n * centre)"),
        }
    )
    stddev_sql = (
        "sqrt((double(squares) - pow(total, 2) / n) / greatest(n - 1, 1)) AS deviation"
    )
    bounds = centred.selectExpr("*", stddev_sql).selectExpr(
        "*",
        f"{_clip_bound_sql(-1, num_stddevs)} AS low",
        f"{_clip_bound_sql(1, num_stddevs)} AS high",
    )
    has_outliers = "low > least OR high < greatest"
    return bounds.selectExpr(
        "category",
        "greatest(least, low) AS low",
        "least(greatest, high) AS high",
        f"cuts + int({has_outliers}) AS cuts",
        f"{has_outliers} AS cut",
    )


def _iterate_clip_bounds(
    histogram: DataFrame, num_stddevs: int, max_passes: int
) -> Lookup:
    inliers = histogram.withColumn("cuts", lit(0))
    for _ in range(max_passes):
        bounds = _sigma_clip_pass(inliers, num_stddevs)
        bounds, metrics = pin_with_metrics(
            bounds, cut=F.max("cut"), size=total_bytes(bounds)
        )
        bounds_lookup = Lookup(bounds.drop("cut"), ["category"], size=metrics["size"])
        if not metrics["cut"]:
            break
        inliers = join_lookups(histogram, [bounds_lookup], "cents").filter(
            "cents BETWEEN low AND high"
        )
    return bounds_lookup


def profit_outliers(
    star: Star, num_stddevs: int = OUTLIER_STDDEVS, max_passes: int = MAX_PASSES
) -> tuple[DataFrame, DataFrame]:
    """Find profit outliers per category by sigma clipping until convergence or ``max_passes``.

    The passes run over a histogram of cents per category rather than over the facts. Returns the
    per-category summary and the outlier lines.
    """
    facts = star.join({PRODUCT: ["category_name", _CATEGORY]}).filter(
        "profit IS NOT NULL"
    )
    facts = facts.withColumn("cents", expr("bigint(profit * 100)"))
    histogram = facts.groupBy("category", "category_name", "cents").agg(
        count("*").alias("lines")
    )
    histogram = pin(histogram)
    bounds_lookup = _iterate_clip_bounds(histogram, num_stddevs, max_passes)

    profit_sql = "CAST(cents * 0.01 AS DECIMAL(12, 2))"
    inlier_filter = "FILTER (WHERE cents BETWEEN low AND high)"
    inlier_mean = safe_divide(
        f"sum({profit_sql} * lines) {inlier_filter}",
        f"sum(lines) {inlier_filter}",
        2,
        12,
    )
    summary = (
        join_lookups(histogram, [bounds_lookup], "cents")
        .groupBy("category_name")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("max(cuts) AS rounds"),
            expr("sum(if(cents < low, lines, 0)) AS low_outliers"),
            expr("sum(if(cents > high, lines, 0)) AS high_outliers"),
            expr(f"min({profit_sql}) {inlier_filter} AS normal_min"),
            expr(f"max({profit_sql}) {inlier_filter} AS normal_max"),
            inlier_mean.alias("normal_mean"),
        )
    )
    outliers = join_lookups(facts, [bounds_lookup], "order_item_id").filter(
        "cents NOT BETWEEN low AND high"
    )
    side_sql = "if(cents < low, 'low', 'high') AS side"
    return summary, outliers.selectExpr(*star.facts.columns, "category_name", side_sql)


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate line profit quantiles for each category."""
    return profit_quantiles(Star.from_folder(spark, data_dir))


def profit_outlier_limits(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Return each category's inlier profit range; write outliers to ``audit.profit_outliers``."""
    summary, outliers = profit_outliers(Star.from_folder(spark, data_dir))
    (target or Warehouse.scratch(spark)).replace(PROFIT_OUTLIERS, outliers)
    return summary
