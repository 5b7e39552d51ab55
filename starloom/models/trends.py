"""Closed-form least-squares regressions, computed from aggregates for all groups at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.model import DATE, GEOGRAPHY, PRODUCT
from starloom.star.schema import Star

FORECAST_MONTHS = 6


def fit_discount_margin_regression(star: Star) -> DataFrame:
    """Fit a linear regression of profit ratio on discount rate per department and category.

    Moments are computed as exact integers in basis points. Floating-point sums could turn a zero
    slope into a slightly negative one, producing a spurious break-even rate.
    """
    group_cols = ["department_name", "category_name"]
    points = (
        star.join({PRODUCT: group_cols})
        .filter("profit_ratio IS NOT NULL AND discount_rate BETWEEN 0 AND 1")
        .selectExpr(
            *group_cols,
            "bigint(discount_rate * 10000) AS x",
            "bigint(profit_ratio * 10000) AS y",
        )
    )
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}
    sums = points.groupBy(*group_cols).agg(
        count("*").alias("n"),
        *(
            expr(f"sum(CAST({term} AS DECIMAL(18, 0))) AS {name}")
            for name, term in terms.items()
        ),
    )
    moments = sums.selectExpr(
        *group_cols,
        "n AS line_count",
        "double(n * xx - x * x) AS x_spread",
        "double(n * yy - y * y) AS y_spread",
        "double(n * xy - x * y) AS co_spread",
        "double(y * xx - x * xy) / 10000 AS height",
    )
    return moments.selectExpr(
        *group_cols,
        "line_count",
        "try_divide(co_spread, x_spread) AS slope",
        "try_divide(height, x_spread) AS intercept",
        "try_divide(co_spread * co_spread, x_spread * y_spread) AS r_squared",
        "if(co_spread < 0, -height / co_spread, NULL) AS break_even_rate",
    )


def forecast_revenue(star: Star, months_ahead: int = FORECAST_MONTHS) -> DataFrame:
    """Forecast each market's revenue with a linear trend and calendar-month fixed effects.

    The trend is the pooled slope within calendar months, and the fit passes through each calendar
    month's mean. Requires at least 13 months of history; otherwise the result is empty.
    """
    month_index_expr = "year(full_date) * 12 + month(full_date) - 1 AS serial"
    facts = star.join({DATE: [month_index_expr], GEOGRAPHY: ["market"]})
    monthly_revenue = facts.groupBy("market", "serial").agg(
        F.sum("sales").alias("revenue")
    )
    # From here on there is at most one row per market and month.
    markets = monthly_revenue.groupBy("market").agg(
        expr("map_from_entries(collect_list(struct(serial, revenue))) AS revenues"),
        expr("min(min(serial)) OVER () AS first"),
        expr("max(max(serial)) OVER () AS last"),
    )
    month_spine = markets.filter("last - first >= 12").selectExpr(
        "*", f"explode(sequence(first, last + {months_ahead})) AS serial"
    )
    points = month_spine.selectExpr(
        "market",
        "serial",
        "last - first + 1 AS history_months",
        "if(serial <= last, serial, NULL) AS x",
        "if(serial <= last, double(coalesce(revenues[serial], 0)), NULL) AS y",
    )
    month_window = "OVER (PARTITION BY market, pmod(serial, 12))"
    with_means = points.selectExpr(
        "*", f"avg(x) {month_window} AS mean_x", f"avg(y) {month_window} AS mean_y"
    )
    fitted = with_means.selectExpr(
        "*",
        """sum((x - mean_x) * (y - mean_y)) OVER (PARTITION BY market)
           / sum((x - mean_x) * (x - mean_x)) OVER (PARTITION BY market) AS monthly_trend""",
    )
    return fitted.filter("x IS NULL").selectExpr(
        "market",
        "int(serial div 12) AS year",
        "serial % 12 + 1 AS month",
        "history_months",
        "mean_y + monthly_trend * (serial - mean_x) AS forecast_revenue",
        "monthly_trend",
    )


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on margin and the break-even discount rate per category."""
    return fit_discount_margin_regression(Star.from_folder(spark, data_dir))


def market_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's revenue for the next six months from its trend and seasonality."""
    return forecast_revenue(Star.from_folder(spark, data_dir))
