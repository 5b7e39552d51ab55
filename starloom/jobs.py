"""Registry of the jobs that the CLI can run on a folder of input tables."""

from starloom.maintenance.backlog import check_load_backlog
from starloom.maintenance.corrections import fact_corrections_merge, quarantine_replay
from starloom.maintenance.dimensions import (
    dim_customer_upsert,
    dim_geography_extend,
    dim_product_upsert,
)
from starloom.maintenance.incremental import incremental_fact_load
from starloom.maintenance.inserts import insert_skip_conflicts
from starloom.maintenance.repair import geography_fanout_repair
from starloom.marts.cohorts import mart_customer_cohorts
from starloom.marts.core import (
    mart_delivery_performance,
    mart_monthly_revenue,
    mart_product_profitability,
)
from starloom.marts.dashboard import approx_distinct_orders, dashboard_revenue_cube
from starloom.marts.refresh import mart_monthly_incremental, mart_refresh
from starloom.marts.rollups import mart_customer_profitability, mart_order_summary
from starloom.models.clusters import customer_value_clusters
from starloom.models.delivery import late_delivery_model, shipping_days_model
from starloom.models.fraud import suspected_fraud_model
from starloom.models.trends import discount_margin_fit, market_revenue_forecast
from starloom.plans.assertions import load_assertions
from starloom.plans.daily import warehouse_daily_run
from starloom.plans.load import warehouse_rebuild, warehouse_resume
from starloom.plans.reset import warehouse_reset
from starloom.profiling.aliases import customer_identity_groups, geography_alias_groups
from starloom.profiling.arrivals import profile_late_arrivals
from starloom.profiling.columns import (
    approx_column_cardinality,
    approx_hot_keys,
    profile_columns,
    profile_redundant_columns,
)
from starloom.profiling.grain import profile_dimension_grain, profile_key_dependency
from starloom.quality.completeness import (
    check_daily_coverage,
    check_lost_lines,
    reconcile_flat_star,
    reconcile_mart_totals,
)
from starloom.quality.fanout import check_duplicate_keys, check_join_fanout
from starloom.quality.freshness import check_mart_counts, check_mart_freshness
from starloom.quality.keys import check_foreign_keys, check_orphans, check_primary_keys
from starloom.quality.sanity import check_row_counts, warehouse_sanity_check
from starloom.quality.values import check_measure_consistency, check_value_limits
from starloom.reports.baskets import products_bought_together
from starloom.reports.changes import price_change_impact, segment_migration
from starloom.reports.cost import flat_star_cost_comparison
from starloom.reports.delivery import (
    finding_delivery_risk,
    report_late_delivery,
    report_shipping_mode,
)
from starloom.reports.distribution import approx_profit_quantiles, profit_outlier_limits
from starloom.reports.export import warehouse_report_export
from starloom.reports.profit import (
    finding_category_leaders,
    finding_order_status,
    report_category_profit,
    report_top_categories,
)
from starloom.reports.revenue import (
    finding_market_revenue,
    finding_month_over_month,
    report_monthly_trend,
    report_yearly_totals,
)
from starloom.reports.segments import market_segment_flat, market_segment_star
from starloom.staging.inspection import (
    check_extract_records,
    infer_date_formats,
    infer_extract_schema,
    ingest_csv,
    normalize_columns,
    parse_timestamps,
)
from starloom.staging.lines import dedup_keep_last
from starloom.staging.load import check_load_metrics, staging_load
from starloom.star.dimensions import (
    dim_customer,
    dim_date,
    dim_geography,
    dim_product,
    dim_shipping,
)
from starloom.star.facts import fact_orders
from starloom.star.history import (
    dim_customer_history,
    dim_product_history,
    fact_version_lookup,
)
from starloom.star.layout import fact_drill_through, fact_partitioned_read
from starloom.streaming.tables import (
    stream_dim_customer,
    stream_fact_append,
    stream_staging_load,
)
from starloom.streaming.totals import (
    stream_late_delivery_window,
    stream_load_monitor,
    stream_monthly_revenue,
)

_JOBS = (
    check_extract_records,
    check_load_metrics,
    dedup_keep_last,
    infer_date_formats,
    infer_extract_schema,
    ingest_csv,
    normalize_columns,
    parse_timestamps,
    staging_load,
    dim_customer,
    dim_customer_history,
    dim_date,
    dim_geography,
    dim_product,
    dim_product_history,
    dim_shipping,
    fact_drill_through,
    fact_orders,
    fact_partitioned_read,
    fact_version_lookup,
    load_assertions,
    warehouse_daily_run,
    warehouse_rebuild,
    warehouse_reset,
    warehouse_resume,
    approx_distinct_orders,
    dashboard_revenue_cube,
    mart_customer_cohorts,
    mart_customer_profitability,
    mart_delivery_performance,
    mart_monthly_incremental,
    mart_monthly_revenue,
    mart_order_summary,
    mart_product_profitability,
    mart_refresh,
    approx_profit_quantiles,
    finding_category_leaders,
    finding_delivery_risk,
    finding_market_revenue,
    finding_month_over_month,
    finding_order_status,
    flat_star_cost_comparison,
    market_segment_flat,
    market_segment_star,
    price_change_impact,
    products_bought_together,
    profit_outlier_limits,
    report_category_profit,
    report_late_delivery,
    report_monthly_trend,
    report_shipping_mode,
    report_top_categories,
    report_yearly_totals,
    segment_migration,
    warehouse_report_export,
    check_daily_coverage,
    check_duplicate_keys,
    check_foreign_keys,
    check_join_fanout,
    check_lost_lines,
    check_mart_counts,
    check_mart_freshness,
    check_measure_consistency,
    check_orphans,
    check_primary_keys,
    check_row_counts,
    check_value_limits,
    reconcile_flat_star,
    reconcile_mart_totals,
    warehouse_sanity_check,
    approx_column_cardinality,
    approx_hot_keys,
    customer_identity_groups,
    geography_alias_groups,
    profile_columns,
    profile_dimension_grain,
    profile_key_dependency,
    profile_late_arrivals,
    profile_redundant_columns,
    check_load_backlog,
    dim_customer_upsert,
    dim_geography_extend,
    dim_product_upsert,
    fact_corrections_merge,
    geography_fanout_repair,
    incremental_fact_load,
    insert_skip_conflicts,
    quarantine_replay,
    stream_dim_customer,
    stream_fact_append,
    stream_late_delivery_window,
    stream_load_monitor,
    stream_monthly_revenue,
    stream_staging_load,
    customer_value_clusters,
    discount_margin_fit,
    late_delivery_model,
    market_revenue_forecast,
    shipping_days_model,
    suspected_fraud_model,
)

JOBS = {job.__name__: job for job in _JOBS}
