"""Input tables: a folder with one Parquet dataset ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import ORDER_COLUMNS

_ORDER_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in ORDER_COLUMNS.items()
)

SCHEMAS = {
    "order_extract": f"source_row bigint, received_at timestamp_ntz, {_ORDER_FIELDS}",
    "extract_csv_lines": "line_id bigint, file_name string, raw_line binary",
    "load_watermarks": """
        run_id bigint, target_table string, started_at timestamp_ntz, run_status string,
        high_water timestamp_ntz""",
    "wh_fact_orders": """
        order_item_id bigint, order_id bigint, customer_sk bigint, product_sk bigint,
        date_id bigint, geography_id bigint, shipping_id bigint, quantity int,
        unit_price decimal(10,2), discount_amount decimal(10,2), discount_rate decimal(6,4),
        line_total decimal(12,2), sales decimal(12,2), benefit decimal(12,2), profit decimal(12,2),
        profit_ratio decimal(6,4), late_delivery_risk int, order_status string,
        payment_type string""",
    "wh_dim_customer": """
        customer_sk bigint, customer_id bigint, customer_name string, segment string, city string,
        state string, country string, zipcode string""",
    "wh_dim_product": """
        product_sk bigint, product_id bigint, product_name string, category_name string,
        department_name string, product_price decimal(10,2)""",
    "wh_dim_date": """
        date_id bigint, full_date date, year int, month int, month_name string, quarter int,
        day_of_week int, day_name string""",
    "wh_dim_geography": """
        geography_id bigint, order_city string, order_state string, order_country string,
        order_region string, market string, latitude decimal(9,4), longitude decimal(9,4)""",
    "wh_dim_shipping": """
        shipping_id bigint, shipping_mode string, delivery_status string,
        days_for_shipment_scheduled int, days_for_shipping_real int, delay_days int""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference from file footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order lines in the extract, including duplicates and corrections."""
    return read_table(spark, data_dir, "order_extract")


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw order files, with one row per line."""
    return read_table(spark, data_dir, "extract_csv_lines")
