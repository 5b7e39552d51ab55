"""The data model: extract columns, declared types and limits, and the tables of each layer."""

from dataclasses import dataclass

from starloom.sources.warehouse import Table

ORDER_TIME = "order_date_dateorders"
SHIPPING_TIME = "shipping_date_dateorders"

GEOGRAPHY_KEY = ("order_city", "order_country", "order_region")
SHIPPING_KEY = (
    "shipping_mode",
    "delivery_status",
    "days_for_shipment_scheduled",
    "days_for_shipping_real",
)

# Order file schema: normalized column names and their types.
ORDER_COLUMNS = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    ORDER_TIME: "timestamp_ntz",
    SHIPPING_TIME: "timestamp_ntz",
    "order_status": "string",
    "type": "string",
    "customer_id": "bigint",
    "order_customer_id": "bigint",
    "customer_fname": "string",
    "customer_lname": "string",
    "customer_segment": "string",
    "customer_city": "string",
    "customer_state": "string",
    "customer_country": "string",
    "customer_zipcode": "double",
    "product_card_id": "bigint",
    "product_name": "string",
    "category_name": "string",
    "department_name": "string",
    "product_price": "double",
    "product_status": "int",
    "product_description": "string",
    "product_image": "string",
    "order_city": "string",
    "order_state": "string",
    "order_country": "string",
    "order_region": "string",
    "market": "string",
    "latitude": "double",
    "longitude": "double",
    "shipping_mode": "string",
    "delivery_status": "string",
    "days_for_shipment_scheduled": "int",
    "days_for_shipping_real": "int",
    "late_delivery_risk": "int",
    "order_item_quantity": "int",
    "order_item_product_price": "double",
    "order_item_discount": "double",
    "order_item_discount_rate": "double",
    "order_item_total": "double",
    "sales": "double",
    "sales_per_customer": "double",
    "benefit_per_order": "double",
    "order_profit_per_order": "double",
    "order_item_profit_ratio": "double",
    "customer_email": "string",
    "customer_street": "string",
    "loyalty_card": "string",
    "category_code": "string",
    "department_code": "string",
    "order_zipcode": "string",
    "sales_channel": "string",
    "order_note": "string",
}

# Excluded from staging: the description is always empty and the image column holds only URLs.
UNSTAGED_COLUMNS = ("product_description", "product_image")

# Staged for analysts, but not part of the star schema.
PASS_THROUGH_COLUMNS = (
    "order_customer_id",
    "product_status",
    "sales_per_customer",
    "customer_email",
    "customer_street",
    "loyalty_card",
    "category_code",
    "department_code",
    "order_zipcode",
    "sales_channel",
    "order_note",
)

# The warehouse's decimal (precision, scale) for each floating-point amount in the extract.
DECIMAL_TYPES = {
    "product_price": (10, 2),
    "order_item_product_price": (10, 2),
    "order_item_discount": (10, 2),
    "order_item_discount_rate": (6, 4),
    "order_item_total": (12, 2),
    "sales": (12, 2),
    "benefit_per_order": (12, 2),
    "order_profit_per_order": (12, 2),
    "order_item_profit_ratio": (6, 4),
}

# Maps each non-key fact column to its source column in staging.
FACT_VALUE_COLUMNS = {
    "quantity": "order_item_quantity",
    "unit_price": "order_item_product_price",
    "discount_amount": "order_item_discount",
    "discount_rate": "order_item_discount_rate",
    "line_total": "order_item_total",
    "sales": "sales",
    "benefit": "benefit_per_order",
    "profit": "order_profit_per_order",
    "profit_ratio": "order_item_profit_ratio",
    "late_delivery_risk": "late_delivery_risk",
    "order_status": "order_status",
    "payment_type": "type",
}

# Declared lengths of the warehouse's text columns. Longer values are reported, never truncated.
MAX_TEXT_LENGTHS = {
    "customer_name": 200,
    "segment": 100,
    "city": 100,
    "state": 100,
    "country": 100,
    "zipcode": 20,
    "product_name": 200,
    "category_name": 100,
    "department_name": 100,
    "order_status": 50,
    "payment_type": 50,
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table, the surrogate key that facts reference, and its natural lookup key."""

    table: Table
    key: str
    lookup_key: tuple[str, ...]


def _make_dimension(name: str, key: str, lookup_key: tuple[str, ...]) -> Dimension:
    return Dimension(Table("warehouse", name, maxima=(key,)), key, lookup_key)


DATE = _make_dimension("dim_date", "date_id", ("date_id",))
GEOGRAPHY = _make_dimension("dim_geography", "geography_id", GEOGRAPHY_KEY)
SHIPPING = _make_dimension("dim_shipping", "shipping_id", SHIPPING_KEY)
CUSTOMER = _make_dimension("dim_customer", "customer_sk", ("customer_id",))
PRODUCT = _make_dimension("dim_product", "product_sk", ("product_id",))

# In the order of the fact table's foreign key columns.
DIMENSIONS = (CUSTOMER, PRODUCT, DATE, GEOGRAPHY, SHIPPING)
# The date key is derived from the order date; the other four keys are resolved by a lookup join.
LOOKUP_DIMENSIONS = (CUSTOMER, PRODUCT, GEOGRAPHY, SHIPPING)

STAGED_ORDERS = Table("staging", "stg_orders")
FACT_ORDERS = Table(
    "warehouse",
    "fact_orders",
    partition="date_id div 100",
    cluster=("date_id", "product_sk"),
    gather_by="date_id div 100",
    maxima=tuple(dimension.key for dimension in LOOKUP_DIMENSIONS),
)
DELIVERY_MART = Table("marts", "mart_delivery_performance")
PRODUCT_MART = Table("marts", "mart_product_profitability")
MONTHLY_MART = Table("marts", "mart_monthly_revenue")
CORE_MARTS = (DELIVERY_MART, PRODUCT_MART, MONTHLY_MART)

STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT_ORDERS)
# Tables written by a full load, in dependency order.
CORE_TABLES = (STAGED_ORDERS, *STAR_TABLES, *CORE_MARTS)
LAYERS = ("staging", "warehouse", "marts")

# The audit layer holds load history and rejected rows. It is preserved across resets.
REJECTED_RECORDS = Table("audit", "rejected_records")
REJECTED_LINES = Table("audit", "unloaded_lines")
LOAD_WATERMARKS = Table("audit", "load_watermarks")
