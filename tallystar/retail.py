"""The retail data model: raw order lines, the star schema built from them, and the change feed."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from tallystar.operators.calendar import CALENDAR
from tallystar.schema import Field, StarModel, Table, text

MONEY = DecimalType(12, 4)
PROPORTION = DecimalType(5, 4)

# Schema of the sales export, including maximum string lengths. The grain is one row per order line, not per order.
ORDER_LINES = Table(
    "order_lines",
    (
        Field("row_id", LongType()),
        text("order_id", 20),
        Field("order_date", DateType()),
        Field("ship_date", DateType()),
        text("ship_mode", 30),
        text("customer_id", 20),
        text("customer_name", 100),
        text("segment", 30),
        text("city", 100),
        text("state", 100),
        text("country", 100),
        text("region", 50),
        text("market", 30),
        text("product_id", 30),
        text("category", 50),
        text("sub_category", 50),
        text("product_name", 255),
        Field("sales", MONEY),
        Field("quantity", IntegerType()),
        Field("discount", PROPORTION),
        Field("profit", MONEY),
        Field("shipping_cost", MONEY),
        text("order_priority", 20),
    ),
)

DECIMAL_COLUMNS = [
    field.name for field in ORDER_LINES.fields if isinstance(field.type, DecimalType)
]

# A customer can have many shipping locations, so geography belongs to the order line and not to this dimension.
CUSTOMER = Table(
    "dim_customer",
    ORDER_LINES.pick("customer_id", "customer_name", "segment"),
    not_null=True,
    primary_key="customer_id",
)

# A product_id can be reused with a different name or category, so the natural key needs all four columns.
PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", LongType()),
        *ORDER_LINES.pick("product_id", "product_name", "category", "sub_category"),
    ),
    not_null=True,
    primary_key="product_key",
    unique=("product_id", "product_name", "category", "sub_category"),
)

LOCATION = Table(
    "dim_location",
    (
        Field("location_key", LongType()),
        *ORDER_LINES.pick("country", "state", "city", "region", "market"),
    ),
    not_null=True,
    primary_key="location_key",
    unique=("market", "country", "state", "city", "region"),
)

# A junk dimension of two unrelated low-cardinality attributes, holding only the observed combinations.
SHIPPING = Table(
    "dim_shipping",
    (
        Field("shipping_key", LongType()),
        *ORDER_LINES.pick("ship_mode", "order_priority"),
    ),
    not_null=True,
    primary_key="shipping_key",
    unique=("ship_mode", "order_priority"),
)

# order_id is a degenerate dimension: it groups lines but has no table of its own.
FACT = Table(
    "fact_sales",
    (
        *ORDER_LINES.pick("row_id", "order_id"),
        Field("order_date_key", IntegerType()),
        Field("ship_date_key", IntegerType()),
        *CUSTOMER.pick("customer_id"),
        *PRODUCT.pick("product_key"),
        *LOCATION.pick("location_key"),
        *SHIPPING.pick("shipping_key"),
        *ORDER_LINES.pick("quantity", "sales", "discount", "profit", "shipping_cost"),
    ),
    not_null=True,
    primary_key="row_id",
)

RETAIL = StarModel(
    source=ORDER_LINES,
    fact=FACT,
    natural=(CUSTOMER,),
    surrogate=(PRODUCT, LOCATION, SHIPPING),
    calendar=CALENDAR,
    date_keys={"order_date": "order_date_key", "ship_date": "ship_date_key"},
    partition_date="order_date",
)

# Change feed with one row per message delivery. A message cancels an order line or carries its full new state.
LINE_FEED = Table(
    "line_feed",
    (
        Field("message_id", LongType()),
        Field("changed_at", TimestampNTZType()),
        Field("received_at", TimestampNTZType()),
        Field("is_cancelled", BooleanType()),
        *ORDER_LINES.fields,
    ),
)
