"""Schemas, keys and validation rules for the nine sources in the marketplace extract."""

from collections.abc import Collection
from dataclasses import dataclass

TEXT = "string"
INT = "int"
DOUBLE = "double"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Source:
    """Schema and processing configuration for one source.

    Attributes:
        name: The name of the CSV file and of the bronze and silver tables.
        columns: The required columns, mapped to their data types in silver.
        key: The unique key of the silver table. If empty, all columns are used.
        check: A SQL predicate evaluated after casting. A row is dropped unless it is true.
        city: The city column to normalize.
        bucketed_by: The key column used for hash bucketing, if the table receives upserts.
        free_text: Whether quoted values are expected to contain line breaks.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    check: str = "true"
    city: str | None = None
    bucketed_by: str | None = None
    free_text: bool = False

    @property
    def typed_columns(self) -> dict[str, str]:
        """The non-string columns and their data types."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if data_type != TEXT
        }

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw data, in which every column is a string."""
        return ", ".join(f"{name} {TEXT}" for name in self.columns)

    def require_columns(self, actual_columns: Collection[str]) -> None:
        """Raise ``ValueError`` if any declared column is missing from ``actual_columns``."""
        if missing := [
            column for column in self.columns if column not in actual_columns
        ]:
            raise ValueError(
                f"{self.name} lacks the declared columns {', '.join(missing)}"
            )


ORDERS = Source(
    "orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    key=("order_id", "customer_id"),
    bucketed_by="order_id",
)
ORDER_ITEMS = Source(
    "order_items",
    {
        "order_id": TEXT,
        "order_item_id": TEXT,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": DOUBLE,
        "freight_value": DOUBLE,
    },
    key=("order_id", "order_item_id"),
    check="price >= 0",
    bucketed_by="order_id",
)
ORDER_PAYMENTS = Source(
    "order_payments",
    {
        "order_id": TEXT,
        "payment_sequential": INT,
        "payment_type": TEXT,
        "payment_installments": INT,
        "payment_value": DOUBLE,
    },
    key=("order_id", "payment_sequential"),
    check="payment_value >= 0",
)
ORDER_REVIEWS = Source(
    "order_reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INT,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    key=("review_id",),
    check=r"review_id RLIKE r'\A[0-9a-f]{32}\z'",
    bucketed_by="review_id",
    free_text=True,
)
CUSTOMERS = Source(
    "customers",
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    key=("customer_id", "customer_unique_id"),
    city="customer_city",
)
SELLERS = Source(
    "sellers",
    {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    key=("seller_id",),
    city="seller_city",
)
GEOLOCATION = Source(
    "geolocation",
    {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": TEXT,
        "geolocation_lng": TEXT,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
    city="geolocation_city",
)
# The misspelling "lenght" matches the column names in the extract.
PRODUCTS = Source(
    "products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": INT,
        "product_description_lenght": INT,
        "product_photos_qty": INT,
        "product_weight_g": INT,
        "product_length_cm": INT,
        "product_height_cm": INT,
        "product_width_cm": INT,
    },
    key=("product_id",),
)
CATEGORY_NAMES = Source(
    "category_name_translate",
    {"product_category_name": TEXT, "product_category_name_english": TEXT},
)

SOURCES = {
    source.name: source
    for source in (
        ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        CUSTOMERS,
        SELLERS,
        GEOLOCATION,
        PRODUCTS,
        CATEGORY_NAMES,
    )
}
PRODUCT_MEASURES = tuple(PRODUCTS.typed_columns)

# Sources that deliver incremental CSV files after the initial extract.
FILE_DROP_SOURCES = (ORDER_ITEMS, ORDER_REVIEWS)

# Additional inputs: an order change feed, historical catalog snapshots, CSV drops and erasure requests.
FEED_SCHEMAS = {
    "order_updates": f"update_id bigint, changed_at {TIME}, received_at {TIME}, {ORDERS.raw_schema}",
    "product_loads": f"loaded_at {TIME}, {PRODUCTS.raw_schema}",
    "csv_drops": f"file_id bigint, source_name {TEXT}, arrived_at {TIME}, csv_text {TEXT}",
    "erasure_requests": f"request_id bigint, customer_unique_id {TEXT}, requested_at {TIME}",
}
