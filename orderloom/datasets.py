"""The nine datasets that the marketplace exports: their columns, types and business keys."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType, StructField, StructType

from orderloom.functions.parsing import (
    FALLIBLE_PARSERS,
    as_written,
    integer,
    money,
    number,
    trimmed,
    upper_cased,
    wall_clock,
)

EXPORT_DATE = "export_date"


@dataclass(frozen=True)
class Field:
    """A CSV column with its parser and an optional output name."""

    raw_name: str
    parse: Callable[[Column], Column] = as_written
    rename: str | None = None

    @property
    def name(self) -> str:
        """The column name in silver and downstream layers."""
        return self.rename or self.raw_name

    @property
    def can_fail(self) -> bool:
        """Whether parsing this column can fail on malformed input."""
        return self.parse in FALLIBLE_PARSERS

    def value(self) -> Column:
        """Return the raw column parsed to its target type."""
        return self.parse(col(self.raw_name))


@dataclass(frozen=True)
class Dataset:
    """An exported dataset. The order of ``fields`` also breaks ties between versions of a key."""

    name: str
    raw_table: str
    silver_table: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    bronze_only: tuple[str, ...] = ()

    @property
    def csv_columns(self) -> list[str]:
        """The column names in a complete CSV header."""
        return [*(field.raw_name for field in self.fields), *self.bronze_only]

    @property
    def raw_schema(self) -> StructType:
        """The raw schema: all CSV columns as strings, followed by the row's export date."""
        string_fields = [StructField(name, StringType()) for name in self.csv_columns]
        return StructType([*string_fields, StructField(EXPORT_DATE, DateType())])

    def typed(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Parse and rename each row's fields, keeping ``extra_cols`` and the export date."""
        parsed_cols = [field.value().alias(field.name) for field in self.fields]
        return raw_df.select(*parsed_cols, *extra_cols, EXPORT_DATE)

    def narrowed_to(self, columns: Collection[str]) -> "Dataset":
        """Return a copy without the trailing fields that are in neither the key nor ``columns``.

        Those fields only break ties between versions that match on all earlier fields. A job that
        does not output them gets the same current values without reading or parsing them, which
        Spark's column pruning cannot infer.
        """
        required = {*self.key, *columns}
        last_index = max(
            i for i, field in enumerate(self.fields) if field.name in required
        )
        return replace(self, fields=self.fields[: last_index + 1])


ORDERS = Dataset(
    name="orders",
    raw_table="raw_orders",
    silver_table="silver_orders",
    key=("order_id",),
    fields=(
        Field("order_id"),
        Field("customer_id"),
        Field("order_status", upper_cased),
        Field("order_purchase_timestamp", wall_clock, "purchased_at"),
        Field("order_approved_at", wall_clock, "approved_at"),
        Field("order_delivered_carrier_date", wall_clock, "carrier_handoff"),
        Field("order_delivered_customer_date", wall_clock, "delivered_at"),
        Field("order_estimated_delivery_date", wall_clock, "est_delivery_date"),
    ),
)

ITEMS = Dataset(
    name="order_items",
    raw_table="raw_order_items",
    silver_table="silver_order_items",
    key=("order_id", "order_item_id"),
    fields=(
        Field("order_id"),
        Field("order_item_id", integer),
        Field("product_id"),
        Field("seller_id"),
        Field("item_price", money),
        Field("freight_cost", money),
    ),
)

PAYMENTS = Dataset(
    name="order_payments",
    raw_table="raw_order_payments",
    silver_table="silver_payments",
    key=("order_id", "payment_sequential"),
    fields=(
        Field("order_id"),
        Field("payment_sequential", integer),
        Field("payment_value", money),
    ),
)

REVIEWS = Dataset(
    name="order_reviews",
    raw_table="raw_order_reviews",
    silver_table="silver_reviews",
    key=("review_id", "order_id"),
    fields=(
        Field("review_id"),
        Field("order_id"),
        Field("review_score", integer),
    ),
    bronze_only=("review_comment",),
)

CUSTOMERS = Dataset(
    name="customers",
    raw_table="raw_customers",
    silver_table="silver_customers",
    key=("customer_id",),
    fields=(
        Field("customer_id"),
        Field("customer_unique_id"),
        Field("customer_zip_prefix", trimmed),
        Field("customer_city", upper_cased),
        Field("customer_state", upper_cased),
    ),
)

SELLERS = Dataset(
    name="sellers",
    raw_table="raw_sellers",
    silver_table="silver_sellers",
    key=("seller_id",),
    fields=(
        Field("seller_id"),
        Field("seller_zip_prefix", trimmed),
        Field("seller_city", upper_cased),
        Field("seller_state", upper_cased),
    ),
)

PRODUCTS = Dataset(
    name="products",
    raw_table="raw_products",
    silver_table="silver_products",
    key=("product_id",),
    fields=(
        Field("product_id"),
        Field("product_category_name", trimmed, "source_category"),
        Field("product_name_lenght", integer, "product_name_length"),
        Field("product_description_lenght", integer, "product_description_length"),
        Field("product_photos_qty", integer),
        Field("product_weight_g", number),
        Field("product_length_cm", number),
        Field("product_height_cm", number),
        Field("product_width_cm", number),
    ),
)

CATEGORIES = Dataset(
    name="category_translation_seed",
    raw_table="raw_category_translation",
    silver_table="silver_categories",
    key=("source_category",),
    fields=(
        Field("source_category", trimmed),
        Field("normalised_english_category", trimmed),
        Field("category_family", trimmed),
    ),
)

GEOLOCATION = Dataset(
    name="geolocation",
    raw_table="raw_geolocation",
    silver_table="silver_geolocation",
    key=(),
    fields=(
        Field("geolocation_zip_code_prefix", trimmed, "zip_prefix"),
        Field("geolocation_lat", number, "latitude"),
        Field("geolocation_lng", number, "longitude"),
        Field("geolocation_city", upper_cased, "city"),
        Field("geolocation_state", upper_cased, "state"),
    ),
)

ORDER_DATASETS = (ORDERS, ITEMS, PAYMENTS, REVIEWS)
DATASETS = (*ORDER_DATASETS, CUSTOMERS, SELLERS, PRODUCTS, CATEGORIES, GEOLOCATION)
