"""Transformations that build the star schema from stored or computed silver data."""

from collections.abc import Mapping
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
    year,
)

from orderloom.datasets import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from orderloom.functions.dates import date_key, days_between, year_month
from orderloom.functions.measures import is_late, item_value
from orderloom.operators.joins import hot_keys, lookup
from orderloom.operators.keys import UNKNOWN_KEY, hashed_key, find_key_overrides
from orderloom.plans.silver import RowSource, clean
from orderloom.plans.warehouse import MONTH
from orderloom.session import run_in_parallel
from orderloom.sources.exports import Exports
from orderloom.sources.scratch import materialize

# Default review score for orders without a review.
NO_REVIEW_SCORE = 0.0

# Sales fact schema: the key columns followed by FACT_COLUMNS.
FACT_KEY = ITEMS.key
FACT_COLUMNS = (
    "product_id",
    "customer_id",
    "seller_id",
    "order_status",
    "purchased_at",
    "purchase_date",
    "approved_at",
    "carrier_handoff",
    "delivered_at",
    "est_delivery_date",
    "item_price",
    "freight_cost",
    "total_item_value",
    "review_score",
    "total_payment_value",
    MONTH,
)

# Maps each derived fact column to its silver source columns.
_DERIVED_FROM = {
    "purchase_date": {"purchased_at"},
    "total_item_value": {"item_price", "freight_cost"},
    MONTH: {"purchased_at"},
}

# Each dimension is stored as dim_<member> and joins on <member>_id or <member>_sk.
DIMENSION_DATASETS = {"customer": CUSTOMERS, "seller": SELLERS, "product": PRODUCTS}


def with_geolocation(df: DataFrame, geolocation: DataFrame, entity: str) -> DataFrame:
    """Add coordinates to customers or sellers by zip prefix, preferring the lookup's city/state."""
    address_cols = {
        field: f"{entity}_{field}" for field in ("zip_prefix", "city", "state")
    }
    id_cols = [name for name in df.columns if name not in address_cols.values()]
    renamed_df = df.withColumnRenamed(address_cols["zip_prefix"], "zip_prefix")
    address_exprs = [
        coalesce(field, address_cols[field]).alias(field) for field in ("city", "state")
    ]
    skewed_keys = hot_keys(renamed_df, "zip_prefix")
    return lookup(renamed_df, geolocation, "zip_prefix", hot=skewed_keys).select(
        *id_cols, "zip_prefix", *address_exprs, "latitude", "longitude"
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return each order's total payment value and count of payments with a sequence number."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        count("payment_sequential").alias("payment_installments_count"),
    )


def mean_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the mean review score and review count for each order."""
    return reviews.groupBy("order_id").agg(
        avg("review_score").alias("avg_review_score"),
        count("review_id").alias("review_count"),
    )


def with_payment_total(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``total_payment_value``, which is null for orders without payments."""
    totals = payment_totals(payments).select("order_id", "total_payment_value")
    return orders.join(totals, "order_id", "left")


def with_review_score(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's mean ``review_score``, defaulting to 0.0 if it has no reviews."""
    score = col("avg_review_score").alias("review_score")
    scores = mean_review_scores(reviews).select("order_id", score)
    return orders.join(scores, "order_id", "left").fillna(
        {"review_score": NO_REVIEW_SCORE}
    )


def sold_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join items to orders and derive the purchase date, item value and month.

    Order-level attributes are added to ``orders`` first, so items (the largest and only skewed
    input) are joined just once. Derived columns are skipped if their source columns are missing.
    """
    joined_df = lookup(items, orders, "order_id", "inner")
    derived_exprs = {
        "purchase_date": to_date("purchased_at"),
        "total_item_value": item_value(),
        MONTH: year_month("purchased_at"),
    }
    derivable_cols = [
        name
        for name in derived_exprs
        if _DERIVED_FROM[name].issubset(joined_df.columns)
    ]
    return joined_df.select(
        "*", *(derived_exprs[name].alias(name) for name in derivable_cols)
    )


def with_dimension_keys(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each dimension's surrogate key, the date key and the year. Unmatched keys default to -1.

    Nearly every surrogate key is the hash of a natural key already in the fact. Only the distinct
    IDs are therefore joined to the dimensions, and the wide fact rows join to the key overrides,
    which Spark broadcasts when small enough. ``sales`` is read several times, so it should be
    materialised first.
    """
    keyed_df, key_exprs = sales, {}

    def compute_overrides(member: str) -> DataFrame:
        key_cols = f"{member}_id", f"{member}_sk"
        return materialize(find_key_overrides(sales, dimensions[member], *key_cols))

    override_dfs = run_in_parallel(
        sales.sparkSession, [partial(compute_overrides, dim) for dim in dimensions]
    )
    for member, overrides in zip(dimensions, override_dfs):
        keyed_df = lookup(keyed_df, overrides, f"{member}_id")
        default_key = when(col(f"{member}_id").isNotNull(), hashed_key(f"{member}_id"))
        key_exprs[f"{member}_sk"] = coalesce(f"{member}_sk", default_key)
    key_exprs["date_sk"] = date_key("purchase_date")
    return keyed_df.select(
        *sales.columns,
        *(
            coalesce(expr, lit(UNKNOWN_KEY)).alias(name)
            for name, expr in key_exprs.items()
        ),
        year("purchase_date").alias("order_year"),
    )


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the earliest to the latest value of ``date_col``."""
    range_df = df.agg(
        sequence(unix_date(F.min(date_col)), unix_date(F.max(date_col))).alias("span")
    )
    return range_df.select(explode("span").alias(date_col)).select(
        date_from_unix_date(date_col).alias(date_col)
    )


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build the date dimension, covering every day from the first to the last purchase."""
    date_spine = build_date_spine(sales, "purchase_date").toDF("date")
    return date_spine.select(date_key("date").alias("date_sk"), "date")


def order_facts(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build the order-grain fact, so orders, payments and reviews are not counted once per item."""
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        count_distinct("seller_id").alias("seller_count"),
        F.sum(item_value()).alias("order_value"),
    )
    return (
        with_payment_total(orders.filter(col("order_id").isNotNull()), payments)
        .join(mean_review_scores(reviews), "order_id", "left")
        .join(item_totals, "order_id", "left")
        .fillna({"item_count": 0, "seller_count": 0})
        .select(
            "order_id",
            "customer_id",
            "order_status",
            "purchased_at",
            "item_count",
            "seller_count",
            "order_value",
            "total_payment_value",
            "avg_review_score",
            days_between("purchased_at", "delivered_at").alias("delivery_days"),
            is_late().alias("is_late"),
        )
    )


class Star:
    """Builds gold tables from a silver source. Each table reads only the datasets it needs."""

    def __init__(self, silver: RowSource):
        self.silver = cache(silver)

    @classmethod
    def of(cls, exports: Exports) -> "Star":
        """Create a star schema directly from exports, without storing intermediate layers."""
        return cls(partial(clean, exports.raw))

    def dimension(self, member: str) -> DataFrame:
        """Return the ``customer``, ``seller`` or ``product`` dimension without surrogate keys."""
        if member == "product":
            return self.silver(PRODUCTS).drop("source_category")
        return with_geolocation(
            self.silver(DIMENSION_DATASETS[member]), self.silver(GEOLOCATION), member
        )

    def product_categories(self) -> DataFrame:
        """Return each product's English category and family, without its measures."""
        products = self.silver(PRODUCTS.narrowed_to(["source_category"]))
        return products.select("product_id", "english_category", "category_family")

    def buyers(self) -> DataFrame:
        """Return each customer's buyer ID (``customer_unique_id``), without address columns."""
        columns = ["customer_id", "customer_unique_id"]
        return self.silver(CUSTOMERS.narrowed_to(columns)).select(*columns)

    def purchases(self) -> DataFrame:
        """Return each order's customer and purchase time, without later lifecycle timestamps."""
        columns = ["order_id", "customer_id", "purchased_at"]
        return self.silver(ORDERS.narrowed_to(columns)).select(*columns)

    def sales(self, *columns: str) -> DataFrame:
        """Return the sales fact's key and ``columns``, skipping unneeded source columns and joins.

        If ``columns`` is empty, return all item and order columns.
        """
        if not columns:
            return sold_items(self.silver(ITEMS), self.silver(ORDERS))
        required_cols = set(columns).union(
            *(_DERIVED_FROM.get(name, ()) for name in columns)
        )
        items, orders = (
            self.silver(ds.narrowed_to(required_cols)) for ds in (ITEMS, ORDERS)
        )
        if "total_payment_value" in required_cols:
            orders = with_payment_total(orders, self.silver(PAYMENTS))
        if "review_score" in required_cols:
            orders = with_review_score(orders, self.silver(REVIEWS))
        return sold_items(items, orders).select(*FACT_KEY, *columns)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The item-grain sales fact. An order's payment total and review score repeat per item."""
        return self.sales(*FACT_COLUMNS)

    @cached_property
    def fact_orders(self) -> DataFrame:
        """The order-grain fact, including orders without items."""
        return order_facts(
            *(self.silver(ds) for ds in (ORDERS, ITEMS, PAYMENTS, REVIEWS))
        )
