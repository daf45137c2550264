"""Build and query the list price history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.dates import timestamp_ntz_literal, time_or_default
from tillwright.operators.skew import (
    OrderedGroups,
    last_preceding_value,
    next_row,
    add_row_numbers,
    sum_preceding,
)
from tillwright.schemas import PRICE_LOG
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize

_LOG_ORDER = ["change_time", "history_id"]


def is_effective_price_change() -> Column:
    return F.expr(
        "entity = 'product' AND op = 'U' AND old_product_id IS NOT NULL AND old_price <> price"
    )


def filter_price_changes(changes: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return product updates that change the price. Supports streaming DataFrames.

    Changes to or from null and a product's initial price are excluded. A missing change time defaults to ``now``.
    """
    return changes.filter(is_effective_price_change()).select(
        "seq",
        F.col("old_product_id").alias("product_id"),
        time_or_default("change_time", now).alias("change_time"),
        "old_price",
        F.col("price").alias("new_price"),
    )


def build_price_log_rows(price_changes: DataFrame, last_id: int) -> DataFrame:
    """Deduplicate ``price_changes`` into price log rows, assigning ids after ``last_id`` in ``seq`` order."""
    numbered = add_row_numbers(
        materialize(price_changes.distinct()), ["seq"], "history_id", first=last_id + 1
    )
    return numbered.select(PRICE_LOG.columns)


def derive_price_changes(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Derive effective price changes from a feed that contains only new prices.

    The old price comes from the previous event, or from ``products`` if there is none.
    """
    events = changes.filter(
        "entity = 'product' AND op IN ('I', 'U', 'D') AND product_id IS NOT NULL"
    ).selectExpr(
        "seq",
        "product_id",
        "change_time",
        "op",
        "IF(op = 'D', NULL, price) AS new_price",
    )
    # Add the stored price as an event with a null seq, which sorts first.
    initial_prices = products.selectExpr("product_id", "price AS new_price")
    timeline = events.distinct().unionByName(initial_prices, allowMissingColumns=True)
    return (
        OrderedGroups.of(events, ["product_id"], ["seq"])
        .scan(timeline, previous=last_preceding_value(F.struct("new_price")))
        .filter("op = 'U' AND previous.new_price <> new_price")
        .selectExpr(
            "seq",
            "product_id",
            "change_time",
            "previous.new_price AS old_price",
            "new_price",
        )
    )


def build_price_periods(price_log: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 price periods per product, from ``valid_from`` up to ``valid_to``.

    A null bound is open-ended. Period 0 covers the time before the first logged change.
    """
    windowed = OrderedGroups.of(price_log, ["product_id"], _LOG_ORDER).scan(
        price_log, earlier=sum_preceding(F.lit(1)), following=next_row("change_time")
    )
    periods_expr = """
        stack(2, earlier + 1, new_price, change_time, following.change_time,
                 IF(earlier = 0, 0L, NULL), old_price, NULL, change_time)
        AS (period_no, price, valid_from, valid_to)
    """
    return windowed.selectExpr("product_id", periods_expr).filter(
        "period_no IS NOT NULL"
    )


def prices_as_of(shop: Shop, as_of: datetime) -> DataFrame:
    """Return catalog prices at ``as_of``. ``basis`` indicates how each price was derived."""
    sort_key = F.struct(*_LOG_ORDER)
    is_on_or_before = F.col("change_time") <= timestamp_ntz_literal(as_of)
    nearest_changes = shop.price_log.groupBy("product_id").agg(
        F.max_by(F.struct("new_price"), F.when(is_on_or_before, sort_key)).alias(
            "earlier"
        ),
        F.min_by(F.struct("old_price"), F.when(~is_on_or_before, sort_key)).alias(
            "later"
        ),
    )
    price_with_basis = """
        CASE WHEN earlier IS NOT NULL THEN struct(earlier.new_price AS price_then, 'earlier_change' AS basis)
             WHEN later IS NOT NULL THEN struct(later.old_price AS price_then, 'later_change' AS basis)
             ELSE struct(price AS price_then, 'no_change' AS basis) END
    """
    return (
        shop.products.join(nearest_changes, "product_id", "left")
        .withColumn("evidence", F.expr(price_with_basis))
        .selectExpr("product_id", "price AS current_price", "evidence.*")
    )


def find_price_log_gaps(shop: Shop) -> DataFrame:
    """Return price log rows whose new price differs from the next change's old price.

    Each product's latest row is compared with its current list price instead.
    """
    log = shop.price_log
    windowed = OrderedGroups.of(log, ["product_id"], _LOG_ORDER).scan(
        log, following=next_row("history_id", "old_price")
    )
    return (
        windowed.filter(
            "following IS NULL OR new_price IS DISTINCT FROM following.old_price"
        )
        .join(shop.products, "product_id", "left")
        .selectExpr(
            "history_id",
            "product_id",
            "new_price",
            "following.history_id AS next_history_id",
            "IF(following IS NULL, price, following.old_price) AS next_price",
        )
        .filter("new_price IS DISTINCT FROM next_price")
    )


def summarize_monthly_price_changes(price_log: DataFrame) -> DataFrame:
    """Return counts of price increases and decreases, and the mean new-to-old price ratio, per calendar month."""
    return price_log.groupBy(
        F.expr("trunc(CAST(change_time AS DATE), 'month') AS month_start")
    ).agg(
        F.count("*").alias("change_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.expr("count_if(new_price > old_price) AS rise_count"),
        F.expr("count_if(new_price < old_price) AS cut_count"),
        F.expr(
            "avg(IF(old_price > 0, double(new_price) / double(old_price), NULL)) AS mean_ratio"
        ),
    )
