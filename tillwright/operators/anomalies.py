"""Anomaly detection that flags outlier orders for manual review.

Each order gets four log-scale measures, where higher means more anomalous:

* ``quantity``: the largest deviation of any line from its product's typical quantity;
* ``price``: the largest deviation of any line's price from the list price;
* ``size``: the number of products in the order;
* ``mix``: how much less often its products co-occur in other orders than expected by chance. One *anchor* product per
  order is paired with the rest, so an order produces fewer pairs than it has lines.

The threshold for each measure is fitted from its quantiles, which are robust to the outliers themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.skew import join_summary
from tillwright.operators.totals import with_list_price
from tillwright.session import run_concurrently
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize

MEASURES = ("quantity", "price", "size", "mix")

# Smooth each product's mean with this many pseudo-lines of quantity 1, so a single sale can't set its own baseline.
_ORDINARY_LINES = 10


def compute_order_measures(shop: Shop) -> DataFrame:
    """Return (order_id, customer_id, line_count) and the ``MEASURES`` for every stored order that has lines."""
    measures = compute_basket_measures(shop.lines, shop.products)
    return shop.orders.join(measures, "order_id").select(
        "order_id", "customer_id", "line_count", *MEASURES
    )


def compute_new_order_measures(shop: Shop, new_lines: DataFrame) -> DataFrame:
    """Compute the measures over stored and new orders together, flagged by ``is_new``. Their ids may overlap."""

    def tag_lines(lines: DataFrame, is_new: bool) -> DataFrame:
        order_key = F.struct(
            F.col("order_id").alias("id"), F.lit(is_new).alias("is_new")
        )
        return lines.select(
            order_key.alias("order_id"), "product_id", "quantity", "unit_price"
        )

    measures = compute_basket_measures(
        tag_lines(shop.lines, False).union(tag_lines(new_lines, True)), shop.products
    )
    return measures.selectExpr(
        "order_id.id AS order_id", "order_id.is_new", "line_count", *MEASURES
    )


def compute_basket_measures(all_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (order_id, line_count) and the ``MEASURES`` per order, with baselines computed from ``all_lines``."""
    # asinh behaves like a logarithm but is also defined for zero and negative quantities.
    smoothed_mean = f"(sum(asinh(quantity)) + {_ORDINARY_LINES} * asinh(1)) / (count(quantity) + {_ORDINARY_LINES})"
    per_product = all_lines.groupBy("product_id").agg(
        F.count("*").alias("sales"), F.expr(smoothed_mean).alias("usual")
    )
    products, total_sales = run_concurrently(
        all_lines.sparkSession,
        lambda: materialize(with_list_price(per_product, catalog)),
        all_lines.count,
    )
    lines = all_lines.join(products, "product_id")
    per_order = materialize(
        lines.groupBy("order_id").agg(
            F.count("*").alias("line_count"),
            F.expr("max(abs(asinh(quantity) - usual)) AS quantity"),
            F.expr(
                "max(abs(asinh(unit_price * 100) - asinh(list_price * 100))) AS price"
            ),
            F.expr("min_by(product_id, xxhash64(order_id, product_id)) AS anchor"),
            F.expr("min_by(sales, xxhash64(order_id, product_id)) AS anchor_sales"),
        )
    )

    pair_key = ["low", "high"]
    pairs = (
        lines.join(per_order.select("order_id", "anchor", "anchor_sales"), "order_id")
        .filter("product_id <> anchor")
        .withColumns(
            {
                "low": F.least("product_id", "anchor"),
                "high": F.greatest("product_id", "anchor"),
            }
        )
    )
    total_pairs = total_sales - per_order.count()
    expected_count = f"2 * (sales / {max(total_sales, 1)}) * (anchor_sales / {max(total_sales, 1)}) * {total_pairs}"
    # The co-occurrence count (``meetings``) includes the current order, so add one to the expected count too.
    mix = (
        join_summary(
            pairs, pairs.groupBy(pair_key).agg(F.count("*").alias("meetings")), pair_key
        )
        .groupBy("order_id")
        .agg(F.expr(f"avg(ln((1 + {expected_count}) / meetings)) AS mix"))
    )
    measures = per_order.join(mix, "order_id", "left").withColumn(
        "size", F.log("line_count")
    )
    return measures.select("order_id", "line_count", *MEASURES)


def fit_outlier_thresholds(measures: DataFrame) -> DataFrame:
    """Return (measure, median, fence). The ``fence`` threshold is well above p99, so clean data has no outliers."""
    quantiles = (
        F.struct(F.lit(name), F.percentile_approx(name, [0.5, 0.99]))
        for name in MEASURES
    )
    return measures.select(
        F.inline(F.array(*quantiles)).alias("measure", "at")
    ).selectExpr(
        "measure",
        "at[0] AS median",
        "at[1] + greatest((at[1] - at[0]) / 2, ln(2)) AS fence",
    )


def unusual_orders(measures: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the orders that exceed a threshold, listing the exceeded measures in ``reasons``.

    ``score`` is scaled so that 0 is the median and 1 is the threshold.
    """
    scores = {
        row.measure: (F.col(row.measure) - row.median)
        / (F.lit(row.fence).cast("double") - row.median)
        for row in thresholds.take(len(MEASURES))
    }
    return measures.select(
        *(column for column in measures.columns if column not in MEASURES),
        F.greatest(*scores.values()).alias("score"),
        F.concat_ws(
            ",", *(F.when(scores[measure] > 1, measure) for measure in MEASURES)
        ).alias("reasons"),
    ).filter("score > 1")
