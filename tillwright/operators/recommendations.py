"""Product recommendations based on the purchases of customers in the same cluster.

Customers are grouped into a fixed number of clusters (the ``taste`` column), and all products are ranked within each.
There are no pairwise customer-customer or customer-product comparisons, so cost scales only with the purchase count.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.skew import (
    OrderedGroups,
    join_summary,
    next_row,
    sample_for_hot_keys,
    sum_preceding,
)
from tillwright.session import run_concurrently
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize

# The cluster that represents all customers. It ranks products by overall popularity.
GLOBAL_CLUSTER_ID = -1

# Each cluster's counts are smoothed with this many average customers, which stabilizes scores for small clusters.
_SMOOTHING_CUSTOMERS = 20


class TasteModel(NamedTuple):
    """A fitted model: ``members`` (customer_id, taste) and ``rankings`` (taste, rank, product_id, score)."""

    members: DataFrame
    rankings: DataFrame

    def without_tastes(self) -> "TasteModel":
        return self._replace(
            members=self.members.withColumn("taste", F.lit(GLOBAL_CLUSTER_ID))
        )


def split_purchases(shop: Shop) -> DataFrame:
    """Split purchases into training and holdout sets, as (customer_id, product_id, in_training, held_out).

    The last order of each customer with more than one order is held out.
    """
    orders = shop.orders.join(shop.customers, "customer_id", "left_semi").select(
        "order_id", "customer_id"
    )
    last_orders = orders.groupBy("customer_id").agg(
        F.when(F.count("*") > 1, F.max("order_id")).alias("held_order")
    )
    return (
        shop.lines.join(shop.products, "product_id", "left_semi")
        .join(join_summary(orders, last_orders, ["customer_id"]), "order_id")
        .groupBy("customer_id", "product_id")
        .agg(
            F.expr("bool_or(order_id IS DISTINCT FROM held_order) AS in_training"),
            F.expr("bool_or(order_id <=> held_order) AS held_out"),
        )
    )


def fit_taste_model(
    purchases: DataFrame,
    num_clusters: int = 24,
    num_features: int = 2**14,
    tolerance: float = 5e-3,
) -> TasteModel:
    """Fit a model on all distinct (customer_id, product_id) rows.

    A score is the smoothed fraction of a cluster that buys the product. Products are hashed to ``num_features``
    dimensions, and k-means runs until no centroid moves by more than ``tolerance``.

    K-means finds clusters even in noise, so a validation model is fitted with 10% of the purchases held out. Unless it
    significantly outperforms the popularity baseline on those, all customers are assigned to the global cluster.
    """

    def fit(training_set: DataFrame) -> TasteModel:
        members = materialize(
            _cluster_customers(training_set, num_clusters, num_features, tolerance)
        )
        return TasteModel(
            members, materialize(_rank_products(training_set, members, num_clusters))
        )

    is_held_out = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(10)) == 0
    model, beats_baseline = run_concurrently(
        purchases.sparkSession,
        lambda: fit(purchases),
        lambda: _beats_popularity_baseline(
            fit(purchases.filter(~is_held_out)), purchases.filter(is_held_out)
        ),
    )
    return model if beats_baseline else model.without_tastes()


def _cluster_customers(
    purchases: DataFrame, num_clusters: int, num_features: int, tolerance: float
) -> DataFrame:
    """Return (customer_id, taste) from k-means with cosine distance on IDF-weighted purchase vectors."""
    # Hash before collecting to bound the size of each history, however many products a customer has bought.
    history = F.collect_set(
        F.pmod(F.xxhash64("product_id"), F.lit(16 * num_features))
    ).alias("history")
    histories = materialize(
        purchases.groupBy("customer_id").agg(history).orderBy("customer_id")
    )
    if histories.isEmpty():
        return histories.select("customer_id", F.lit(GLOBAL_CLUSTER_ID).alias("taste"))
    hashed = HashingTF(
        numFeatures=num_features, binary=True, inputCol="history", outputCol="counts"
    ).transform(histories)
    idf_model = IDF(inputCol="counts").fit(hashed)
    # Keep a small weight for products that everyone buys: cosine distance is undefined for a zero vector.
    weights = np.maximum(idf_model.idf.toArray(), 1 / idf_model.numDocs)
    profiles = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    ).transform(hashed)
    k_means = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        tol=tolerance,
        maxIter=2**31 - 1,
        seed=1,
    )
    return (
        k_means.fit(profiles)
        .transform(profiles)
        .selectExpr("customer_id", "prediction AS taste")
    )


def _rank_products(
    purchases: DataFrame, members: DataFrame, num_clusters: int
) -> DataFrame:
    """Rank every product within every cluster, breaking ties by lowest product ID."""
    sizes = dict(members.groupBy("taste").count().collect())
    size = F.get(
        F.lit([sizes.get(cluster_id, 0) for cluster_id in range(num_clusters)]),
        F.col("taste"),
    )
    buyer_counts = materialize(
        purchases.join(members, "customer_id").groupBy("product_id", "taste").count()
    )
    per_product = buyer_counts.groupBy("product_id").agg(
        F.sum("count").alias("buyers"),
        F.map_from_entries(F.collect_list(F.struct("taste", "count"))).alias("fans"),
    )
    smoothed = F.expr(
        f"nvl(fans[taste], 0) + {_SMOOTHING_CUSTOMERS} * buyers / {max(sum(sizes.values()), 1)}"
    )
    scored = per_product.withColumn(
        "taste",
        F.explode(F.sequence(F.lit(GLOBAL_CLUSTER_ID), F.lit(num_clusters - 1))),
    ).select(
        "taste",
        "product_id",
        (-smoothed / (F.coalesce(size, F.lit(0)) + _SMOOTHING_CUSTOMERS)).alias(
            "negated"
        ),
    )
    ranked = OrderedGroups.of(scored, ["taste"], ["negated", "product_id"]).scan(
        scored, better=sum_preceding(F.lit(1))
    )
    return ranked.selectExpr(
        "taste", "better + 1 AS rank", "product_id", "-negated AS score"
    )


def _beats_popularity_baseline(model: TasteModel, held_out: DataFrame) -> bool:
    """Check whether held-out purchases rank higher in their buyer's cluster than globally, by three standard errors."""
    gains = model.rankings.selectExpr(
        "taste", "product_id", "1 / log2(rank + 1) AS gain"
    )
    baseline_gains = gains.filter(F.col("taste") == GLOBAL_CLUSTER_ID).selectExpr(
        "product_id", "gain AS plain_gain"
    )
    gain_deltas = (
        held_out.join(model.members, "customer_id")
        .join(gains, ["taste", "product_id"])
        .join(baseline_gains, "product_id")
        .selectExpr("gain - plain_gain AS lead")
    )
    return bool(
        gain_deltas.selectExpr("sum(lead) > 3 * sqrt(sum(lead * lead))").first()[0]
    )


def generate_recommendations(
    model: TasteModel, purchases: DataFrame, count: int = 10
) -> DataFrame:
    """Return each member's top ``count`` unpurchased products as (customer_id, taste, place, product_id, score).

    Candidates come from the gaps between the ranks of purchased products, so a ranking is only read as deep as each
    customer's purchase history requires.
    """
    member_cols = ["customer_id", "taste"]
    ranked_purchases = purchases.join(model.members, "customer_id").join(
        model.rankings, ["taste", "product_id"]
    )
    gaps = OrderedGroups.of_join(
        sample_for_hot_keys(purchases), ["customer_id"], model.rankings, ["rank"]
    ).scan(
        ranked_purchases.select(*member_cols, "rank").union(
            model.members.select(*member_cols, F.lit(0))
        ),
        passed=sum_preceding(F.lit(1)),
        following=next_row("rank"),
    )
    return (
        gaps.withColumn("last", F.expr(f"least(following.rank - 1, passed + {count})"))
        .filter("last > rank")
        .selectExpr(*member_cols, "passed", "explode(sequence(rank + 1, last)) AS rank")
        .join(model.rankings, ["taste", "rank"])
        .selectExpr(*member_cols, "rank - passed AS place", "product_id", "score")
    )


def count_hits(
    recommendations: DataFrame, held_out: DataFrame, *group_cols: str
) -> DataFrame:
    """Count the recommendations (``suggested``) and those purchased in ``held_out`` (``hits``) for each group."""
    labels = held_out.select("customer_id", "product_id", F.lit(True).alias("hit"))
    return (
        recommendations.join(labels, ["customer_id", "product_id"], "left")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("suggested"), F.count("hit").alias("hits"))
    )
