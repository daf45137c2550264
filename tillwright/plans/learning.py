"""Model training jobs. Each publishes the fitted model together with its predictions."""

from functools import partial

from pyspark.sql import DataFrame

from tillwright.operators import anomalies, recommendations, segments
from tillwright.operators.summaries import summarize_customer_spend
from tillwright.plans import outputs
from tillwright.session import run_concurrently
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import create_dataframe
from tillwright.sources.warehouse import Snapshot, Warehouse


def recommend_products(warehouse: Warehouse, num_recommendations: int = 10) -> Snapshot:
    """Fit the taste model with each customer's last order held out, recommend products, and count holdout hits.

    The hit count of a popularity baseline (the most-bought products) is also stored for comparison.
    """
    with warehouse.next_version() as draft:
        purchases = materialize(recommendations.split_purchases(draft.shop()))
        train_df = purchases.filter("in_training").select("customer_id", "product_id")
        model = recommendations.fit_taste_model(train_df)

        model_recs, baseline_recs, *_ = run_concurrently(
            draft.spark,
            lambda: draft.replace(
                outputs.RECOMMENDATIONS,
                recommendations.generate_recommendations(
                    model, train_df, num_recommendations
                ),
            ),
            lambda: recommendations.generate_recommendations(
                model.without_tastes(), train_df, num_recommendations
            ).drop("taste"),
            lambda: draft.replace(outputs.TASTE_MEMBERS, model.members),
            lambda: draft.replace(outputs.TASTE_RANKINGS, model.rankings),
        )
        all_recs = model_recs.selectExpr("*", "'tastes' AS method").union(
            baseline_recs.selectExpr("*", "'most_bought'")
        )
        hits = recommendations.count_hits(
            all_recs, purchases.filter("held_out"), "method"
        )
        draft.replace(outputs.RECOMMENDATION_HITS, hits)
    return warehouse.current()


def segment_customers(warehouse: Warehouse, num_segments: int = 5) -> Snapshot:
    """Cluster customers with at least one order, and store their segments, the scaling parameters and the centroids."""
    with warehouse.next_version() as draft:
        customers = materialize(
            summarize_customer_spend(draft.shop())
            .filter("order_count > 0")
            .drop("largest_order")
        )
        model = segments.fit_segment_model(customers, num_segments)
        model_rows = {
            outputs.SEGMENT_SCALING: [
                (measure, *scale)
                for measure, scale in zip(segments.MEASURES, model.scaling)
            ],
            outputs.SEGMENT_CENTRES: [
                (segment, *centroid) for segment, centroid in enumerate(model.centres)
            ],
        }
        run_concurrently(
            draft.spark,
            partial(
                draft.replace,
                outputs.CUSTOMER_SEGMENTS,
                segments.assign_segments(customers, model),
            ),
            *(
                partial(
                    draft.replace, table, create_dataframe(draft.spark, table, rows)
                )
                for table, rows in model_rows.items()
            ),
        )
    return warehouse.current()


def load_segment_model(snapshot: Snapshot) -> segments.SegmentModel:
    """Load the published model so that ``assign_segments`` can segment new customers without retraining."""
    scaling = {
        row.measure: (row.mean, row.deviation)
        for row in snapshot.read(outputs.SEGMENT_SCALING).collect()
    }
    centroids = [
        list(row[1:])
        for row in sorted(snapshot.read(outputs.SEGMENT_CENTRES).collect())
    ]
    return segments.SegmentModel(
        [scaling[measure] for measure in segments.MEASURES], centroids
    )


def flag_unusual_orders(warehouse: Warehouse) -> Snapshot:
    """Fit outlier thresholds on the orders, and store the thresholds and the orders that exceed them."""
    with warehouse.next_version() as draft:
        order_measures = materialize(anomalies.compute_order_measures(draft.shop()))
        thresholds = draft.replace(
            outputs.ORDER_NORMS, anomalies.fit_outlier_thresholds(order_measures)
        )
        draft.replace(
            outputs.UNUSUAL_ORDERS, anomalies.unusual_orders(order_measures, thresholds)
        )
    return warehouse.current()


def review_new_orders(warehouse: Warehouse, new_lines: DataFrame) -> Snapshot:
    """Score pending orders against thresholds fitted on existing orders, and store the thresholds and the outliers."""
    with warehouse.next_version() as draft:
        order_measures = materialize(
            anomalies.compute_new_order_measures(draft.shop(), new_lines)
        )
        thresholds = draft.replace(
            outputs.ORDER_NORMS,
            anomalies.fit_outlier_thresholds(order_measures.filter("NOT is_new")),
        )
        draft.replace(
            outputs.ORDERS_TO_REVIEW,
            anomalies.unusual_orders(order_measures.filter("is_new"), thresholds),
        )
    return warehouse.current()
