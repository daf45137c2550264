"""Market basket analysis. A basket is the set of products in one order, and baskets of any size are included."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.skew import join_summary, get_shuffle_partitions
from tillwright.session import run_concurrently
from tillwright.sources.scratch import materialize

# Baskets up to this size are processed as one array. Larger ones are split into tiles of about this size.
TILE_SIZE = 256
# Maximum number of large baskets per product that skip pair generation and are looked up afterwards.
_MAX_DEFERRED_BASKETS = 16


def find_frequent_pairs(
    lines: DataFrame, min_baskets: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` baskets, with their ``lift``."""
    counts, (num_baskets, max_basket_size) = _compute_basket_stats(lines)
    frequent_items = counts.filter(F.col("basket_count") >= min_baskets)
    pairs = _count_frequent_pairs(
        _filter_items(lines, frequent_items), min_baskets, tile_size, max_basket_size
    )
    return (
        pairs.join(frequent_items.toDF("product_a", "count_a"), "product_a")
        .join(frequent_items.toDF("product_b", "count_b"), "product_b")
        .select("product_a", "product_b", "pair_count", "count_a", "count_b")
        .withColumn(
            "lift",
            F.expr(f"double(pair_count) * {num_baskets} / (double(count_a) * count_b)"),
        )
    )


def find_frequent_itemsets(
    lines: DataFrame,
    min_baskets: int = 20,
    min_support: Fraction = Fraction(1, 5000),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all itemsets that occur in at least ``min_baskets`` baskets and at least ``min_support`` of all baskets.

    Itemsets grow by one product per iteration. Each basket is represented as (``head``, ``tail``) rows: a frequent
    prefix it contains, and the suffix of products that could still extend it. Products are sorted by ascending
    frequency, so the most frequent have the shortest suffixes. Regardless of the number of baskets, there are at most
    (lines per basket) / ``min_support`` frequent products, which bounds the size of every array. Suffixes longer than
    ``tile_size`` are split across tasks.
    """
    counts, (num_baskets, max_basket_size) = _compute_basket_stats(lines)
    is_frequent = F.col("basket_count") >= max(
        min_baskets, math.ceil(num_baskets * min_support)
    )
    empty_prefix = F.array().cast("array<bigint>").alias("head")
    itemsets = [
        counts.filter(is_frequent).select(empty_prefix, "product_id", "basket_count")
    ]

    rarest_first = F.sort_array(F.collect_list(F.struct("basket_count", "product_id")))[
        "product_id"
    ].alias("tail")
    df = (
        lines.join(counts.filter(is_frequent), "product_id")
        .groupBy("order_id")
        .agg(empty_prefix, rarest_first)
    )
    while True:
        df = materialize(df.select("head", "tail").filter("size(tail) > 1"))
        df = _extend_itemsets(
            _split_long_suffixes(df, tile_size) if max_basket_size > tile_size else df,
            tile_size,
        )
        extensions = materialize(
            df.select("head", F.explode("tail").alias("product_id"))
            .groupBy("head", "product_id")
            .agg(F.count("*").alias("basket_count"))
            .filter(is_frequent)
            .groupBy("head")
            .agg(
                F.collect_list(F.struct("product_id", "basket_count")).alias("frequent")
            )
        )
        itemsets.append(extensions.select("head", F.inline("frequent")))
        extendable = extensions.filter("size(frequent) > 1").selectExpr(
            "head", "frequent.product_id AS frequent"
        )
        if extendable.isEmpty():
            break
        df = df.join(extendable, "head").withColumn(
            "tail", F.array_intersect("tail", "frequent")
        )
    return reduce(DataFrame.union, itemsets).selectExpr(
        "array_join(CAST(sort_array(array_append(head, product_id)) AS array<string>), ',') AS product_ids",
        "size(head) + 1L AS set_size",
        "basket_count",
    )


def _split_long_suffixes(df: DataFrame, tile_size: int) -> DataFrame:
    """Replace each long ``tail`` with its suffixes starting at every ``tile_size``-th product, and repartition them."""
    suffixes = (
        df.filter(F.size("tail") > tile_size)
        .withColumn(
            "first", F.expr(f"explode(sequence(1, size(tail) - 1, {tile_size}))")
        )
        .selectExpr("head", "slice(tail, first, size(tail)) AS tail")
    )
    return df.filter(F.size("tail") <= tile_size).union(
        suffixes.repartition(get_shuffle_partitions(df.sparkSession))
    )


def _extend_itemsets(df: DataFrame, tile_size: int) -> DataFrame:
    """Emit a row for each of the first ``tile_size`` products in ``tail``, excluding the tail's last product.

    The product is appended to ``head``, and the products after it become the new ``tail``.
    """
    return df.selectExpr(
        "head",
        "tail",
        f"posexplode(slice(tail, 1, least(size(tail) - 1, {tile_size})))",
    ).selectExpr(
        "array_append(head, col) AS head", "slice(tail, pos + 2, size(tail)) AS tail"
    )


def _compute_basket_stats(lines: DataFrame) -> list:
    """Return the ``basket_count`` per product and a row of (number of baskets, maximum basket size)."""
    return run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            lines.groupBy("product_id").agg(F.count("*").alias("basket_count"))
        ),
        lambda: lines.groupBy("order_id")
        .count()
        .selectExpr("count(*)", "coalesce(max(count), 0)")
        .first(),
    )


def _filter_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    return lines.join(products.select("product_id"), "product_id", "left_semi").select(
        "order_id", "product_id"
    )


def _count_frequent_pairs(
    items: DataFrame, min_baskets: int, tile_size: int, max_basket_size: int
) -> DataFrame:
    """Return (product_a, product_b, pair_count) for the pairs that co-occur in at least ``min_baskets`` baskets.

    Uses prefix filtering: a frequent pair must share a basket that is not among either product's ``min_baskets - 1``
    largest. Each product's largest baskets are therefore *deferred*: skipped during pair generation and only looked up
    for candidate pairs found elsewhere. An order for the whole catalog then costs one lookup per candidate instead of
    generating all of its pairs.
    """
    if max_basket_size <= tile_size:
        return _count_pairs(
            _generate_intra_tile_pairs(_group_into_tiles(items, F.lit(0)))
        ).filter(F.col("pair_count") >= min_baskets)

    sizes = materialize(
        items.groupBy("order_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > tile_size)
    )
    small = items.join(sizes, "order_id", "left_anti")
    large = materialize(items.join(sizes, "order_id"))
    size_rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("size"), "order_id")
    )
    deferred = materialize(
        large.withColumn("place", size_rank).filter(
            F.col("place") <= min(min_baskets - 1, _MAX_DEFERRED_BASKETS)
        )
    )

    tiles = _group_into_tiles(
        large.join(deferred, ["order_id", "product_id"], "left_anti"),
        F.pmod(F.xxhash64("product_id"), F.ceil(F.col("size") / tile_size)),
    )
    candidates = _count_pairs(
        _generate_intra_tile_pairs(
            _group_into_tiles(small, F.lit(0)).union(tiles)
        ).union(_generate_cross_tile_pairs(tiles))
    )
    return _add_deferred_basket_counts(candidates, deferred, large, min_baskets).filter(
        F.col("pair_count") >= min_baskets
    )


def _group_into_tiles(items: DataFrame, tile_id: Column) -> DataFrame:
    products = F.sort_array(F.collect_list("product_id")).alias("products")
    return items.groupBy("order_id", tile_id.cast("long").alias("tile")).agg(products)


def _generate_intra_tile_pairs(tiles: DataFrame) -> DataFrame:
    return tiles.selectExpr(
        "products", "posexplode(products) AS (place, product_a)"
    ).selectExpr(
        "product_a", "explode(slice(products, place + 2, size(products))) AS product_b"
    )


def _generate_cross_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Generate product pairs across a basket's tiles, repartitioning by tile pair to keep each unit of work bounded."""
    return (
        tiles.join(tiles.toDF("order_id", "other_tile", "others"), "order_id")
        .filter("tile < other_tile")
        .repartition(
            get_shuffle_partitions(tiles.sparkSession), "order_id", "tile", "other_tile"
        )
        .selectExpr("others", "explode(products) AS one")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS product_a", "greatest(one, other) AS product_b"
        )
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("pair_count"))


def _add_deferred_basket_counts(
    candidates: DataFrame, deferred: DataFrame, large: DataFrame, min_baskets: int
) -> DataFrame:
    """Add to each pair's count the baskets that contain both products but were deferred for at least one of them."""
    per_product = deferred.groupBy("product_id").agg(F.collect_list("order_id"))
    membership = large.select("order_id", "product_id", F.lit(True))
    return (
        join_summary(
            join_summary(
                candidates, per_product.toDF("product_a", "spared_a"), ["product_a"]
            ),
            per_product.toDF("product_b", "spared_b"),
            ["product_b"],
        )
        .withColumn(
            "unseen",
            F.expr(
                "array_union(coalesce(spared_a, array()), coalesce(spared_b, array()))"
            ),
        )
        .filter(F.col("pair_count") + F.size("unseen") >= min_baskets)
        .select(
            "product_a",
            "product_b",
            "pair_count",
            F.explode_outer("unseen").alias("order_id"),
        )
        .join(
            membership.toDF("order_id", "product_a", "has_a"),
            ["order_id", "product_a"],
            "left",
        )
        .join(
            membership.toDF("order_id", "product_b", "has_b"),
            ["order_id", "product_b"],
            "left",
        )
        .groupBy("product_a", "product_b")
        .agg(F.expr("max(pair_count) + count_if(has_a AND has_b)").alias("pair_count"))
    )
