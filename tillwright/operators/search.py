"""Product search by product name or buyer name.

Both lookups are plain filters on tables that are range partitioned by the search column, so Parquet's min/max
statistics skip the files that can't match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import words
from tillwright.operators.reports import get_report_purchases
from tillwright.operators.skew import estimate_task_count
from tillwright.shop import Shop


def find_products(catalog: DataFrame, name: str, prefix: bool = False) -> DataFrame:
    """Find products whose name equals ``name`` or, if ``prefix`` is set, starts with it."""
    app = F.col("app")
    return catalog.filter(app.startswith(name) if prefix else app == name)


def tokenize_buyer_names(shop: Shop) -> DataFrame:
    """Return (token, product_id, occurrences = 1) for every token of the distinct names in each product's buyer list.

    Names are tokenized as rows rather than as concatenated lists, which spreads a best seller across many tasks.
    """
    return name_words(
        get_report_purchases(shop).select("_slice", "product_id", "printed").distinct(),
        F.lit(1),
    )


def name_words(names: DataFrame, occurrences: Column) -> DataFrame:
    """Tokenize the ``printed`` names into (token, product_id, occurrences) rows."""
    return names.select(
        F.explode(words("printed")).alias("token"),
        "product_id",
        occurrences.alias("occurrences"),
    )


def buyer_tokens(shop: Shop) -> DataFrame:
    """Build the inverted index: ``tokenize_buyer_names`` summed per token and product, range partitioned and sorted."""
    key = ["token", "product_id"]
    entries = tokenize_buyer_names(shop)
    tasks = estimate_task_count(shop.lines.sparkSession, shop.lines.count())
    partitioned = (
        entries.repartitionByRange(tasks, *key)
        if tasks
        else entries.repartitionByRange(*key)
    )
    return (
        partitioned.groupBy(key)
        .agg(F.sum("occurrences").alias("occurrences"))
        .sortWithinPartitions(key)
    )


def diff_token_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries whose counts differ between two versions of the index.

    The inputs don't need to be aggregated. A missing entry counts as 0.
    """
    combined = old.selectExpr(
        "token", "product_id", "occurrences AS old", "0L AS new"
    ).union(new.selectExpr("token", "product_id", "0L AS old", "occurrences AS new"))
    return (
        combined.groupBy("token", "product_id")
        .agg(
            F.sum("old").alias("old_occurrences"), F.sum("new").alias("new_occurrences")
        )
        .filter("old_occurrences <> new_occurrences")
    )


def search_buyers(
    index: DataFrame, products: DataFrame, terms: Sequence[str], match_all: bool = False
) -> DataFrame:
    """Find products whose buyer name tokens match any of ``terms`` (all of them with ``match_all``), ignoring case.

    ``matched_words`` is the number of distinct terms matched, and ``score`` is their total number of occurrences.
    """
    # Lowercase the terms in Spark, as for the indexed names. They fold to constants, so Parquet pushdown still applies.
    query_tokens = [F.lower(F.lit(term)) for term in terms]
    matches = (
        index.filter(F.col("token").isin(query_tokens))
        .groupBy("product_id")
        .agg(F.count("*").alias("matched_words"), F.sum("occurrences").alias("score"))
    )
    if match_all:
        matches = matches.filter(
            F.col("matched_words") == F.size(F.array_distinct(F.array(*query_tokens)))
        )
    return matches.join(products, "product_id").select(
        "product_id", "app", "matched_words", "score"
    )
