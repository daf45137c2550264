"""Entity resolution: find accounts that belong to the same person, which reports would otherwise count separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import normalize_text, full_name
from tillwright.operators.components import find_connected_components
from tillwright.operators.similarity import BUCKET_LIMIT, find_similar_text_pairs
from tillwright.operators.skew import join_summary, get_shuffle_partitions
from tillwright.sources.scratch import materialize

# Accounts with identical details are split into shards of about this size for the pairwise join.
_ACCOUNTS_PER_SHARD = 256


def find_similar_customers(
    customers: DataFrame, max_edits: int = 2, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return account pairs with the same zip and birth date whose names are within edit distance ``max_edits``.

    Names are lowercased and trimmed before comparison. Matching runs on distinct names, so exact duplicates add no
    cost until the matches are expanded into account pairs.
    """
    accounts = customers.dropna(
        subset=["first_name", "last_name", "birth_date", "zip"]
    ).select(
        "customer_id",
        F.struct("zip", "birth_date").alias("block"),
        F.lower(full_name(F.trim("first_name"), F.trim("last_name"))).alias("text"),
    )
    names = materialize(
        accounts.groupBy("block", "text").agg(F.count("*").alias("accounts"))
    )
    multi_name_blocks = (
        names.groupBy("block").count().filter("count > 1").select("block")
    )
    candidates = join_summary(names, multi_name_blocks, ["block"], "left_semi")
    exact_matches = names.filter("accounts > 1").selectExpr(
        "block", "text", "text AS other", "0 AS edits"
    )
    matches = find_similar_text_pairs(candidates, max_edits, bucket_limit).union(
        exact_matches
    )

    shard_counts = names.selectExpr(
        "block", "text AS other", f"ceil(accounts / {_ACCOUNTS_PER_SHARD}) AS shards"
    )
    shard_key = ["block", "other", "shard"]
    num_partitions = get_shuffle_partitions(customers.sparkSession)
    left_accounts = (
        matches.join(shard_counts, ["block", "other"])
        .join(accounts, ["block", "text"])
        .withColumn("shard", F.explode(F.expr("sequence(0L, shards - 1)")))
        .repartition(num_partitions, *shard_key)
    )
    right_accounts = (
        accounts.toDF("other_id", "block", "other")
        .join(shard_counts, ["block", "other"])
        .selectExpr(
            "other_id", "block", "other", "pmod(xxhash64(other_id), shards) AS shard"
        )
    )
    return (
        left_accounts.join(right_accounts, shard_key)
        .filter("edits > 0 OR customer_id < other_id")
        .selectExpr(
            "least(customer_id, other_id) AS customer_a",
            "greatest(customer_id, other_id) AS customer_b",
            "bigint(edits) AS edits",
        )
    )


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts linked transitively by matching emails or personal details.

    ``group_id`` is the group's minimum customer id. Each account is linked only to the minimum id with the same match
    key, so the number of edges per key is linear rather than quadratic.
    """
    normalized = {
        name: F.nullif(normalize_text(name), F.lit(""))
        for name in ("email", "first_name", "last_name")
    }
    # A match key is null if any of its parts is null. The length prefix distinguishes "a b" + "c" from "a" + "b c".
    match_key_expr = """
        explode(array(concat('email ', email),
                      concat('person ', zip, ' ', birth_date, ' ', length(first_name), ' ', first_name, last_name)))
    """
    match_keys = (
        customers.withColumns(normalized)
        .selectExpr("customer_id", f"{match_key_expr} AS trait")
        .filter("trait IS NOT NULL")
    )
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("first"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = find_connected_components(
        join_summary(match_keys, shared_keys, ["trait"], "inner").select(
            "customer_id", "first"
        )
    )

    group_sizes = components.groupBy(F.col("lowest").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = customers.join(
        components.toDF("customer_id", "lowest"), "customer_id", "left"
    ).selectExpr("customer_id", "coalesce(lowest, customer_id) AS group_id")
    return join_summary(grouped, group_sizes, ["group_id"]).fillna(1, "group_size")
