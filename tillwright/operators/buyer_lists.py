"""Aggregation of purchases, each a ``product_id`` with an encoded name, into comma-separated buyer lists.

Purchases are shuffled to their bucket as bundles and decoded only there, to avoid shuffling a name string per purchase.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwright.operators.bundles import bundled, deserialize_bundles, bucket_and_index
from tillwright.operators.name_codes import NameEncoder, decode_name_columns
from tillwright.schemas import TEXT


def with_buyer_lists(
    products: DataFrame, purchases: DataFrame, encoder: NameEncoder, num_buckets: int
) -> DataFrame:
    """Add a ``customers`` column by cogrouping products with their purchases, so finished lists are never shuffled."""
    name_dictionary, (bucket, index) = encoder.by_code, bucket_and_index(
        num_buckets, "product_id"
    )

    def add_lists(catalog: pa.Table, bundles: pa.Table) -> pa.Table:
        ids, buyer_lists = _build_buyer_lists(bundles, name_dictionary)
        return catalog.append_column(
            "customers", pc.take(buyer_lists, pc.index_in(catalog["_place"], ids))
        )

    grouped = bundled(
        purchases.withColumns({"_slice": bucket, "product_id": index}), "product_id"
    ).groupBy("_slice")
    bucketed_products = products.withColumns({"_slice": bucket, "_place": index})
    schema = bucketed_products.schema.toNullable().add("customers", TEXT)
    return (
        bucketed_products.groupBy("_slice")
        .cogroup(grouped)
        .applyInArrow(add_lists, schema)
        .drop("_slice", "_place")
    )


def build_partial_lists(
    purchases: DataFrame, encoder: NameEncoder, num_buckets: int
) -> DataFrame:
    """Return each bucket's partial buyer lists as (_slice, product_id, piece). ``purchases`` must have a ``_slice``."""
    name_dictionary = encoder.by_code

    def aggregate_bucket(bundles: pa.Table) -> pa.Table:
        ids, buyer_lists = _build_buyer_lists(bundles, name_dictionary)
        return pa.table(
            {
                "_slice": pa.repeat(bundles["_slice"][0], len(ids)),
                "product_id": ids,
                "piece": buyer_lists,
            }
        )

    partitioned = bundled(purchases, "product_id").repartitionById(
        num_buckets, "_slice"
    )
    return partitioned.groupBy("_slice").applyInArrow(
        aggregate_bucket, "_slice int, product_id long, piece string"
    )


def _build_buyer_lists(
    bundles: pa.Table, name_dictionary: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Return the product ids in one bucket and the buyer list for each.

    Buyers are sorted by last and first name, then deduplicated by full name, keeping the first occurrence.
    """
    if not bundles.num_rows:
        return pa.array([], pa.int64()), pa.array([], name_dictionary.type)
    purchases = deserialize_bundles(bundles)
    last, first = decode_name_columns(purchases, name_dictionary)
    products = purchases["product_id"].to_numpy()
    sort_order = np.lexsort((_rank_texts(last) << 32 | _rank_texts(first), products))

    full_names = pc.binary_join_element_wise(
        first, last, pa.scalar(" ", name_dictionary.type)
    ).dictionary_encode()
    ids, product_indices = np.unique(products[sort_order], return_inverse=True)
    name_indices = full_names.indices.to_numpy()[sort_order]
    unique_positions = np.sort(
        np.unique(product_indices << 32 | name_indices, return_index=True)[1]
    )

    offsets = np.searchsorted(
        product_indices[unique_positions], np.arange(len(ids) + 1)
    )
    buyers = pa.LargeListArray.from_arrays(
        offsets, full_names.dictionary.take(name_indices[unique_positions])
    )
    return pa.array(ids, pa.int64()), pc.binary_join(
        buyers, pa.scalar(",", name_dictionary.type)
    )


def _rank_texts(texts: pa.Array) -> np.ndarray:
    """Return the dense rank of each string in code point order."""
    encoded = texts.dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )
