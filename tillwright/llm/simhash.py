"""SimHash near-duplicate detection using single-wildcard variants of fingerprint halves.

If two 64-bit fingerprints differ in at most three bits, one of their two halves differs in at most one. Such halves
are equal, or become equal when one bit is replaced by a wildcard (Zhang et al., "HmSearch", 2013). Candidates therefore
come from an equi-join on the variants of all *distinct* halves. A variant matches only two values, so that join has no
hot keys.

Fingerprints are grouped into *buckets* (the ``cell`` column), one per half and one per pair of neighbouring halves.
Small buckets are verified by Hamming distance and emit a spanning forest rather than all pairs. Oversized buckets are
split the same way on the remaining bits, which leaves at most 2,048 members after three splits.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwright.llm.tasks import (
    Columns,
    document_key,
    join_deduplicated_texts,
    map_batches,
    temp_column_name,
    text_bytes,
    with_computed_columns,
)
from tillwright.operators.components import find_connected_components
from tillwright.operators.skew import join_summary
from tillwright.sources.scratch import materialize

_SEED = 42
# Long texts are split into words in 1 MB sections, each extended to the next word boundary.
_SECTION_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)
_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**20
_HALF_WIDTHS = (32, 16, 8)


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``simhash``, a long whose bits are those set in over half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words forms a single shingle. A text that is null or has no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [[_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs, compute_fingerprints, "simhash long", text_bytes()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance`` (at most 3), and
    ``component_id`` is the smallest id in the connected component. Texts without words are linked like any others.
    ``component_id`` is null only if every id in the component is null. ``max_bucket_size`` only affects partitioning,
    not the result.
    """
    components = _assign_components(
        docs, shingle_words, max_distance, max_bucket_size
    ).withColumn("doc_id", F.col("document.doc_id"))
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_summary(components, component_ids, ["root"]).select(
        "doc_id", "simhash", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, choosing the smallest id (nulls last)."""
    key_col = temp_column_name()
    min_document = F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]
    representatives = (
        _assign_components(docs, shingle_words, max_distance, max_bucket_size)
        .groupBy("root")
        .agg(min_document.alias(key_col))
    )
    return join_deduplicated_texts(
        docs, document_key(), representatives, key_col, "left_semi"
    ).drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 2048
) -> DataFrame:
    """Return edges (a, b) between ``simhash`` values.

    The edges form the same connected components as linking every pair within ``max_distance`` bits would.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(
            "Two halves with one wildcard each cover distances from 0 to 3."
        )
    members = (
        fingerprints.select("simhash")
        .distinct()
        .selectExpr("0L AS cell", "simhash", "simhash AS unseen")
    )
    final_buckets = []
    for width in _HALF_WIDTHS:
        buckets = materialize(_split_buckets(members, width))
        bucket_sizes = buckets.groupBy("cell").count().filter("count > 1")
        sized_buckets = materialize(
            join_summary(buckets, bucket_sizes, ["cell"], "inner")
        )
        needs_split = (F.col("count") > max_bucket_size) & F.lit(
            width != _HALF_WIDTHS[-1]
        )
        final_buckets.append(sized_buckets.filter(~needs_split))
        members = sized_buckets.filter(needs_split)
        if members.isEmpty():
            break
    members_by_bucket = (
        reduce(DataFrame.union, final_buckets)
        .groupBy("cell")
        .agg(F.collect_list("simhash").alias("members"))
    )
    return map_batches(
        members_by_bucket,
        partial(_verify_buckets, max_distance=max_distance),
        "a long, b long",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        section[0].lower().split() for section in _SECTION_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    shifted = (
        islice(word_iter, offset, None)
        for offset, word_iter in enumerate(
            tee(chain(first_words, words), len(first_words))
        )
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each ``document`` with its ``simhash`` and ``root``, the minimum fingerprint in its component."""
    fingerprints = materialize(
        with_simhash(docs, shingle_words).select(
            document_key().alias("document"), "simhash"
        )
    )
    roots = find_connected_components(
        link_fingerprints(fingerprints, max_distance, max_bucket_size)
    ).toDF("simhash", "root")
    return fingerprints.join(roots, "simhash", "left").withColumn(
        "root", F.coalesce("root", "simhash")
    )


def _split_buckets(members: DataFrame, width: int) -> DataFrame:
    """Split the ``unseen`` bits in half and assign members to one bucket per half and one per neighbour of that half.

    Bucket ids are hashes. A collision only adds verification work and never loses a match.
    """
    low = f"unseen & {2**width - 1}L"
    high = f"shiftrightunsigned(unseen, {width})"
    halves = members.selectExpr(
        "cell",
        "simhash",
        f"stack(2, 0, {low}, {high}, 1, {high}, {low}) AS (side, half, unseen)",
    ).selectExpr("xxhash64(cell, side) AS segment", "half", "simhash", "unseen")
    variants = (
        halves.select("segment", "half")
        .distinct()
        .withColumn("wildcard", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
        .selectExpr(
            "segment",
            f"(half | shiftleft(1L, wildcard)) * {width} + wildcard AS variant",
            "getbit(half, wildcard) AS hidden_bit",
        )
    )
    # Force a sort-merge join: the optimizer ignores the row growth from explode and would broadcast the variants.
    zero_bit_variants, one_bit_variants = (
        variants.filter(F.col("hidden_bit") == bit).hint("merge") for bit in (0, 1)
    )
    matched = zero_bit_variants.join(one_bit_variants, ["variant", "segment"])
    half_with_bit_set = f"variant DIV {width}"
    neighbours = matched.selectExpr(
        "segment",
        "variant",
        f"explode(array({half_with_bit_set}, ({half_with_bit_set}) ^ shiftleft(1L, int(variant % {width})))) AS half",
    )
    exact_buckets = halves.selectExpr(
        "xxhash64(segment, half, 0) AS cell", "simhash", "unseen"
    )
    neighbour_members = halves.join(neighbours, ["half", "segment"])
    return exact_buckets.union(
        neighbour_members.selectExpr(
            "xxhash64(segment, variant, 1) AS cell", "simhash", "unseen"
        )
    )


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        forests = [
            _build_spanning_forest(np.sort(bucket.values.to_numpy()), max_distance)
            for bucket in batch["members"]
        ]
        yield list(np.concatenate(forests, axis=1))


def _build_spanning_forest(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Run union-find over the bucket's members, linking those within Hamming distance ``max_distance``.

    Returns a two-row array of edges: each non-root member, and the minimum member of its component.
    """
    bits = members.view(np.uint64)
    roots = np.arange(len(members))
    rows_per_batch = max(1, _PAIRS_PER_BATCH // len(members))
    for start in range(0, len(members), rows_per_batch):
        distances = np.bitwise_count(
            bits[start : start + rows_per_batch, None] ^ bits[start:]
        )
        src, dst = np.add(np.nonzero(distances <= max_distance), start)
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return np.stack([members, members[roots]])[:, members != members[roots]]
