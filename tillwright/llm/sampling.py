"""Size-bounded sampling of labelled texts for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_labelled_texts(
    examples: DataFrame,
    max_rows: int,
    byte_budget: int,
    inverse_weight: Column | None = None,
) -> pa.Table:
    """Sample up to ``max_rows`` distinct (``text``, ``label``) pairs within ``byte_budget`` bytes of untruncated text.

    Pairs are selected in hash order, so the sample doesn't depend on how the table is partitioned. A pair's sampling
    probability is divided by ``inverse_weight``, an expression over its label. Only hashes and sizes are sorted; the
    selected texts are fetched afterwards.
    """
    examples = examples.select(
        "text", "label", F.xxhash64("text", "label").alias("lot")
    )
    sizes = examples.select(
        "lot", "label", F.octet_length("text").alias("bytes")
    ).distinct()
    sort_key = F.shiftrightunsigned("lot", 1).cast("double") * (
        F.lit(1) if inverse_weight is None else inverse_weight
    )
    sampled_hashes = []
    for row in sizes.orderBy(sort_key, "lot").take(max_rows):
        if row.bytes <= byte_budget:
            sampled_hashes.append(row.lot)
            byte_budget -= row.bytes
    hashes_df = examples.sparkSession.createDataFrame(
        pa.table({"lot": np.array(sampled_hashes, np.int64)})
    )
    return (
        examples.join(F.broadcast(hashes_df), "lot", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
