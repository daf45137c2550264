"""Document quality scoring with a byte-level convolutional network (see ``byte_network``)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import flatten_bytes
from tillwright.llm.byte_network import Weights, predict, train
from tillwright.llm.sampling import sample_labelled_texts
from tillwright.llm.tasks import Columns, text_bytes, with_computed_columns


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 2**25,
    max_example_bytes: int = 2**17,
    steps: int = 600,
    filter_width: int = 4,
    num_filters: int = 32,
    hidden_size: int = 16,
    seed: int = 0,
) -> Weights:
    """Train a classifier on ``docs`` joined by ``doc_id`` to ``labels`` with a ``quality`` of 0 or 1.

    The network is fitted on a sample of at most ``sample_rows`` untruncated texts, limited to ``max_example_bytes``
    each and ``sample_bytes`` in total. Sampling is hash-based, so the same inputs always produce the same weights.

    Labels with a null id, an invalid value or no matching document are ignored, and duplicates count once. A document
    with both labels contributes one example of each. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(F.xxhash64("doc_id", "label"))
    sampled_labels = docs.sparkSession.createDataFrame(
        matched_labels.limit(sample_rows).toArrow()
    )
    examples = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = sample_labelled_texts(
        examples.filter(F.octet_length("text") <= max_example_bytes),
        sample_rows,
        sample_bytes,
    )
    rng = np.random.default_rng(seed)
    weights = Weights.untrained(filter_width, num_filters, hidden_size, rng)
    return train(
        weights,
        sample["text"].to_pylist(),
        sample["label"].to_numpy(),
        steps if len(sample) else 0,
        rng,
    )


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add ``score``, the probability of label 1, computed solely from the full, untruncated ``text``.

    Null text is scored as an empty string. No shuffle is needed; long texts are processed a few chunks at a time.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return [predict(weights, *flatten_bytes(texts)).round(9)]

    return with_computed_columns(docs, score_batch, "score double", text_bytes())
