"""Build training sequences from raw documents: filter by language, remove near-duplicates, redact, mix and pack.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns.
Nulls, duplicate rows and empty tables are handled as documented by the operators in ``tillwright.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.language import fit_languages, keep_known_languages
from tillwright.llm.mixing import mix_sources
from tillwright.llm.queries import (
    is_held_out,
    pack_for_training,
    select_piece_digests,
    read_corpus_table,
    tiered_weights,
)
from tillwright.llm.secret_scan import redact_secrets
from tillwright.llm.simhash import drop_near_duplicates
from tillwright.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in the corpus."""
    return keep_known_languages(docs, fit_languages(docs.filter(~is_held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No documents are dropped."""
    return _recompute_n_chars(redact_secrets(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document may appear up to three times under its id, in part, or not at all."""
    return _recompute_n_chars(
        mix_sources(docs, tiered_weights, share=1.0, max_epochs=3).documents()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence piece with its token ``ids``. ``row_id`` distinguishes copies of a document."""
    return select_piece_digests(pack_for_training(docs), "row_id", "ids")


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
