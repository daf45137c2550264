"""Queries that run the corpus operators with production settings over a directory of tables."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.language import fit_languages, identify_languages
from tillwright.llm.mixing import mix_sources
from tillwright.llm.packing import pack_documents
from tillwright.llm.pivot_search import quantize, top_k
from tillwright.llm.quality import fit_quality, score_quality
from tillwright.llm.repeats import remove_repeats
from tillwright.llm.secret_scan import BASE_PATTERNS, find_secrets
from tillwright.llm.simhash import find_near_duplicate_groups
from tillwright.llm.tasks import text_bytes
from tillwright.llm.token_counts import count_tokens
from tillwright.llm.tokenizing import tokenizer_path
from tillwright.session import apply_runtime_defaults

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return apply_runtime_defaults(spark).read.parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set. A null id yields null and is also excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def tiered_weights(sources: list[str | None]) -> list[int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes; return per-document counts and a digest of the kept text."""
    return remove_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), min_bytes=200
    ).select(
        "doc_id",
        _byte_count(),
        F.expr(
            "aggregate(removed, 0L, (total, run) -> total + run.stop - run.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, quantized to steps of 1/64."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality, training on labels outside the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    weights = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, weights).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, returning counts and a digest for the base patterns, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens and return the position of each piece."""
    return select_piece_digests(
        pack_for_training(read_corpus_table(spark, data_dir), tokenizer_dir)
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return pack_documents(
        docs,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        window=4096,
    )


def select_piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        digest,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes when sources are mixed by tiered weights for at most three epochs."""
    return mix_sources(
        read_corpus_table(spark, data_dir), tiered_weights, share=1.0, max_epochs=3
    ).usage()


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count, whether it exceeds ``limit``, and how many code points fit in the limit."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file, [limit]
    ).select(
        "doc_id",
        _byte_count(),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        F.col("fitting_chars")[0].alias("chars_within_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on documents outside the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component of near-duplicates.

    Documents are linked if their Hamming distance is at most 3. Each component is identified by its first document.
    """
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _byte_count() -> Column:
    return F.octet_length(text_bytes()).cast("long").alias("n_bytes")
