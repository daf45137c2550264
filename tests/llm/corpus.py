"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "north": ["sk", "ol", "vik", "en", "ga", "rd", "fj", "ør", "nes", "heim"],
    "south": ["la", "mi", "co", "za", "ri", "bel", "to", "ña", "qu", "ia"],
    "east": ["ка", "ро", "ми", "ст", "во", "ль", "на", "жи", "ть", "де"],
}


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    def random_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + rng.choice(
            [" "] * 9 + [", ", ".\n"]
        )

    return "".join(random_word() for _ in range(num_words)).strip()


def make_edge_case_rows(long_doc_words: int = 20_000) -> list[tuple]:
    """Return (doc_id, text, lang, source) rows covering nulls, empty and long texts, and duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_row = (5, generate_text(rng, 60), "north", "a")
    duplicate_text = generate_text(rng, 80, "south")
    return [
        (1, None, None, None),
        (2, "", "north", "a"),
        (3, " \t\r\n", "north", ""),
        (4, "12 + 34 😀", None, "b"),
        *[duplicate_row] * 4,
        (5, generate_text(rng, 50), "north", "b"),
        (None, duplicate_text, "south", None),
        (None, generate_text(rng, 70, "south"), "south", "a"),
        (-(2**63), duplicate_text, "south", "b"),
        (2**63 - 1, "one", "north", "é"),
        (6, "a\0b\0\0" * 90 + "é    <|endoftext|> İ'll", "north", "a"),
        (7, generate_text(rng, long_doc_words, "east"), "east", "a"),
    ]


def to_arrow_table(rows: list[tuple]) -> pa.Table:
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows)).repartition(num_partitions)


def write_corpus(data_dir: Path, rows: list[tuple]) -> str:
    """Write the documents as Parquet, with a label and an embedding for each, and return the directory path."""
    table = to_arrow_table(rows)
    quality = pa.array([[1, 0, None][n % 3] for n in range(len(rows))], pa.int32())
    vectors = pa.array(
        [None if row[1] is None else [len(row[1]) / 100, -1.0] for row in rows],
        pa.list_(pa.float32()),
    )
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": table["doc_id"], "quality": quality}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"vec_id": table["doc_id"], "embedding": vectors}),
        data_dir / "embeddings.parquet",
    )
    return str(data_dir)
