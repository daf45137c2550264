import random
import string

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows
from tests.llm.vocabularies import EDGE_CASE_TEXTS, definition, reference_token_ids
from tests.support import sort_rows, collect_sorted_rows
from tillwright.llm import queries
from tillwright.llm.prefix_bpe import PrefixCounter, counter_for
from tillwright.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tillwright.llm.token_counts import (
    count_tokens,
    longest_prefix_within,
    count_prefix_tokens,
    truncate_to_budget,
    with_prefix_counts,
)
from tillwright.llm.tokenizing import tokenizer_path


def reference_token_count(text: str | None) -> int:
    return len(reference_token_ids(COUNTING_TOKENIZER, text or ""))


def reference_prefix_counts(text: str) -> list[int]:
    return [reference_token_count(text[:length]) for length in range(len(text) + 1)]


@settings(deadline=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=3), st.sampled_from([3, 1000]))
@example(["we'll  've\n\n x \n<|endoftext|>'s ''re", " ", "a'", "s"], 1000)
def test_prefix_counts_match_tokenizing_each_prefix(texts, chunk_size):
    actual = count_prefix_tokens(
        counter_for(definition(COUNTING_TOKENIZER)), texts, chunk_size
    )
    assert [counts.tolist() for counts in actual] == [
        reference_prefix_counts(text) for text in texts
    ]


@pytest.mark.parametrize(
    "alphabet",
    ["a", "ab", "-=", "0123456789", "etaoinsh", string.ascii_letters, "日本語の"],
)
def test_prefix_counts_are_exact_for_long_pretokens(alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=300))
    (counts,) = count_prefix_tokens(counter_for(definition(COUNTING_TOKENIZER)), [text])
    assert counts.tolist() == reference_prefix_counts(text)


def test_truncation_keeps_longest_prefix_even_if_shorter_prefix_exceeds_budget(spark):
    text = "The internationalization of it"
    path = tokenizer_path(COUNTING_TOKENIZER)
    assert (
        reference_token_count("The internati")
        > reference_token_count("The international")
        == 2
    )
    docs_df = documents(spark, [(1, text), (2, None)], 1).withColumn(
        "n_tokens", F.lit("mine")
    )
    truncated_df = truncate_to_budget(docs_df, path, 2)
    assert collect_sorted_rows(truncated_df, "text", "n_tokens") == [
        (None, "mine"),
        ("The international", "mine"),
    ]
    prefix_counts_df = with_prefix_counts(docs_df, path).withColumn(
        "fits", longest_prefix_within(F.col("prefix_tokens"), F.lit(2))
    )
    assert collect_sorted_rows(prefix_counts_df, "prefix_tokens", "fits") == [
        ([0], 0),
        (reference_prefix_counts(text), 17),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*make_edge_case_rows(), (8, "x" * 100_000)]
    docs_df = documents(spark, rows).withColumn("n_tokens", F.lit("mine"))
    counts_df = count_tokens(docs_df, tokenizer_path(COUNTING_TOKENIZER), [0, 10**9])
    expected = sort_rows(
        (doc_id, reference_token_count(text), [0, len(text or "")])
        for doc_id, text, *_ in rows
    )
    assert (
        collect_sorted_rows(counts_df, "doc_id", "n_tokens", "fitting_chars")
        == expected
    )


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="plain byte-level"):
        PrefixCounter(definition(PACKING_TOKENIZER))


def test_token_counts_query_matches_reference_tokenizer(spark, data_root):
    corpus_dir = data_root / "sf0.001"
    rows = pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := reference_token_count(row["text"]),
            count > 1024,
        )
        for row in rows
    ]
    assert collect_sorted_rows(
        queries.token_counts(spark, str(corpus_dir)).drop("chars_within_limit")
    ) == sorted(expected)
