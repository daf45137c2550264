"""Exact token counts for texts and all their prefixes (see ``prefix_bpe``).

Truncating a text changes how its end is tokenized, so a prefix's token count can't be derived from the full text's
tokens, and a longer prefix can even have fewer. Counting every prefix reduces fitting a token budget to a lookup.

All operations are map-only and need no shuffle. Null texts are treated as empty, and each row is processed
independently. A special token's string counts as one token, as in the tokenizer library, and no BOS or EOS tokens are
added.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import lengths_to_offsets, slice_by_size
from tillwright.llm.prefix_bpe import PrefixCounter, counter_for
from tillwright.llm.tasks import (
    Columns,
    temp_column_name,
    whole_text,
    with_computed_columns,
)
from tillwright.llm.tokenizing import broadcast_tokenizer

_SECTION_CHARACTERS = 2**21
# The end of a match is a safe split point: no pre-token of a text or any of its prefixes crosses it.
_WORD_END_PATTERN = re.compile(r"\S(?=[ \n])")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, budgets: Sequence[int] = ()
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, the length of the longest prefix that fits each token budget."""
    return _with_token_stats(
        docs, tokenizer_file, budgets, "n_tokens long, fitting_chars array<long>"
    )


def truncate_to_budget(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """Truncate each ``text`` to its longest prefix of at most ``budget`` tokens, preserving nulls."""
    token_count_col = temp_column_name()
    prefix_lengths_col = temp_column_name()
    docs_with_stats = _with_token_stats(
        docs,
        tokenizer_file,
        [budget],
        f"{token_count_col} long, {prefix_lengths_col} array<int>",
    )
    return docs_with_stats.withColumn(
        "text", F.left("text", F.col(prefix_lengths_col)[0])
    ).drop(token_count_col, prefix_lengths_col)


def with_prefix_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens``, a storable lookup array of token counts for the first n code points of ``text``."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def compute_prefix_counts(texts: pa.Array) -> Columns:
        return [
            list(
                count_prefix_tokens(
                    counter_for(tokenizer_broadcast.value), texts.to_pylist()
                )
            )
        ]

    return with_computed_columns(
        docs,
        compute_prefix_counts,
        "prefix_tokens array<int>",
        whole_text(),
        portion_bytes=_SECTION_CHARACTERS,
    )


def longest_prefix_within(prefix_tokens: Column, budget: Column) -> Column:
    """Look up the length of the longest prefix of at most ``budget`` tokens in stored counts, without a tokenizer."""
    return F.array_max(
        F.transform(
            prefix_tokens, lambda count, length: F.when(count <= budget, length)
        )
    )


def count_prefix_tokens(
    counter: PrefixCounter, texts: list[str], section_size: int = _SECTION_CHARACTERS
) -> Iterator[np.ndarray]:
    """Yield the token counts of every prefix of each text, from the empty prefix to the full text."""
    sections = [
        section
        for text in texts
        for section in _split_sections(text, counter.special_tokens, section_size)
    ]
    section_texts = [section_text for section_text, _ in sections]
    lengths = [len(section_text) for section_text in section_texts]
    deltas = np.concatenate(
        [
            counter.steps(section_texts[batch_slice])
            for batch_slice in slice_by_size(lengths, section_size)
        ]
    )
    for end, (_, special_length) in zip(np.cumsum(lengths).tolist(), sections):
        if special_length:
            # A special token counts as ordinary text until its last character, where it collapses to one token.
            deltas[end - 1] += 1 - deltas[end - special_length : end].sum()
    for text_deltas in np.split(
        deltas, lengths_to_offsets([len(text) for text in texts])[1:-1]
    ):
        yield np.cumulative_sum(text_deltas, dtype=np.int32, include_initial=True)


def _split_sections(
    text: str, special_tokens: list[str], section_size: int
) -> Iterator[tuple[str, int]]:
    """Yield sections that can be tokenized independently, each with the length of its trailing special token, or 0."""
    special_pattern = "|".join(
        re.escape(token)
        for token in sorted(special_tokens, key=len, reverse=True)
        if token in text
    )
    start = 0
    special_spans = (
        [match.span() for match in re.finditer(special_pattern, text)]
        if special_pattern
        else []
    )
    for ordinary_end, end in [*special_spans, (len(text), len(text))]:
        while word_boundary := _WORD_END_PATTERN.search(
            text, start + section_size, ordinary_end
        ):
            yield text[start : word_boundary.end()], 0
            start = word_boundary.end()
        yield text[start:end], end - ordinary_end
        start = end


def _with_token_stats(
    docs: DataFrame, tokenizer_file: str, budgets: Sequence[int], schema_ddl: str
) -> DataFrame:
    if any(budget < 0 for budget in budgets):
        raise ValueError("A budget can't be negative.")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def compute_token_stats(texts: pa.Array) -> Columns:
        token_counts, prefix_lengths = [], []
        for prefix_counts in count_prefix_tokens(
            counter_for(tokenizer_broadcast.value), texts.to_pylist()
        ):
            token_counts.append(prefix_counts[-1])
            prefix_lengths.append(
                [np.flatnonzero(prefix_counts <= budget)[-1] for budget in budgets]
            )
        return [token_counts, prefix_lengths]

    return with_computed_columns(
        docs,
        compute_token_stats,
        schema_ddl,
        whole_text(),
        portion_bytes=_SECTION_CHARACTERS,
    )
