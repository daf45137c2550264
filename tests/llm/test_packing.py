import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, write_corpus
from tests.llm.vocabularies import EDGE_CASE_TEXTS, definition, reference_token_ids
from tillwright.llm import queries, tokenizing
from tillwright.llm.arrays import lengths_to_offsets
from tillwright.llm.bm25 import Bm25Index
from tillwright.llm.packing import assemble_sequences, fill_windows, pack_documents
from tillwright.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tillwright.llm.tokenizing import Encoder, PieceCache, tokenizer_path


@pytest.mark.parametrize("section_bytes", [7, 1000])
@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_cached_encoding_matches_reference_tokenizer(name, section_bytes, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BYTES_AT_ONCE", section_bytes)
    encoder = Encoder(definition(name))

    @settings(deadline=None, max_examples=200)
    @given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
            reference_token_ids(name, text) for text in texts
        ]

    check()


def test_cache_lookups_stay_correct_after_eviction():
    cache = PieceCache(
        lambda misses: (np.frombuffer(b"".join(misses), np.uint8), [*map(len, misses)]),
        capacity_bytes=40,
    )
    rng = random.Random(0)
    for _ in range(30):
        pieces = [str(rng.randrange(200)).encode() for _ in range(12)]
        assert cache.numbers(cache.look_up(pa.array(pieces)))[0].tobytes() == b"".join(
            pieces
        )


def test_scores_match_bm25_formula():
    rng = random.Random(1)
    docs = [rng.choices(range(12), k=rng.randint(1, 20)) for _ in range(16)]
    avg_doc_length = sum(map(len, docs)) / len(docs)

    def score_term(term: int, doc: list[int]) -> float:
        doc_freq = sum(term in other for other in docs)
        term_freq = doc.count(term)
        idf = math.log(1 + (len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length))
        )

    index = Bm25Index(np.concatenate(docs), lengths_to_offsets([*map(len, docs)]))
    assert index.scores(np.array([0, 5, 11])) == pytest.approx(
        [sum(score_term(t, doc) for t in (0, 5, 11)) for doc in docs]
    )


def test_windows_are_filled_with_documents_matching_seed_topic():
    rng = random.Random(2)
    topics = rng.sample([topic for topic in range(10) for _ in range(4)], 40)
    docs = [
        rng.choices(range(10), k=10)
        + rng.choices(range(100 * t + 100, 100 * t + 112), k=15)
        for t in topics
    ]
    topics_by_sequence = defaultdict(set)
    for chunk, _, _, sequence, _ in fill_windows(
        np.concatenate(docs), lengths_to_offsets([25] * 40), 100, 8
    ):
        topics_by_sequence[sequence].add(topics[chunk])
    assert [
        len(sequence_topics) for sequence_topics in topics_by_sequence.values()
    ] == [1] * 10


def test_packs_each_token_of_edge_case_rows_once_into_full_contiguous_sequences(spark):
    rng = random.Random(3)
    rows = make_edge_case_rows(3000) + [
        (100 + n, generate_text(rng, rng.randint(0, 90))) for n in range(150)
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["start", "ids", "row_id", "shard"], F.lit("mine"))
    )
    packed_df = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), end_id=2, window=128, shard_tokens=4000
    )

    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.start):
        ids, doc_token_ids = (
            np.frombuffer(piece.ids, "<u4").tolist(),
            tokens_by_doc[piece.doc_id, piece.row_id, piece.doc_tokens],
        )
        assert (piece.start, piece.length) == (len(doc_token_ids), len(ids)) and ids
        doc_token_ids += ids
        sequences[piece.sequence_id].append((piece.offset, ids))
    expected = [
        (n, len(ids), ids)
        for n, text, *_ in rows
        for ids in [[*reference_token_ids(PACKING_TOKENIZER, text or ""), 2]]
    ]
    assert sorted(
        ((n, size, ids) for (n, _, size), ids in tokens_by_doc.items()), key=str
    ) == sorted(expected, key=str)

    assembled = assemble_sequences(packed_df, pad_id=70_000, window=128).collect()
    for row in assembled:
        offsets, parts = zip(*sorted(sequences.pop(row.sequence_id)))
        assert (
            [*offsets, row.n_tokens]
            == [*row.offsets, row.n_tokens]
            == [*accumulate(map(len, parts), initial=0)]
        )
        assert np.frombuffer(row.ids, "<u4").tolist() == sum(parts, []) + [70_000] * (
            128 - row.n_tokens
        )
    shards = {row.sequence_id >> 32 for row in assembled}
    assert not sequences and max(row.n_tokens for row in assembled) == 128
    assert (
        sum(row.n_tokens < 128 for row in assembled) <= len(shards) and len(shards) > 5
    )


def test_query_computes_crc32_of_little_endian_token_ids(spark, tmp_path: Path):
    ids = [*reference_token_ids(PACKING_TOKENIZER, "Hello there"), 2]
    digest = zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))
    actual = queries.packed_pieces(
        spark, write_corpus(tmp_path, [(7, "Hello there")])
    ).collect()
    assert actual == [(7, 0, len(ids), digest, len(ids), 0, 0)]
