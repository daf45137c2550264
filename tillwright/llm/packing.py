"""Sequence packing that groups lexically similar documents into the same training sequence.

Based on Zhao et al., "Analysing the impact of sequence composition on language model pre-training" (2024). Documents
are partitioned into bounded-size shards, and those with the same MinHash go to the same or adjacent shards. Each shard
builds a BM25 index. A sequence starts with a seed document and is filled with its highest-scoring unused neighbours.
A document that overflows is split and its remainder seeds the next sequence, so only a shard's last one needs padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    hash_uint64,
)
from tillwright.llm.bm25 import Bm25Index
from tillwright.llm.tasks import (
    Columns,
    byte_lengths,
    map_batches,
    map_groups,
    rebatch,
    whole_text,
)
from tillwright.llm.tokenizing import encoder_for, get_max_token_id, broadcast_tokenizer
from tillwright.sources.scratch import materialize

_CHUNKS_SCHEMA = "doc_id long, row_id long, start long, doc_tokens long, length long, topic long, ids binary"
_PIECES_SCHEMA = "doc_id long, row_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_TEXT_BYTES_PER_BATCH = 2**22
_MAX_TOPICS = 2**16


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    shard_tokens: int = 2**21,
    query_terms: int = 32,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``; ``row_id``, which distinguishes duplicate ids; ``start`` and ``length``
    within the document's ``doc_tokens`` tokens; ``sequence_id`` and the ``offset`` in that sequence; and the token
    ``ids`` as little-endian uint32. Every token belongs to exactly one piece. The BM25 query for a seed uses its
    ``query_terms`` most informative terms.

    A null or empty text produces only ``end_id``. Rows with null or duplicate ids are packed too. Each full window of
    a long document becomes its own sequence, distributed across shards, and the remainder is packed like a short
    document. Ties go to the smaller id. Empty input returns no rows.
    """
    if min(window, shard_tokens, query_terms) < 1 or end_id < 0:
        raise ValueError(
            "window, shard_tokens and query_terms must be positive, and end_id can't be negative."
        )
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    id_type = np.min_scalar_type(max(get_max_token_id(definition.value), end_id))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.monotonically_increasing_id().alias("row_id"),
        whole_text().alias("text"),
    )
    tokenize = partial(
        _tokenize, definition=definition, end_id=end_id, window=window, id_type=id_type
    )
    chunks = materialize(map_batches(texts, tokenize, _CHUNKS_SCHEMA))
    pack = partial(_pack_shard, window=window, query_terms=query_terms, id_type=id_type)
    return map_groups(
        _assign_shards(chunks, shard_tokens), "shard", pack, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``n_tokens``, ``offsets``, ``doc_ids`` and padded ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("offsets"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        F.rpad(token_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def fill_windows(
    ids: np.ndarray, offsets: np.ndarray, window: int, query_terms: int
) -> Iterator[tuple[int, ...]]:
    """Pack a shard's chunks of at most ``window`` tokens. Yields (chunk, start in chunk, length, sequence, offset)."""
    index = Bm25Index(ids, offsets)
    lengths = np.diff(offsets).tolist()
    is_full = np.diff(offsets) == window
    for sequence, chunk in enumerate(np.flatnonzero(is_full).tolist()):
        yield chunk, 0, window, sequence, 0
    used = is_full.copy()
    sequence = int(is_full.sum())
    remainder = None
    while remainder or not used.all():
        chunk, start = remainder or (int(used.argmin()), 0)
        scores = index.scores(
            index.telling_terms(ids[offsets[chunk] : offsets[chunk + 1]], query_terms)
        )
        scores[used], offset = -1, 0
        while True:
            length = min(lengths[chunk] - start, window - offset)
            yield chunk, start, length, sequence, offset
            used[chunk], scores[chunk], offset = True, -1, offset + length
            remainder = (
                (chunk, start + length) if start + length < lengths[chunk] else None
            )
            chunk, start = int(scores.argmax()), 0
            if offset == window or used[chunk]:
                break
        sequence += 1


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    window: int,
    id_type: np.dtype,
) -> Iterator[Columns]:
    """Tokenize documents into chunks of at most ``window`` tokens, using each chunk's MinHash bucket as its topic."""
    encoder = encoder_for(definition.value)
    for docs in rebatch(
        batches, lambda batch: byte_lengths(batch["text"]) + 64, _TEXT_BYTES_PER_BATCH
    ):
        ids, doc_offsets = encoder.encode(docs["text"])
        ids = np.insert(ids.astype(id_type), doc_offsets[1:], end_id)
        doc_lengths = np.diff(doc_offsets) + 1
        counts = -(-doc_lengths // window)
        doc_idx = np.repeat(np.arange(len(docs)), counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * window
        lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
        chunk_offsets = lengths_to_offsets(lengths)
        token_hashes = hash_uint64(
            hash_uint64(np.arange(1, int(ids.max()) + 2, dtype=np.uint64))
        ).astype(np.uint32)
        topics = (
            np.minimum.reduceat(token_hashes[ids], chunk_offsets[:-1]) % _MAX_TOPICS
        )
        doc_keys = docs.select(["doc_id", "row_id"]).take(doc_idx)
        yield [
            *doc_keys.columns,
            starts,
            doc_lengths[doc_idx],
            lengths,
            topics,
            to_binary_array(ids, chunk_offsets),
        ]


def _assign_shards(chunks: DataFrame, shard_tokens: int) -> DataFrame:
    """Assign shards by cumulative token count over topics: small topics share a shard and large ones span several.

    There are at most ``_MAX_TOPICS`` topics, which bounds both the unpartitioned window and the broadcast.
    """
    running_total = F.sum("topic_tokens").over(Window.orderBy("topic"))
    topics = (
        chunks.groupBy("topic")
        .agg(F.sum("length").alias("topic_tokens"))
        .withColumn("topic_end", running_total)
    )
    position_expr = "topic_end - 1 - pmod(xxhash64(row_id, start), topic_tokens)"
    return chunks.join(F.broadcast(topics), "topic").selectExpr(
        f"({position_expr}) DIV {shard_tokens} AS shard",
        "doc_id",
        "row_id",
        "start",
        "doc_tokens",
        "ids",
    )


def _pack_shard(
    chunks: pa.RecordBatch, window: int, query_terms: int, id_type: np.dtype
) -> Columns:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "row_id", "start")]
    )
    data, offsets = flatten_bytes(chunks["ids"])
    ids = data.view(id_type)
    offsets = offsets // id_type.itemsize
    chunk, start, length, sequence, offset = np.array(
        list(fill_windows(ids, offsets, window, query_terms))
    ).T
    piece_starts = offsets[chunk] + start
    packed = np.concatenate(
        [ids[lo:hi] for lo, hi in zip(piece_starts, piece_starts + length)], dtype="<u4"
    )
    return [
        chunks["doc_id"].take(chunk),
        chunks["row_id"].take(chunk),
        chunks["start"].to_numpy()[chunk] + start,
        length,
        chunks["doc_tokens"].take(chunk),
        chunks["shard"][0].as_py() << 32 | sequence,
        offset,
        to_binary_array(packed, lengths_to_offsets(length)),
    ]
