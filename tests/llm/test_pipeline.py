import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.llm.vocabularies import reference_token_ids
from tillwright.llm import queries
from tillwright.session import map_concurrently
from tillwright.sources.scratch import materialize

QUERIES = [
    queries.repeated_passages,
    queries.top_inner_products,
    queries.quality_scores,
    queries.secret_spans,
    queries.packed_pieces,
    queries.source_mixture,
    queries.token_counts,
    queries.document_languages,
    queries.simhash_groups,
    corpus_pipeline.run,
]


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(10)
    clean_rows = [
        (100 + n, generate_text(rng, 90), "north", "aaab"[n % 4]) for n in range(60)
    ]
    # The password is a dummy value for this test.
    dirty_rows = [
        (200, "未知的文字" * 99, None, "a"),
        (201, clean_rows[0][1].replace("ol", "OL"), "north", "b"),
    ]
    dirty_rows.append(
        (202, generate_text(rng, 90) + " password=madeupforthetest", "north", "b")
    )
    docs = documents(spark, clean_rows + dirty_rows + make_edge_case_rows(300))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENTS_SCHEMA.names
        docs = materialize(stage(spark, docs, "no folder"))
        stage_outputs.append(docs.collect())
    filtered, deduped, redacted, mixed, pieces = stage_outputs

    def count_by_id(rows) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert not count_by_id(filtered).keys() & {1, 2, 3, 4, 200} and 201 in count_by_id(
        filtered
    )
    assert (
        201 not in count_by_id(deduped)
        and count_by_id(deduped)[5] == 2
        and all(n in count_by_id(deduped) for n, *_ in clean_rows)
    )
    assert [row.doc_id for row in set(redacted) - set(deduped)] == [
        202
    ] and count_by_id(redacted) == count_by_id(deduped)
    assert not any(
        "madeup" in row.text or row.n_chars != len(row.text) for row in redacted + mixed
    )
    assert max(count_by_id(mixed)[n] for n, *_ in clean_rows) in (2, 3)
    words_before, words_after = (
        sum(len(row.text.encode().split()) for row in rows)
        for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=3)
    token_count_diff = Counter()
    for row in mixed:
        token_count_diff[row.doc_id] += (
            len(reference_token_ids(queries.PACKING_TOKENIZER, row.text)) + 1
        )
    for piece in pieces:
        token_count_diff[piece.doc_id] -= piece.length
    assert set(token_count_diff.values()) == {0}


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    assert map_concurrently(
        spark, lambda query: query(spark, data_dir).collect(), QUERIES
    ) == [[]] * len(QUERIES)


def test_null_and_empty_text_rows_are_preserved_unless_filtered(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, None), (None, "")])
    counts = dict(
        zip(
            QUERIES,
            map_concurrently(
                spark, lambda query: len(query(spark, data_dir).collect()), QUERIES
            ),
        )
    )
    assert counts == dict.fromkeys(QUERIES, 2) | {
        queries.top_inner_products: 0,
        corpus_pipeline.run: 0,
    }
