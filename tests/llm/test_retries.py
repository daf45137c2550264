import os
import random
from itertools import islice

from pyspark import TaskContext

from tests.llm.corpus import make_edge_case_rows, generate_text, write_corpus
from tests.support import collect_sorted_rows
from tillwright.llm import queries
from tillwright.session import map_concurrently

SHUFFLING_QUERIES = [
    queries.repeated_passages,
    queries.top_inner_products,
    queries.packed_pieces,
    queries.source_mixture,
    queries.simhash_groups,
]


def test_results_are_unchanged_after_mid_task_worker_crashes(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(11)
    passage = generate_text(rng, 60)
    rows = [
        (100 + n, f"{generate_text(rng, 50)} {passage * (n % 2)}", "north", "ab"[n % 2])
        for n in range(60)
    ]
    corpus_dir = write_corpus(tmp_path, rows + make_edge_case_rows(300))
    crash_marker_dir = tmp_path / "deaths"
    crash_marker_dir.mkdir()

    def run_queries() -> list[list[tuple]]:
        return map_concurrently(
            spark,
            lambda query: collect_sorted_rows(query(spark, corpus_dir)),
            SHUFFLING_QUERIES,
        )

    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, transform, schema):
        def crash_on_first_attempt(batches):
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0:
                yield from islice(transform(batches), 1)
                (crash_marker_dir / str(task_context.stageId())).touch()
                os._exit(1)
            yield from transform(batches)

        return original_map_in_arrow(df, crash_on_first_attempt, schema)

    baseline = run_queries()
    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert run_queries() == baseline and all(baseline)
    assert len(list(crash_marker_dir.iterdir())) >= len(SHUFFLING_QUERIES)
