import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import get_executed_plan, collect_sorted_rows, settings
from tillwright import Warehouse
from tillwright.schemas import PRODUCTS, ZIPS
from tillwright.session import (
    RUNTIME_DEFAULTS,
    run_concurrently,
    apply_runtime_defaults,
)
from tillwright.sources.files import SharedPath
from tillwright.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tillwright.sources.tables import create_dataframe
from tillwright.sources.warehouse import FILE_BYTES_CONFIG_KEY


def zips(spark, *rows):
    return create_dataframe(spark, ZIPS, rows)


def test_draft_is_isolated_until_published_and_old_versions_are_retained(spark, corner):
    before = corner.current()
    draft = corner.draft()
    draft.replace(ZIPS, zips(spark, (1, "Ely")))
    assert collect_sorted_rows(draft.read(ZIPS), "zip") == [(1,)]
    assert collect_sorted_rows(corner.current().read(ZIPS), "zip") == [
        (2108,),
        (53703,),
    ]

    draft.publish()
    assert collect_sorted_rows(corner.current().read(ZIPS), "zip") == [(1,)]
    assert collect_sorted_rows(corner.at(before.version).read(ZIPS), "zip") == [
        (2108,),
        (53703,),
    ]


def test_failed_transaction_publishes_nothing_and_does_not_block_later_writes(
    spark, corner
):
    with pytest.raises(ZeroDivisionError), corner.next_version() as draft:
        draft.marks["progress"] = 1 / 0
    with corner.next_version() as draft:
        draft.marks["progress"] = 1
    assert (corner.current().version, corner.current().marks) == (2, {"progress": 1})


def test_adopt_reports_missing_table_unless_optional(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.adopt(str(tmp_path), optional=[ZIPS]).current().version == 0
    with pytest.raises(FileNotFoundError, match="shop_zips.parquet"):
        warehouse.adopt(str(tmp_path), ZIPS)


def test_second_concurrent_writer_is_rejected(corner):
    first_draft = corner.draft()
    second_draft = corner.draft()
    first_draft.marks["by"] = "first"
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert corner.current().marks == {"by": "first"}


def test_current_returns_latest_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for expected in range(20):
        assert warehouse.current().version == expected
        warehouse.draft().publish()


def test_missing_table_raises_except_with_read_or_empty(spark, tmp_path):
    empty_snapshot = Warehouse(spark, str(tmp_path)).current()
    assert empty_snapshot.read_or_empty(PRODUCTS).count() == 0
    with pytest.raises(LookupError, match="shop_products"):
        empty_snapshot.read(PRODUCTS)


def get_input_files(draft, table) -> set[str]:
    return set(draft.read(table).inputFiles())


@pytest.mark.parametrize("file_bytes", ["2000", "100000000"])
def test_appends_and_patches_match_dict_semantics_and_read_without_join(
    spark, tmp_path, file_bytes
):
    rng, expected = random.Random(1), {}
    with settings(spark, {FILE_BYTES_CONFIG_KEY: file_bytes}):
        draft = Warehouse(spark, str(tmp_path / "50% off é")).draft()
    for key in range(5):
        draft.append(ZIPS, zips(spark, (key, "first")))
        expected[key] = "first"
    for iteration in range(5):
        cities = {
            key: rng.choice([None, f"turn {iteration}"])
            for key in rng.sample(range(8), 4)
        } | {0: None}
        draft.patch(
            ZIPS,
            zips(spark, *cities.items()).selectExpr("*", "city IS NULL AS removed"),
        )
        expected = {key: city for key, city in (expected | cities).items() if city}
    draft.append(ZIPS, zips(spark, (0, "back again")))
    expected[0] = "back again"

    stored_df = draft.publish().read(ZIPS)
    assert collect_sorted_rows(stored_df, "zip", "city") == sorted(expected.items())
    assert "Join" not in get_executed_plan(stored_df)


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    with settings(spark, {FILE_BYTES_CONFIG_KEY: "20000"}):
        draft = Warehouse(spark, str(tmp_path)).draft()
    draft.replace(ZIPS, spark.range(8000, numPartitions=8).selectExpr("id AS zip"))
    files_before = get_input_files(draft, ZIPS)
    draft.upsert(ZIPS, zips(spark, (5, "Ely"), (7, "Ely"), (9000, "Ely")))
    assert (
        len(files_before & get_input_files(draft, ZIPS)) == 7
        and len(get_input_files(draft, ZIPS)) == 8
    )
    assert collect_sorted_rows(draft.read(ZIPS).groupBy("city").count()) == [
        (None, 7998),
        ("Ely", 3),
    ]


def test_append_compacts_small_files(spark, tmp_path):
    draft = Warehouse(spark, str(tmp_path)).draft()
    for key in range(20):
        draft.append(ZIPS, zips(spark, (key, "Ely")))
    assert len(get_input_files(draft, ZIPS)) <= 5
    assert collect_sorted_rows(draft.read(ZIPS), "zip") == [(key,) for key in range(20)]


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    (unscoped_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with scratch_scope(spark):
        ((scoped_file,),) = run_concurrently(
            spark, lambda: materialize(spark.range(1, numPartitions=1)).inputFiles()
        )
        assert SharedPath(spark, scoped_file).exists()
    assert (
        SharedPath(spark, unscoped_file).exists()
        and not SharedPath(spark, scoped_file).exists()
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        Path(checkpoint_dir).name in Path(file).parts for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_runtime_defaults_preserve_user_overrides(spark):
    session, (overridden_key, *other_keys) = spark.newSession(), RUNTIME_DEFAULTS
    session.conf.set(overridden_key, "false")
    apply_runtime_defaults(session)
    assert session.conf.get(overridden_key) == "false"
    assert all(session.conf.get(key) == RUNTIME_DEFAULTS[key] for key in other_keys)


def test_run_concurrently_preserves_order_and_raises_after_all_steps_finish(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
