import random
from datetime import datetime
from decimal import Decimal as D

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.corner_shop import make_change
from tests.one_by_one import PlainShop
from tests.support import read_rows, collect_sorted_rows, write_tables
from tillwright import Warehouse
from tillwright.operators.change_checks import find_restrict_violations
from tillwright.operators.changes import compact_changes, build_preview_patches
from tillwright.operators.report_upkeep import find_affected_products, find_stale_rows
from tillwright.plans import reporting, upkeep
from tillwright.plans.outputs import REFUSED_CHANGES, REPORT, SKIPPED_CHANGES
from tillwright.queries.changes import admit_changes
from tillwright.schemas import (
    CHANGE_LOG,
    CUSTOMERS,
    ENTITIES,
    LINES,
    ORDERS,
    PRICE_LOG,
    SHOP_TABLES,
)
from tillwright.sources.tables import create_dataframe

NOW = datetime(2025, 2, 1)


def make_changes_df(spark, *changes):
    return create_dataframe(spark, CHANGE_LOG, changes)


def test_batch_updates_totals_report_and_history_atomically_and_idempotently(
    spark, corner, monkeypatch
):
    changes_df = make_changes_df(
        spark,
        make_change(
            1, "line", "I", order_id=13, product_id=2, quantity=3, price=D("0.01")
        ),
        make_change(
            2, "line", "U", order_id=15, product_id=2, quantity=1, old_order_id=10
        ),
        make_change(3, "line", "D", order_id=11, product_id=1),
        make_change(
            4,
            "product",
            "U",
            product_id=1,
            app="Atlas",
            old_price=D("1.99"),
            price=D("2.49"),
        ),
        make_change(5, "line", "U", order_id=10, product_id=1, quantity=2),
        make_change(
            6,
            "product",
            "U",
            product_id=1,
            app="Atlas",
            old_price=D("2.49"),
            price=None,
        ),
        make_change(
            7,
            "product",
            "U",
            product_id=1,
            app="Atlas",
            old_price=None,
            price=D("5.00"),
        ),
        make_change(
            8, "customer", "U", customer_id=1, first_name="Zoe", last_name="Zane"
        ),
        make_change(9, "order", "U", order_id=15, customer_id=4),
        make_change(10, "product", "D", product_id=4),
        make_change(11, "line", "I", order_id=None, product_id=1),
        make_change(12, "coupon", "I"),
    )
    before = reporting.refresh_reports(corner, REPORT)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(upkeep, "order_patch", lambda *_: 1 / 0)
        upkeep.run_change_batch(corner, changes_df, NOW)
    assert corner.current().version == before.version

    for _ in range(2):
        snapshot = upkeep.run_change_batch(corner, changes_df, NOW)
        totals = dict(
            collect_sorted_rows(snapshot.read(ORDERS), "order_id", "total_price")
        )
        assert totals == {
            10: D("4.98"),
            11: D("0.00"),
            12: D("2.49"),
            13: D("30.00"),
            14: D("10.00"),
            15: D("10.50"),
        }
        assert collect_sorted_rows(
            snapshot.read(REPORT), "product_id", "customers"
        ) == [
            (1, "Amy Young,Zoe Zane"),
            (2, "Bob Moss,Zoe Zane"),
            (3, "Bob Moss,Amy Young"),
        ]
        assert collect_sorted_rows(snapshot.read(PRICE_LOG)) == [
            (1, 1, NOW, D("1.99"), D("2.49"), 4)
        ]
        assert collect_sorted_rows(snapshot.read(SKIPPED_CHANGES), "seq") == [
            (11,),
            (12,),
        ]
    assert (
        snapshot.layouts[REPORT.name]
        == corner.at(snapshot.version - 1).layouts[REPORT.name]
    )


def test_quantity_change_updates_totals_without_rebuilding_buyer_lists(spark, corner):
    before = reporting.refresh_reports(corner, REPORT)
    snapshot = upkeep.apply_changes(
        corner,
        make_changes_df(
            spark, make_change(1, "line", "U", order_id=11, product_id=1, quantity=2)
        ),
    )
    assert dict(collect_sorted_rows(snapshot.read(ORDERS), "order_id", "total_price"))[
        11
    ] == D("3.98")
    assert snapshot.layouts[REPORT.name] == before.layouts[REPORT.name]


@pytest.mark.parametrize(
    "jobs",
    [["line", "product", "order", "customer"], ["order", "line", "customer product"]],
)
def test_per_entity_jobs_converge_in_any_order(spark, tmp_path, jobs):
    tables = generate_edge_case_tables(seed=5)
    warehouse = Warehouse(spark, str(tmp_path / "out")).adopt(
        write_tables(tmp_path / "in", tables), *SHOP_TABLES
    )
    reporting.refresh_reports(warehouse, REPORT)
    for entities in jobs:
        snapshot = upkeep.apply_changes(
            warehouse, make_changes_df(spark, *tables[CHANGE_LOG]), entities.split()
        )
    expected = PlainShop(tables).apply(tables[CHANGE_LOG])
    for table in ENTITIES.values():
        assert collect_sorted_rows(snapshot.read(table)) == expected.rows(table)
    assert collect_sorted_rows(snapshot.read(REPORT)) == expected.report()


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_admit_changes_matches_sequential_reference_and_is_idempotent(
    spark, data_root, tmp_path, source
):
    data_dir = (
        data_root / "sf0.001"
        if source == "sample"
        else write_tables(tmp_path / "in", generate_edge_case_tables(seed=6))
    )
    tables = {table: read_rows(data_dir, table) for table in (*SHOP_TABLES, CHANGE_LOG)}
    status_by_seq = PlainShop(tables).judge(tables[CHANGE_LOG], tables[PRICE_LOG])
    valid_changes = [
        row for row in tables[CHANGE_LOG] if status_by_seq[row["seq"]] == "admitted"
    ]
    assert source == "sample" or len(set(status_by_seq.values())) == 6

    for _ in range(1 if source == "sample" else 2):
        assert collect_sorted_rows(
            admit_changes(spark, str(data_dir), str(tmp_path / "out")), "seq", "status"
        ) == [*status_by_seq.items()]
    snapshot = Warehouse(spark, str(tmp_path / "out")).current()
    expected = PlainShop(tables).apply(valid_changes)
    for table in ENTITIES.values():
        assert collect_sorted_rows(snapshot.read(table)) == expected.rows(table)
    assert collect_sorted_rows(snapshot.read(REPORT)) == expected.report()
    assert snapshot.read(REFUSED_CHANGES).count() == sum(
        status != "admitted" for status in status_by_seq.values()
    )
    assert {
        status_by_seq[seq]
        for (seq,) in collect_sorted_rows(
            snapshot.read(PRICE_LOG).dropna(subset="seq"), "seq"
        )
    } == {"admitted"}


def test_late_arriving_changes_are_applied_in_sequence_order(spark, corner):
    first_batch = [
        make_change(20, "line", "I", order_id=13, product_id=1, quantity=1),
        make_change(21, "line", "D", order_id=10, product_id=2),
        make_change(22, "order", "D", order_id=12),
        make_change(23, "line", "I", order_id=77, product_id=2, quantity=2),
    ]
    second_batch = [
        make_change(10, "product", "U", product_id=1, price=D("3.00")),
        make_change(11, "line", "U", order_id=10, product_id=2, quantity=9),
        make_change(30, "order", "I", order_id=12, customer_id=1),
        make_change(31, "order", "I", order_id=77, customer_id=1),
    ]
    upkeep.apply_changes(corner, make_changes_df(spark, *first_batch))
    snapshot = upkeep.apply_changes(corner, make_changes_df(spark, *second_batch))
    totals = dict(collect_sorted_rows(snapshot.read(ORDERS), "order_id", "total_price"))
    assert totals[13] == D(
        "3.00"
    ), "a late price reaches the line that was written after it"
    assert totals[10] == D("3.98"), "a late update doesn't bring a deleted line back"
    assert totals[12] == D("2.49"), "an order that comes back finds its total"
    assert totals[77] == D("20.00"), "an order finds the lines that came before it"


@pytest.mark.parametrize("seed", [2])
def test_arbitrary_batching_matches_sequential_reference(spark, tmp_path, seed):
    tables = generate_edge_case_tables(seed)
    rng = random.Random(seed)
    warehouse = Warehouse(spark, str(tmp_path / "out")).adopt(
        write_tables(tmp_path / "in", tables), *SHOP_TABLES
    )
    reporting.refresh_reports(warehouse, *reporting.REPORT_BUILDERS)
    shuffled_changes = rng.sample(tables[CHANGE_LOG], len(tables[CHANGE_LOG]))

    for start, end in [(0, 130), (120, 272), (272, None)]:
        snapshot = upkeep.apply_changes(
            warehouse, make_changes_df(spark, *shuffled_changes[start:end])
        )
        expected = PlainShop(tables).apply(shuffled_changes[:end])
        for table in ENTITIES.values():
            assert collect_sorted_rows(snapshot.read(table)) == expected.rows(table)
        assert collect_sorted_rows(snapshot.read(REPORT)) == expected.report()
    for report, build_report in reporting.REPORT_BUILDERS.items():
        assert collect_sorted_rows(snapshot.read(report)) == collect_sorted_rows(
            build_report(snapshot.shop())
        )


@pytest.mark.parametrize(
    ("made", "reached"),
    [
        (
            make_change(1, "product", "U", product_id=1, app="Atlas", price=D("9.00")),
            [],
        ),
        (
            make_change(
                1, "product", "U", product_id=9, old_product_id=2, app="Beacon"
            ),
            [2, 9],
        ),
        (
            make_change(
                1,
                "customer",
                "U",
                customer_id=1,
                first_name="Zoe",
                last_name="Abel",
                email="new@example.com",
            ),
            [],
        ),
        (make_change(1, "customer", "D", customer_id=3), [1, 3]),
        (make_change(1, "order", "U", order_id=15, customer_id=None), []),
        (make_change(1, "order", "U", order_id=15, customer_id=4), [3]),
        (
            make_change(1, "line", "U", order_id=14, product_id=4, old_product_id=2),
            [2, 4],
        ),
        (make_change(1, "line", "U", order_id=14, product_id=2, quantity=9), []),
        (make_change(1, "line", "D", order_id=14, product_id=1), []),
    ],
)
def test_change_invalidates_only_affected_report_rows(spark, corner, made, reached):
    affected_df = find_affected_products(
        corner.current().shop(), build_preview_patches(make_changes_df(spark, made))
    )
    assert [product_id for (product_id,) in collect_sorted_rows(affected_df)] == reached


def test_staleness_is_based_on_formatted_buyer_list(spark, corner):
    customers = [(1, "Ann", "Lee Ray"), (2, "Bo", "Mott"), (3, "Bo", "Mott")]
    shop = (
        corner.current()
        .shop()
        .replace({CUSTOMERS: create_dataframe(spark, CUSTOMERS, customers)})
    )
    # The full name is unchanged but now sorts after Mott. Product 1 lists both names; product 2 lists only this one.
    name_change = make_change(
        1, "customer", "U", customer_id=1, first_name="Ann Lee", last_name="Ray"
    )
    assert collect_sorted_rows(
        find_stale_rows(
            shop, build_preview_patches(make_changes_df(spark, name_change))
        )
    ) == [(1, "outdated", 0, 0)]


def test_restrict_applies_only_while_parent_has_child_rows(spark, corner):
    changes_df = make_changes_df(
        spark,
        make_change(1, "product", "D", product_id=4),
        make_change(2, "order", "D", order_id=11),
        make_change(3, "customer", "D", customer_id=2),
        make_change(4, "line", "U", order_id=14, product_id=4, old_product_id=2),
        make_change(5, "product", "U", product_id=5, old_product_id=4),
        make_change(6, "line", "D", order_id=14, product_id=4),
        make_change(7, "order", "D", order_id=14),
    )
    violations_df = find_restrict_violations(corner.current().shop(), changes_df)
    assert collect_sorted_rows(violations_df) == [
        (2, "order", "D", 11, 1),
        (5, "product", "U", 4, 1),
    ]


def test_compacted_feed_is_equivalent_to_full_feed(spark):
    tables = generate_edge_case_tables(seed=3)
    compacted_changes = [
        row.asDict()
        | dict(seq=n, op="I" if row.net_action == "put" else "D")
        | (dict(customer_id=row.buyer_id) if row.entity == "order" else {})
        for n, row in enumerate(
            compact_changes(make_changes_df(spark, *tables[CHANGE_LOG])).collect()
        )
    ]
    expected = PlainShop(tables).apply(tables[CHANGE_LOG])
    actual = PlainShop(tables).apply(compacted_changes)
    for table in ENTITIES.values():
        # Skip prices and totals: they depend on the order of changes, which compaction discards.
        num_columns = {ORDERS: 2, LINES: 3}.get(table)
        assert [row[:num_columns] for row in actual.rows(table)] == [
            row[:num_columns] for row in expected.rows(table)
        ]
