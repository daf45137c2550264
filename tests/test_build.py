import json
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests import corner_shop
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_sorted_rows,
    settings,
)
from tillwright import Warehouse
from tillwright.plans import build
from tillwright.plans.outputs import QUARANTINES, REPORT, WORD_INDEX, ZIP_CONFLICTS
from tillwright.plans.totals import calculate_totals
from tillwright.queries import loads, loads_sql, reports
from tillwright.schemas import CUSTOMERS, LINES, ORDERS, PRODUCTS, ZIPS
from tillwright.sources.feeds import FEEDS, PRODUCT_FEED
from tillwright.sources.json_lines import read_documents
from tillwright.sources.tables import create_dataframe


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def fail(*_, **__):
    raise OSError("made-up failure for the test")


def test_csv_build_resumes_after_failure_and_detects_new_input(
    spark, tmp_path, monkeypatch
):
    feeds_dir = write_files(tmp_path / "in", corner_shop.CSV_FILES)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(build, "write_documents", fail)
        build.full_build(warehouse, feeds_dir)
    assert not warehouse.current().has(REPORT)

    with monkeypatch.context() as patch:
        patch.setattr(build, "load_feeds", fail)
        snapshot = build.full_build(warehouse, feeds_dir)
        assert build.full_build(warehouse, feeds_dir).version == snapshot.version

    for table in (ZIPS, CUSTOMERS, PRODUCTS, ORDERS, LINES):
        assert collect_sorted_rows(snapshot.read(table)) == corner_shop.TABLES[table]
    assert (
        spark.read.parquet(*snapshot.read(CUSTOMERS).inputFiles()).columns
        == CUSTOMERS.columns
    )
    assert (
        collect_sorted_rows(snapshot.read(REPORT), "product_id", "customers")
        == corner_shop.BUYERS
    )
    assert collect_sorted_rows(
        snapshot.read(WORD_INDEX).filter("token = 'zoe'"), "product_id"
    ) == [(1,), (2,)]
    documents = dict(
        read_documents(spark, snapshot.marks[build.DOCUMENTS_MARK]).collect()
    )
    assert documents[1] == (
        '{"Customer ID":1,"First Name":"Zoe","Last Name":"Abel","Orders":['
        '{"Order ID":10,"Order Total":13.98,"Items":['
        '{"Quantity":2,"Application":"Atlas"},{"Quantity":1,"Application":"Beacon"}]},'
        '{"Order ID":13,"Order Total":null,"Items":null}]}'
    )
    assert (
        documents[4]
        == '{"Customer ID":4,"First Name":"Bob","Last Name":"Moss","Orders":null}'
    )
    assert '"First Name":null' in documents[5] and '"Order Total":10.00' in documents[5]

    write_files(tmp_path / "in", {"feed_units/wednesday.csv": "13,4\n"})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(build, "load_feeds", fail)
        build.full_build(warehouse, feeds_dir)
    assert warehouse.current().version == snapshot.version


def test_csv_files_read_in_many_splits_load_like_raw_lines_table(
    spark, data_root, tmp_path
):
    data_dir, files = data_root / "sf0.001", {}
    for feed in FEEDS:
        for line in sorted(
            read_rows(data_dir, feed.lines), key=lambda row: row["line_id"]
        ):
            name = f"{feed.name}/{line['file_name']}"
            files[name] = files.get(name, "") + line["raw_line"] + "\n"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        quarantined_df = loads.quarantine_feed_lines(
            spark, write_files(tmp_path, files)
        )
    quarantined_df = quarantined_df.selectExpr(
        "feed", "substring_index(file_name, '/', -1) AS file_name", "raw_line", "reason"
    )
    assert_same_rows(
        quarantined_df.toArrow(),
        connect_duckdb(data_dir)
        .sql(loads_sql.QUARANTINE_FEED_LINES_SQL)
        .to_arrow_table(),
    )


def test_non_header_lines_are_loaded_or_quarantined_and_reload_overwrites(
    spark, tmp_path
):
    # The input includes intentionally malformed lines.
    files = {
        "feed_products/b.csv": "\ufeffid,app,price\n1,Late,$1\n\n2,Too,many,$1\n,Nameless,$1\nx,Bad,$1\n2,Kept,free\n",
        "feed_products/a.csv": "3,Header,$1\n001,Early,$100.005\r\n",
    }
    feeds_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert collect_sorted_rows(
            loads.load_products(spark, feeds_dir, output_dir)
        ) == [(1, "Early", D("100.01")), (2, "Kept", None)]
    assert collect_sorted_rows(
        Warehouse(spark, output_dir).current().read(QUARANTINES[PRODUCT_FEED]),
        "raw_line",
        "reason",
    ) == [
        ("", "field_count"),
        (",Nameless,$1", "null_key"),
        ("1,Late,$1", "duplicate_key"),
        ("2,Too,many,$1", "field_count"),
        ("x,Bad,$1", "bad_number"),
    ]


def test_zip_with_conflicting_cities_gets_null_city_and_keeps_customers(
    spark, tmp_path
):
    customers_csv = (
        corner_shop.CSV_FILES["feed_customers.csv"] + "6,Eve,Pine,,,Salem,MA,2108,\n"
    )
    loads.normalize_zips(
        spark,
        write_files(tmp_path / "in", {"feed_customers.csv": customers_csv}),
        str(tmp_path / "out"),
    )
    snapshot = Warehouse(spark, str(tmp_path / "out")).current()
    assert collect_sorted_rows(snapshot.read(ZIPS)) == [
        (2108, None, None),
        (53703, "Madison", "WI"),
    ]
    assert collect_sorted_rows(
        snapshot.read(ZIP_CONFLICTS), "city", "customer_count"
    ) == [("Boston", 3), ("Salem", 1)]
    assert snapshot.read(CUSTOMERS).count() == 6


def test_decimal_overflow_fails_pricing_but_not_loading(spark, tmp_path):
    files = corner_shop.CSV_FILES | {
        "feed_products.csv": f'id,app,price\n1,"Gold, solid",${"9" * 15}\n',
        "feed_units/monday.csv": "10,1\n" * 20,
    }
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    snapshot = build.load_database(
        warehouse, write_files(tmp_path / "in", files), quoted=True
    )
    assert collect_sorted_rows(snapshot.read(PRODUCTS), "app") == [("Gold, solid",)]
    assert collect_sorted_rows(snapshot.read(LINES)) == [(10, 1, 21, None, None)]
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        calculate_totals(warehouse)


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="feed_products"):
        loads.load_products(spark, str(tmp_path))


def test_validation_reports_violated_key_constraints(spark, corner):
    lines_df = create_dataframe(spark, LINES, [(10, 1), (10, 1), (10, None), (99, 1)])
    with pytest.raises(build.IntegrityError) as exc_info:
        build.validate_keys(corner.current().shop().replace({LINES: lines_df}))
    assert "'line_order': 1" in str(exc_info.value) and "'shop_lines_key': 2" in str(
        exc_info.value
    )


def test_export_writes_json_lines_and_never_overwrites(spark, corner_dir, tmp_path):
    output_dir = tmp_path / "documents"
    reports.export_customer_documents(spark, corner_dir, str(output_dir))
    with pytest.raises(AnalysisException, match="already exists"):
        reports.export_customer_documents(spark, corner_dir, str(output_dir))
    lines = [
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["Customer ID"] for line in lines) == [1, 2, 3, 4, 5]
