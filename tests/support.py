"""Helpers for writing small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillwright.schemas import Table


def named(table: Table, row) -> dict:
    """Convert a positional or dict row to a dict with all of the table's columns, filling missing ones with None."""
    return {
        **dict.fromkeys(table.columns),
        **(row if isinstance(row, dict) else dict(zip(table.columns, row))),
    }


def write_parquet(path: Path, table: Table, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [named(table, row) for row in rows], to_arrow_schema(table.schema)
        ),
        path,
    )


def write_tables(data_dir: Path, tables: dict[Table, list]) -> str:
    for table, rows in tables.items():
        write_parquet(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)


def read_rows(data_dir, table: Table) -> list[dict]:
    return [
        named(table, row)
        for row in pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared to 12 significant digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts, expected_counts = (
        Counter(
            tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row.values())
            for row in table.to_pylist()
        )
        for table in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "unexpected rows, and missing rows"


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_metrics(df: DataFrame, metric: str) -> list[int]:
    """Run the query and return the value of ``metric`` for each shuffle. Reused exchanges are counted once."""

    def collect_metrics(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        node_metrics = (
            [node.metrics().apply(metric).value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return node_metrics + [
            value
            for i in range(node.children().size())
            for value in collect_metrics(node.children().apply(i))
        ]

    df.collect()
    return collect_metrics(df._jdf.queryExecution().executedPlan().executedPlan())
