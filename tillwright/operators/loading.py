"""Parse CSV lines into typed, keyed rows, recording a reason for every rejected line.

The first applicable rejection reason is reported:

* ``field_count``: the line has too few or too many fields. Unless a feed is ``quoted``, every comma is a delimiter.
* ``null_key``: its primary key is empty.
* ``bad_number``: an id or zip isn't a plain digit string.
* ``orphan``: it references a customer, order or product that wasn't loaded.
* ``duplicate_key``: an earlier line has the same key.

An unparseable price or date becomes null without rejecting the row; ``find_invalid_values`` reports it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.dates import parse_us_date
from tillwright.functions.money import parse_price
from tillwright.functions.text import csv_fields, parse_id, strip_carriage_return
from tillwright.operators.integrity import exceeds_limit, explode_failed_checks
from tillwright.operators.skew import join_summary
from tillwright.schemas import DATE, LONG, MONEY, TEXT
from tillwright.sources.feeds import Feed
from tillwright.sources.scratch import materialize

# Strings that represent null in the feeds.
NULL_MARKERS = ("", "\\N")

_PARSERS = {
    LONG: parse_id,
    MONEY: parse_price,
    DATE: parse_us_date,
    TEXT: lambda text: text,
}


def _line_position() -> Column:
    return F.struct("file_name", "line_id")


def parse_lines(lines: DataFrame, feed: Feed, quoted: bool = False) -> DataFrame:
    """Drop headers and add the typed fields, their raw ``text`` and a rejection ``reason`` for malformed lines."""
    if feed.has_header:
        headers = materialize(
            lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
        )
        lines = lines.join(headers, ["file_name", "line_id"], "left_anti")
    fields = feed.fields.schema
    parts = {field.name: F.get("parts", index) for index, field in enumerate(fields)}
    raw_values = F.struct(
        *(
            F.when(~part.isin(*NULL_MARKERS), part).alias(name)
            for name, part in parts.items()
        )
    )
    typed_values = F.struct(
        *(_PARSERS[f.dataType](F.col(f"text.{f.name}")).alias(f.name) for f in fields)
    )

    has_null_key = " OR ".join(f"text.{name} IS NULL" for name in feed.fields.key)
    has_bad_number = " OR ".join(
        f"text.{f.name} IS NOT NULL AND {f.name} IS NULL"
        for f in fields
        if f.dataType == LONG
    )
    reason = f"""
        CASE WHEN size(parts) <> {len(fields)} THEN 'field_count'
             WHEN {has_null_key} THEN 'null_key'
             WHEN {has_bad_number} THEN 'bad_number' END
    """
    # Exploding a single-element array stops the optimizer from repeating the parsing in every filter on a field.
    return (
        lines.withColumn("raw_line", strip_carriage_return(F.col("raw_line")))
        .withColumn("parts", F.explode(F.array(csv_fields(F.col("raw_line"), quoted))))
        .withColumn("text", raw_values)
        .select("*", F.inline(F.array(typed_values)))
        .withColumn("reason", F.expr(reason))
        .drop("parts")
    )


def flag_orphans(parsed: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Flag lines whose non-null foreign key is missing from that column's parent table in ``parents``."""
    for column, parent in parents.items():
        is_orphan = F.col(column).isNotNull() & F.col("found").isNull()
        parsed = (
            parsed.join(
                parent.select(column, F.lit(True).alias("found")), column, "left"
            )
            .withColumn("reason", F.coalesce("reason", F.when(is_orphan, "orphan")))
            .drop("found")
        )
    return parsed


def flag_duplicates(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Flag lines with the same key as an earlier valid line. Rejected lines never count as the first occurrence."""
    key = list(feed.fields.key)
    duplicate_keys = materialize(
        parsed.filter("reason IS NULL")
        .groupBy(key)
        .agg(F.min(_line_position()).alias("winner"), F.count("*").alias("claims"))
        .filter("claims > 1")
        .drop("claims")
    )
    reason = F.coalesce(
        "reason", F.when(_line_position() > F.col("winner"), "duplicate_key")
    )
    return (
        parsed.join(duplicate_keys, key, "left")
        .withColumn("reason", reason)
        .drop("winner")
    )


def deduplicate_by_key(parsed: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Return the fields of the first valid line for each key, ordered by file name and position in the file."""
    first_row = F.min_by(
        F.struct(*feed.fields.columns, *extra_columns), _line_position()
    ).alias("first")
    return (
        parsed.filter("reason IS NULL")
        .groupBy(*feed.fields.key)
        .agg(first_row)
        .select("first.*")
    )


def aggregate_unit_quantities(parsed: DataFrame) -> DataFrame:
    """Aggregate valid lines, one per unit sold, into (order_id, product_id, quantity)."""
    return (
        parsed.filter("reason IS NULL")
        .groupBy("order_id", "product_id")
        .agg(F.count("*").alias("quantity"))
    )


def get_rejected_lines(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return (feed, file_name, raw_line, reason) for rejected lines so they can be corrected and resubmitted."""
    return parsed.filter("reason IS NOT NULL").select(
        F.lit(feed.name).alias("feed"), "file_name", "raw_line", "reason"
    )


def find_invalid_values(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``unreadable``, ``too_long`` or ``out_of_range`` fields of loaded lines, with their raw values."""
    checks = []
    for field in feed.fields.schema:
        raw_value = F.col("text")[field.name]
        problem = F.when(
            raw_value.isNotNull() & F.col(field.name).isNull(), "unreadable"
        ).when(
            exceeds_limit(field.name),
            "too_long" if field.dataType == TEXT else "out_of_range",
        )
        checks.append(
            (
                problem.isNotNull(),
                dict(
                    column_name=F.lit(field.name), problem=problem, raw_value=raw_value
                ),
            )
        )
    return deduplicate_by_key(parsed, feed, "text").select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.fields.key[0]).alias("row_id"),
        explode_failed_checks(checks),
    )


def zip_places(customers: DataFrame) -> DataFrame:
    """Count customers per (zip, city, state) and flag zips that map to more than one location."""
    with_zip = customers.filter("zip IS NOT NULL")
    locations = with_zip.groupBy("zip", "city", "state").agg(
        F.count("*").alias("customer_count")
    )
    return join_summary(
        locations,
        locations.groupBy("zip").agg((F.count("*") > 1).alias("is_conflict")),
        ["zip"],
    )


def build_zip_table(locations: DataFrame) -> DataFrame:
    """Return one row per zip from the output of ``zip_places``. City and state are null for conflicting zips."""
    location_exprs = (
        f"IF(is_conflict, NULL, {column}) AS {column}" for column in ("city", "state")
    )
    return locations.selectExpr("zip", *location_exprs).distinct()
