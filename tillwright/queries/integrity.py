"""Integrity checks for stored tables, checkout rows and the change log. An empty result means the check passed."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import change_checks, integrity
from tillwright.schemas import CHANGE_LOG, CHECKOUT_ROWS
from tillwright.sources.tables import read_table
from tillwright.sources.warehouse import open_shop


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be duplicated if all submitted rows were appended without validation."""
    return integrity.find_submitted_key_conflicts(
        open_shop(spark, data_dir), read_table(spark, data_dir, CHECKOUT_ROWS)
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkout rows and change log records with a null key column."""
    checkout_violations, change_violations = (
        integrity.find_missing_required_values(
            read_table(spark, data_dir, source), source
        )
        for source in (CHECKOUT_ROWS, CHANGE_LOG)
    )
    return checkout_violations.union(change_violations)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that reference a missing zip, customer, order or product."""
    return integrity.find_orphans(open_shop(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that exceed their column's length or range limit."""
    return integrity.find_limit_violations(open_shop(spark, data_dir))


def check_restricted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes and primary key updates of rows that were still referenced by a foreign key."""
    return change_checks.find_restrict_violations(
        open_shop(spark, data_dir), read_table(spark, data_dir, CHANGE_LOG)
    )


def check_change_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts of existing keys, and updates or deletes of missing rows."""
    return change_checks.find_change_conflicts(
        open_shop(spark, data_dir), read_table(spark, data_dir, CHANGE_LOG)
    )
