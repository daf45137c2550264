"""List price history queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import prices
from tillwright.plans.upkeep import log_price_changes
from tillwright.schemas import CHANGE_LOG, PRICE_LOG
from tillwright.sources.tables import read_table
from tillwright.sources.warehouse import Warehouse, open_shop

# Fixed default timestamps keep reruns deterministic.
# ``now=None`` uses the current time, and is what the CLI passes when ``--now`` is omitted.
RUN_TIME = datetime(2025, 2, 1)
EXAMPLE_MOMENT = datetime(2024, 7, 1)


def append_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = RUN_TIME,
) -> DataFrame:
    """Append price changes from the change log, skipping no-op updates, and return the full price history."""
    with Warehouse(spark, output_dir).adopt(
        data_dir, optional=[PRICE_LOG]
    ).next_version() as draft:
        log_price_changes(
            draft,
            prices.filter_price_changes(read_table(spark, data_dir, CHANGE_LOG), now),
        )
    return draft.read(PRICE_LOG).drop("seq")


def price_history_without_old_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive price changes using only the catalog and the new prices in the change log."""
    return prices.derive_price_changes(
        read_table(spark, data_dir, CHANGE_LOG), open_shop(spark, data_dir).products
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history as validity periods."""
    return prices.build_price_periods(open_shop(spark, data_dir).price_log)


def prices_as_of(
    spark: SparkSession, data_dir: str, when: datetime = EXAMPLE_MOMENT
) -> DataFrame:
    """Return every product's list price as of the given timestamp."""
    return prices.prices_as_of(open_shop(spark, data_dir), when)


def price_log_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the price history that indicate a missing change."""
    return prices.find_price_log_gaps(open_shop(spark, data_dir))


def monthly_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and magnitude of list price changes by month."""
    return prices.summarize_monthly_price_changes(open_shop(spark, data_dir).price_log)
