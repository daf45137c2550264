"""Container for the shop tables used by most operators."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from tillwright.schemas import (
    CUSTOMERS,
    LINES,
    ORDERS,
    PRICE_LOG,
    PRODUCTS,
    ZIPS,
    Table,
)


class Shop:
    """A snapshot of the shop tables. Tables are loaded lazily, so only those that a job reads need to exist."""

    def __init__(self, reader: Callable[[Table], DataFrame]):
        self._read = cache(reader)

    @classmethod
    def of(cls, dataframes: Mapping[Table, DataFrame]) -> "Shop":
        """Create a shop from existing DataFrames."""
        return cls(dict(dataframes).__getitem__)

    def replace(self, overrides: Mapping[Table, DataFrame]) -> "Shop":
        """Return a new shop with the given tables replaced."""
        return Shop(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    @property
    def zips(self) -> DataFrame:
        return self[ZIPS]

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def lines(self) -> DataFrame:
        return self[LINES]

    @property
    def price_log(self) -> DataFrame:
        return self[PRICE_LOG]
