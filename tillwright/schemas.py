"""Table definitions: columns, primary keys, foreign keys and value limits. Schemas are never inferred."""

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table's name, primary key columns (empty for a plain log) and schema.

    A table is invalidated when one of its ``derived_from`` tables is replaced externally. ``sorted_by`` lists the
    columns used for lookups, so applying a patch keeps the table's files range-partitioned on them.
    """

    name: str
    key: tuple[str, ...]
    schema: StructType = field(compare=False, repr=False)
    derived_from: tuple["Table", ...] = field(default=(), compare=False, repr=False)
    sorted_by: tuple[str, ...] = field(default=(), compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def sort_order(self) -> tuple[str, ...]:
        """The sort columns for file compaction: ``sorted_by``, falling back to the key, then the first column."""
        return self.sorted_by or self.key or (self.columns[0],)


def declare_table(name: str, key: list[str], /, **columns: DataType) -> Table:
    return Table(
        name,
        tuple(key),
        StructType([StructField(column, dtype) for column, dtype in columns.items()]),
    )


_PERSON_COLUMNS = dict(
    first_name=TEXT, last_name=TEXT, email=TEXT, address=TEXT, birth_date=DATE, zip=LONG
)
_ID_COLUMNS = dict(order_id=LONG, product_id=LONG, customer_id=LONG)

# Core shop tables.
ZIPS = declare_table("shop_zips", ["zip"], zip=LONG, city=TEXT, state=TEXT)
CUSTOMERS = declare_table(
    "shop_customers", ["customer_id"], customer_id=LONG, **_PERSON_COLUMNS
)
PRODUCTS = declare_table(
    "shop_products", ["product_id"], product_id=LONG, app=TEXT, price=MONEY
)
ORDERS = declare_table(
    "shop_orders", ["order_id"], order_id=LONG, customer_id=LONG, total_price=MONEY
)
LINES = declare_table(
    "shop_lines",
    ["order_id", "product_id"],
    order_id=LONG,
    product_id=LONG,
    quantity=LONG,
    unit_price=MONEY,
    total_price=MONEY,
)
# ``seq`` identifies the change event that produced the row; it is null for rows from other sources.
PRICE_LOG = declare_table(
    "price_log",
    ["history_id"],
    history_id=LONG,
    product_id=LONG,
    change_time=TIME,
    old_price=MONEY,
    new_price=MONEY,
    seq=LONG,
)
SHOP_TABLES = (ZIPS, CUSTOMERS, PRODUCTS, ORDERS, LINES, PRICE_LOG)

# Input tables: CDC events already applied upstream, and new rows that still need validation.
CHANGE_LOG = declare_table(
    "change_log",
    [],
    seq=LONG,
    txn_id=LONG,
    change_time=TIME,
    arrived_at=TIME,
    entity=TEXT,
    op=TEXT,
    **_ID_COLUMNS,
    old_order_id=LONG,
    old_product_id=LONG,
    old_customer_id=LONG,
    quantity=LONG,
    app=TEXT,
    price=MONEY,
    old_price=MONEY,
    **_PERSON_COLUMNS,
)
CHECKOUT_ROWS = declare_table(
    "checkout_rows",
    ["entry_id"],
    entry_id=LONG,
    txn_id=LONG,
    entered_at=TIME,
    entity=TEXT,
    **_ID_COLUMNS,
    quantity=LONG,
    **_PERSON_COLUMNS,
)
# Lines of new orders that are pending review before being booked.
REVIEW_LINES = declare_table(
    "review_lines",
    list(LINES.key),
    order_id=LONG,
    product_id=LONG,
    quantity=LONG,
    unit_price=MONEY,
)

# Maps each value of an ``entity`` column to its table.
ENTITIES = {"product": PRODUCTS, "customer": CUSTOMERS, "order": ORDERS, "line": LINES}
# Point-of-sale (POS) terminals can't create products.
SALE_ENTITIES = ("customer", "order", "line")


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child`` to ``parent`` through a column with the same name as the parent's primary key."""

    name: str
    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key[0]


FOREIGN_KEYS = (
    ForeignKey("customer_zip", CUSTOMERS, ZIPS),
    ForeignKey("order_customer", ORDERS, CUSTOMERS),
    ForeignKey("line_order", LINES, ORDERS),
    ForeignKey("line_product", LINES, PRODUCTS),
    ForeignKey("history_product", PRICE_LOG, PRODUCTS),
)

# Maximum string length (in code points) and maximum absolute value that a POS terminal supports for each column.
# Values over these limits are stored without truncation and reported by the integrity checks.
TEXT_WIDTHS = {
    "city": 100,
    "state": 100,
    "first_name": 200,
    "last_name": 200,
    "email": 100,
    "address": 1000,
    "app": 200,
}
NUMBER_LIMITS = {
    "price": Decimal("99.99"),
    "quantity": Decimal("999"),
    "unit_price": Decimal("99.99"),
    "total_price": Decimal("9999.99"),
    "old_price": Decimal("999.99"),
    "new_price": Decimal("999.99"),
}
