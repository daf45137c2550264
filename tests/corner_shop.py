"""A shop dataset small enough to verify by hand. All people and addresses are synthetic test data.

It covers duplicate product names, an unsold product, duplicate customer names, a customer without orders, a customer
without a first name, an order without lines and an order without a customer.
"""

from datetime import date, datetime
from decimal import Decimal as D

from tillwright.schemas import CUSTOMERS, LINES, ORDERS, PRICE_LOG, PRODUCTS, ZIPS

TABLES = {
    ZIPS: [(2108, "Boston", "MA"), (53703, "Madison", "WI")],
    PRODUCTS: [
        (1, "Atlas", D("1.99")),
        (2, "Beacon", D("10.00")),
        (3, "Atlas", D("0.50")),
        (4, "Comet", D("99.99")),
    ],
    CUSTOMERS: [
        (1, "Zoe", "Abel", "zoe@example.com", "1 Oak St", date(1990, 7, 14), 2108),
        (2, "Amy", "Young", "amy@example.com", "2 Elm St", date(1985, 5, 3), 53703),
        (3, "Amy", "Young", "amy2@example.com", "3 Ash St", date(2000, 12, 31), 2108),
        (4, "Bob", "Moss", "bob@example.com", "4 Fir St", date(1970, 1, 1), 53703),
        (5, None, "Nash", "nash@example.com", "5 Yew St", date(1996, 2, 29), 2108),
    ],
    ORDERS: [
        (10, 1, D("13.98")),
        (11, 2, D("1.99")),
        (12, 3, D("2.49")),
        (13, 1, None),
        (14, 5, D("10.00")),
        (15, None, D("0.50")),
    ],
    LINES: [
        (10, 1, 2, D("1.99"), D("3.98")),
        (10, 2, 1, D("10.00"), D("10.00")),
        (11, 1, 1, D("1.99"), D("1.99")),
        (12, 1, 1, D("1.99"), D("1.99")),
        (12, 3, 1, D("0.50"), D("0.50")),
        (14, 2, 1, D("10.00"), D("10.00")),
        (15, 3, 1, D("0.50"), D("0.50")),
    ],
    PRICE_LOG: [],
}

BUYERS = [(1, "Zoe Abel,Amy Young"), (2, "Zoe Abel"), (3, "Amy Young"), (4, None)]

# The same dataset as CSV feeds.
CSV_FILES = {
    "feed_products.csv": "id,app,price\n1,Atlas,$1.99\n2,Beacon,$10.00\n3,Atlas,$0.50\n4,Comet,$99.99\n",
    "feed_customers.csv": (
        "id,firstName,lastName,email,address,city,state,zip,birthDate\r\n"
        "1,Zoe,Abel,zoe@example.com,1 Oak St,Boston,MA,02108,07/14/1990\r\n"
        "2,Amy,Young,amy@example.com,2 Elm St,Madison,WI,53703,5/3/1985\r\n"
        "3,Amy,Young,amy2@example.com,3 Ash St,Boston,MA,02108,12/31/2000\r\n"
        "4,Bob,Moss,bob@example.com,4 Fir St,Madison,WI,53703,01/01/1970\r\n"
        "5,\\N,Nash,nash@example.com,5 Yew St,Boston,MA,02108,02/29/1996\r\n"
    ),
    "feed_orders.csv": "10,1\n11,2\n12,3\n13,1\n14,5\n15,\\N\n",
    "feed_units/monday.csv": "10,1\n10,2\n11,1\n12,1\n",
    "feed_units/tuesday.csv": "10,1\n12,3\n14,2\n15,3",
}


def make_change(seq: int, entity: str, op: str, **values) -> dict:
    """Build a change log row. For updates, the old key defaults to the new key."""
    old_key = {
        f"old_{name}": value
        for name, value in values.items()
        if op == "U" and name.endswith("_id")
    }
    return (
        dict(seq=seq, txn_id=seq, arrived_at=datetime(2025, 1, 1), entity=entity, op=op)
        | old_key
        | values
    )


def make_checkout_entries(*transactions: list[tuple]) -> list[dict]:
    """Build checkout rows from lists of ("customer", id, zip), ("order", id, customer), ("line", order, product)."""
    columns = dict(
        customer=("customer_id", "zip"),
        order=("order_id", "customer_id"),
        line=("order_id", "product_id"),
    )
    rows = []
    for txn_id, transaction in enumerate(transactions, 1):
        for entity, *ids in transaction:
            base_row = dict(
                entry_id=len(rows) + 1,
                txn_id=txn_id,
                entered_at=datetime(2025, 1, 1),
                entity=entity,
            )
            rows.append(base_row | dict(zip(columns.get(entity, ()), ids), quantity=1))
    return rows
