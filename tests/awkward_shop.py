"""Random test tables with low-cardinality ids and values, so that collisions of every kind are frequent.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import named
from tillwright.schemas import (
    CHANGE_LOG,
    CHECKOUT_ROWS,
    CUSTOMERS,
    LINES,
    ORDERS,
    PRICE_LOG,
    PRODUCTS,
    REVIEW_LINES,
    ZIPS,
    Table,
)
from tillwright.sources.feeds import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED, UNIT_FEED

# "Ann Lee" + "Ray" renders like "Ann" + "Lee Ray". The last two surnames sort differently in UTF-16 and by code point.
FIRST_NAMES = [
    None,
    "",
    "Ann",
    "Ann",
    "ann",
    " Ann ",
    "Ann\t",
    "Ann Lee",
    "Anne",
    "Ilvena",
    "Ørvesk",
    'A,"B"\\',
]
LAST_NAMES = [
    None,
    "",
    "Ray",
    "Ray",
    "RAY",
    "Lee Ray",
    "Rey",
    "Dravock-Dravock",
    "x" * 201,
    "Ｒａｙ",
    "𠮷ay",
]
APPS = [
    None,
    "",
    "Map",
    "map",
    "Velmora",
    "Velmora Notes",
    "Velmora Notes ",
    '[a,"b"\\😀]',
    "\n",
    "y" * 201,
]
PRICES = [
    None,
    *map(
        Decimal,
        ["0.00", "0.99", "0.99", "2.50", "-1.00", "99.99", "100.00", "12345.67"],
    ),
]
QUANTITIES = [None, 0, -2, 1, 1, 1, 2, 3, 999, 1000]
PRICE_TEXTS = [
    "$1.99",
    " $ 2 ",
    "-$0.005",
    "3.994$",
    "$$100",
    "1.",
    ".5",
    "1e2",
    "+1",
    "١",
    "9" * 16,
    "$",
    "",
    "\\N",
]
DATE_TEXTS = ["1/2/1990", "02/29/2000", "10/10/1582", "1/1/0001"]
DATE_TEXTS += ["2/29/1900", "1/1/0000", "13/1/1990", "1/2/90", "", "x"]
START_TIME = datetime(2025, 1, 1)


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    rng = random.Random(seed)

    def random_id(count: int, null_rate: float = 0.04) -> int | None:
        """Return a skewed, nullable id: 1 about a third of the time, and occasionally one with no matching row."""
        return (
            None
            if rng.random() < null_rate
            else 1 if rng.random() < 1 / 3 else rng.randint(-1, count + 2)
        )

    def random_keys() -> dict:
        return dict(
            order_id=random_id(90), product_id=random_id(14), customer_id=random_id(40)
        )

    def random_customer() -> dict:
        return dict(
            first_name=rng.choice(FIRST_NAMES),
            last_name=rng.choice(LAST_NAMES),
            email=rng.choice(
                [
                    None,
                    " ",
                    f" M{rng.randint(1, 9)}@example.com",
                    f"m{rng.randint(1, 30)}@example.com",
                ]
            ),
            address=rng.choice([None, "1 Oak St", "z" * 1001]),
            birth_date=rng.choice([None, date(1, 1, 1), *[date(1990, 1, 2)] * 4]),
            zip=rng.choice([None, 1, 1, 1, 1, 2, 3, 4, 9]),
        )

    def random_change(seq: int) -> dict:
        new_keys = random_keys()
        other_keys = random_keys()
        arrived_at = START_TIME + timedelta(minutes=seq)
        return dict(
            seq=seq,
            txn_id=seq,
            change_time=rng.choice(
                [
                    None,
                    *(arrived_at - timedelta(seconds=s) for s in (0, 600, 601, 9000)),
                ]
            ),
            arrived_at=arrived_at,
            entity=rng.choice(
                ["line"] * 8
                + ["order"] * 4
                + ["product"] * 4
                + ["customer"] * 3
                + ["Line"]
            ),
            op=rng.choice("IIIUUUUDDR"),
            **new_keys,
            **{
                f"old_{name}": rng.choice(
                    [new_keys[name], new_keys[name], other_keys[name]]
                )
                for name in new_keys
            },
            quantity=rng.choice(QUANTITIES),
            app=rng.choice(APPS),
            price=rng.choice(PRICES),
            old_price=rng.choice(PRICES),
            **random_customer(),
        )

    def random_checkout_entry(entry_id: int) -> dict:
        return random_customer() | dict(
            entry_id=entry_id,
            # Transactions interleave, so txn_id order differs from entry_id order.
            txn_id=entry_id // 2 + rng.randint(-2, 2),
            entered_at=START_TIME,
            entity=rng.choice(
                ["customer"] * 8 + ["order"] * 10 + ["line"] * 14 + ["product"]
            ),
            order_id=rng.choice(
                [random_id(90), *[200 + entry_id // 6 - rng.randint(0, 4)] * 3]
            ),
            product_id=random_id(14, 0.01),
            customer_id=rng.choice(
                [random_id(40), *[200 + entry_id // 8 - rng.randint(0, 3)] * 3]
            ),
            quantity=rng.choice(QUANTITIES),
        )

    def random_raw_id(count: int) -> str:
        number = random_id(count, 0)
        return rng.choice(
            [str(number)] * 20
            + [f"00{number}", f" {number}", "", "\\N", "id", "1" * 19, "１"]
        )

    def generate_feed(count: int, make_fields) -> list[tuple]:
        endings = [""] * 12 + ["\r"] * 6 + ["\r\r", ","]
        lines = [
            "" if rng.random() < 0.03 else ",".join(make_fields()) + rng.choice(endings)
            for _ in range(count)
        ]
        return [
            (3 * n, rng.choice(["b.csv", "a.csv", "c.csv"]), line)
            for n, line in enumerate(lines)
        ]

    def random_customer_fields() -> list[str]:
        text_fields = [value or "" for value in list(random_customer().values())[:4]]
        city_state = [
            rng.choice(["Ely"] * 5 + ["ELY", ""]),
            rng.choice(["North"] * 9 + ["s" * 101]),
        ]
        return [
            random_raw_id(60),
            *text_fields,
            *city_state,
            random_raw_id(25),
            rng.choice(DATE_TEXTS),
        ]

    line_keys = sorted({(random_id(90, 0), random_id(12, 0)) for _ in range(1100)})
    changes = [random_change(seq) for seq in rng.sample(range(-50, 2000), 260)]
    changes += rng.sample(changes, 20)
    log_times = [datetime(2024, month, 1) for month in (1, 6, 7, 7, 7, 12)]
    tables = {
        ZIPS: [
            (1, "Ely", "North"),
            (2, "Ely", "South"),
            (3, None, "North"),
            (4, "c" * 101, None),
        ],
        CUSTOMERS: [
            dict(customer_id=n, **random_customer()) for n in range(-1, 41) if n
        ]
        + [dict(customer_id=99, **random_customer())],
        PRODUCTS: [(n, APPS[n % len(APPS)], rng.choice(PRICES)) for n in range(1, 17)],
        ORDERS: [(n, random_id(40), rng.choice(PRICES)) for n in range(1, 100)],
        LINES: [
            (*key, rng.choice(QUANTITIES), rng.choice(PRICES[:4]), rng.choice(PRICES))
            for key in line_keys
        ],
        PRICE_LOG: [
            (
                n,
                random_id(14, 0),
                rng.choice(log_times),
                rng.choice(PRICES),
                rng.choice(PRICES),
            )
            for n in rng.sample(range(1000), 60)
        ],
        CHANGE_LOG: changes,
        CHECKOUT_ROWS: [random_checkout_entry(n) for n in rng.sample(range(400), 280)],
        PRODUCT_FEED.lines: generate_feed(
            120,
            lambda: [
                random_raw_id(60),
                rng.choice(APPS) or "",
                rng.choice(PRICE_TEXTS),
            ],
        ),
        CUSTOMER_FEED.lines: generate_feed(160, random_customer_fields),
        ORDER_FEED.lines: generate_feed(
            200, lambda: [random_raw_id(80), random_raw_id(60)]
        ),
        UNIT_FEED.lines: generate_feed(
            600, lambda: [random_raw_id(80), random_raw_id(60)]
        ),
        REVIEW_LINES: [
            (*key, rng.choice(QUANTITIES), rng.choice(PRICES)) for key in line_keys[::5]
        ],
    }
    return {
        table: [named(table, row) for row in rows] for table, rows in tables.items()
    }
