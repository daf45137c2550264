"""Row-by-row reference implementation of the business rules in plain Python: slow, but easy to verify."""

from decimal import Decimal
from itertools import groupby

from tests.support import sort_rows
from tillwright.schemas import CUSTOMERS, ENTITIES, LINES, ORDERS, PRODUCTS, ZIPS, Table


class PlainShop:
    def __init__(self, tables: dict[Table, list[dict]]):
        self.tables = {
            table: {get_row_key(table, row): dict(row) for row in tables[table]}
            for table in (ZIPS, *ENTITIES.values())
        }

    def rows(self, table: Table) -> list[tuple]:
        return sort_rows(
            tuple(row.get(column) for column in table.columns)
            for row in self.tables[table].values()
        )

    def priced(self, line: dict) -> dict:
        price = self.tables[PRODUCTS].get((line["product_id"],), {}).get("price")
        total = None if None in (price, line["quantity"]) else price * line["quantity"]
        return line | dict(unit_price=price, total_price=total)

    def line_totals(self) -> dict[int, Decimal | None]:
        totals = {}
        for (order_id, _), line in self.tables[LINES].items():
            amounts = [
                amount
                for amount in (totals.get(order_id), line.get("total_price"))
                if amount is not None
            ]
            totals[order_id] = sum(amounts) if amounts else None
        return totals

    def apply(self, changes: list[dict]) -> "PlainShop":
        previous_totals = {
            order_id: order["total_price"]
            for (order_id,), order in self.tables[ORDERS].items()
        }
        affected_order_ids = set()
        for _, change in sorted({change["seq"]: change for change in changes}.items()):
            table = ENTITIES.get(change["entity"])
            op = change["op"]
            if (
                table is None
                or op not in ("I", "U", "D")
                or None in get_row_key(table, change)
            ):
                continue
            if op != "I":
                self.tables[table].pop(
                    get_row_key(table, change, "old_" if op == "U" else ""), None
                )
            if op != "D":
                self.tables[table][get_row_key(table, change)] = (
                    self.priced(change) if table == LINES else dict(change)
                )
            if table == LINES:
                affected_order_ids |= {
                    change["order_id"],
                    change["old_order_id"] if op == "U" else None,
                }
        recomputed_totals = self.line_totals()
        for (order_id,), order in self.tables[ORDERS].items():
            order["total_price"] = (
                recomputed_totals.get(order_id, Decimal(0))
                if order_id in affected_order_ids
                else previous_totals.get(order_id)
            )
        return self

    def admit(self, entries: list[dict], txn_column: str = "txn_id") -> list[tuple]:
        """Insert each sale atomically, pricing its lines. Return (entry_id, first_failed_entry, reason) per entry."""
        results = []
        for _, group in groupby(
            sorted(entries, key=lambda e: (e[txn_column], e["entry_id"])),
            key=lambda e: e[txn_column],
        ):
            txn_entries, inserted_keys, failure = list(group), [], (None, None)
            for entry in txn_entries:
                if reason := self._objection(entry):
                    failure = (entry["entry_id"], reason)
                    for table, key in inserted_keys:
                        del self.tables[table][key]
                    break
                table = ENTITIES[entry["entity"]]
                self.tables[table][get_row_key(table, entry)] = (
                    self.priced(entry) if table == LINES else dict(entry)
                )
                inserted_keys.append((table, get_row_key(table, entry)))
            results += [(entry["entry_id"], *failure) for entry in txn_entries]
        return sort_rows(results)

    def judge(self, changes: list[dict], price_log: list[dict]) -> dict[int, str]:
        """Apply changes subject to key constraints and return each seq's status. Prices and totals are not computed."""
        logged_product_ids = {row["product_id"] for row in price_log}
        statuses = {}
        for seq, change in sorted(
            {change["seq"]: change for change in changes}.items()
        ):
            table, op = ENTITIES.get(change["entity"]), change["op"]
            if (
                table is None
                or op not in ("I", "U", "D")
                or None in get_row_key(table, change)
            ):
                statuses[seq] = "malformed"
                continue
            rows = self.tables[table]
            key = get_row_key(table, change)
            old_key = get_row_key(table, change, "old_") if op == "U" else key
            prices = {change["price"], change["old_price"]} - {None}
            repriced_product_ids = (
                set(old_key)
                if table == PRODUCTS and op == "U" and len(prices) == 2
                else set()
            )
            parent_tables = {
                CUSTOMERS: [ZIPS],
                ORDERS: [CUSTOMERS],
                LINES: [ORDERS, PRODUCTS],
            }.get(table, [])
            child_rows = self.tables.get(
                {CUSTOMERS: ORDERS, ORDERS: LINES, PRODUCTS: LINES}.get(table), {}
            ).values()
            if op != "I" and old_key not in rows:
                statuses[seq] = "missing_row"
            elif (op == "I" or key != old_key) and key in rows:
                statuses[seq] = "duplicate_key"
            elif op != "D" and any(
                get_row_key(p, change) not in {(None,), *self.tables[p]}
                for p in parent_tables
            ):
                statuses[seq] = "missing_parent"
            elif (op == "D" or key != old_key) and (
                any(get_row_key(table, child) == old_key for child in child_rows)
                or (
                    table == PRODUCTS
                    and old_key[0] in logged_product_ids | repriced_product_ids
                )
            ):
                statuses[seq] = "restricted"
            else:
                statuses[seq], logged_product_ids = (
                    "admitted",
                    logged_product_ids | repriced_product_ids,
                )
                rows.pop(old_key, None)
                if op != "D":
                    rows[key] = change
        return statuses

    def _objection(self, entry: dict) -> str | None:
        parent_tables = {
            "customer": [ZIPS],
            "order": [CUSTOMERS],
            "line": [ORDERS, PRODUCTS],
        }.get(entry["entity"])
        if parent_tables is None:
            return "bad_entity"
        table = ENTITIES[entry["entity"]]
        if None in get_row_key(table, entry):
            return "null_key"
        if get_row_key(table, entry) in self.tables[table]:
            return "duplicate_key"
        if any(
            get_row_key(p, entry) != (None,)
            and get_row_key(p, entry) not in self.tables[p]
            for p in parent_tables
        ):
            return "missing_parent"
        return None

    def report(self) -> list[tuple]:
        names_by_product = {
            product_id: set() for (product_id,) in self.tables[PRODUCTS]
        }
        for order_id, product_id in self.tables[LINES]:
            customer_id = self.tables[ORDERS].get((order_id,), {}).get("customer_id")
            buyer = self.tables[CUSTOMERS].get((customer_id,), {})
            name = (buyer.get("last_name"), buyer.get("first_name"))
            if product_id in names_by_product and None not in name:
                names_by_product[product_id].add(name)
        buyer_lists = {
            p: ",".join(
                dict.fromkeys(f"{first} {last}" for last, first in sorted(names))
            )
            for p, names in names_by_product.items()
        }
        return sort_rows(
            (product["app"], p, buyer_lists[p] or None)
            for (p,), product in self.tables[PRODUCTS].items()
        )


def get_row_key(table: Table, row: dict, prefix: str = "") -> tuple:
    return tuple(row[prefix + column] for column in table.key)
