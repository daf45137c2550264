"""Two batch jobs that compute line prices and order totals. Neither overwrites an existing unit price."""

from tillwright.operators import totals
from tillwright.schemas import LINES, ORDERS
from tillwright.sources.warehouse import Snapshot, Warehouse


def calculate_totals(warehouse: Warehouse) -> Snapshot:
    """Backfill missing unit prices, recompute all line totals, and update the totals of orders that have lines."""
    with warehouse.next_version() as draft:
        shop = draft.shop()
        priced_lines = totals.backfill_unit_prices(shop.lines, shop.products)
        lines = draft.replace(LINES, totals.recompute_line_totals(priced_lines))
        draft.replace(ORDERS, totals.update_order_totals(shop.orders, lines))
    return warehouse.current()


def fill_missing_totals(warehouse: Warehouse) -> Snapshot:
    """Backfill only the missing line prices and totals, and reset the totals of all orders."""
    with warehouse.next_version() as draft:
        shop = draft.shop()
        lines = draft.replace(
            LINES, totals.fill_missing_line_amounts(shop.lines, shop.products)
        )
        draft.replace(ORDERS, totals.reset_order_totals(shop.orders, lines))
    return warehouse.current()
