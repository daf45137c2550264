"""Load, validate, report on and incrementally update retail sales data with Spark."""

from tillwright.session import build_session
from tillwright.shop import Shop
from tillwright.sources.warehouse import Warehouse, open_shop

__all__ = ["Shop", "Warehouse", "build_session", "open_shop"]
