"""Load, validate and model an online retailer's orders and products on Spark."""

from orderdock.session import build_session, configure
from orderdock.sources.dataset import read_table
from orderdock.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "configure", "read_table"]
