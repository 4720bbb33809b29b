"""Cash-flow analytics for many small businesses, built on Apache Spark."""

from tillbook.books import Books, open_books
from tillbook.plans.refresh import Refresh
from tillbook.rules import Rules, ShortageRules
from tillbook.storage.warehouse import Warehouse

__all__ = ["Books", "Refresh", "Rules", "ShortageRules", "Warehouse", "open_books"]
