"""Spark jobs for an online shop: ingestion, order booking, reporting, graphs, streaming and models."""

from tillhouse.session import build_session
from tillhouse.sources.shop import Shop, open_shop
from tillhouse.sources.store import Store

__all__ = ["Shop", "Store", "build_session", "open_shop"]
