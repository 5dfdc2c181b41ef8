"""Named jobs of the lake: batch and streaming, each over a folder of tables."""

from pinglake.plans import batch, dashboard, streams
from pinglake.plans.tables import Tables

__all__ = ["Tables", "batch", "dashboard", "streams"]
