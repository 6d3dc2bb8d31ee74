"""Table storage for the warehouse jobs."""

from quarry.sinks.batches import Batches
from quarry.sinks.tables import Workspace, instant

__all__ = ["Batches", "Workspace", "instant"]
