"""Build version history from change data capture (CDC) feeds and run point-in-time queries against it."""

from pastward.spec import Field, TableSpec

__all__ = ["Field", "TableSpec"]
