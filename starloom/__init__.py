"""Starloom builds a star schema, marts and reports from flat order extracts on Apache Spark."""

from starloom.errors import DataQualityError
from starloom.sources.warehouse import Warehouse

__all__ = ["DataQualityError", "Warehouse"]
