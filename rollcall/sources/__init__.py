"""Declared source schemas, loading, CSV ingestion and table sinks."""

from rollcall.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, conform
from rollcall.sources.loader import Sources, load_sources

__all__ = ["SOURCE_SCHEMAS", "SOURCE_TABLES", "conform", "Sources", "load_sources"]
