"""Sources: turn a source config into a DataFrame."""

from conflux.sources.readers import read_source, read_sources, source_secrets

__all__ = ["read_source", "read_sources", "source_secrets"]
