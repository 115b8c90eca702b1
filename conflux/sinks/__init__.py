"""Sinks: write a DataFrame to files, databases or catalog tables."""

from conflux.sinks.writers import normalise_sinks, read_back, write_sink, write_sinks

__all__ = ["normalise_sinks", "read_back", "write_sink", "write_sinks"]
