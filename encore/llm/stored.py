"""Intermediate tables in the folder that all executors share."""

from encore.sources.sinks import stored

__all__ = ["stored"]
