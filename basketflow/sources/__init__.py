"""Readers and writers: declared-schema table scans, CSV/TSV/JSON landings and published tables."""

from basketflow.sources.tables import read_table, SCHEMAS
