"""Readers of the dump: raw files, XML and CSV dump lines, staged tables and SQL views."""
