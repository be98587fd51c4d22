"""Readers and writers for input tables, CSV sources, feature stores and releases."""
