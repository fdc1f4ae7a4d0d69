"""Readers and writers: input tables, extract CSV, JDBC, catalog, objects."""
