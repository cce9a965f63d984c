"""Spark jobs that turn spreadsheet bookkeeping into a star schema, a price model and charts."""
