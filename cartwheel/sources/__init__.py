"""Readers and writers: landed tables, CSV files, catalog tables and JDBC databases."""
