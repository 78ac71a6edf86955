"""Readers: landed tables, REST pages, delivered CSV / JSON files and JDBC extracts."""
