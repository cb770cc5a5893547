"""Readers and writers: raw tables, CSV exports, staging/warehouse tables, JDBC."""
