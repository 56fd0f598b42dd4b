"""Readers and writers for raw tables, CSV files, workbooks and warehouse tables."""
