"""File ingestion and export: CSV exports, dealer workbooks and CSV for spreadsheet users."""
