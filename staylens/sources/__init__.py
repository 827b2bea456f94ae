"""Readers for the listing tables and CSV import/export."""
