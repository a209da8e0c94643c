"""Readers for denormalized tables, stored tables and incoming CSV files."""
