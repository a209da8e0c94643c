"""Atomic writers for table sets and SQL load scripts."""
