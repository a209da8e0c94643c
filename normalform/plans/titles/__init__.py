"""Normalize media titles by splitting multivalued columns into catalogs and bridge tables."""
