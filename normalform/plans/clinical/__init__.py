"""Normalization of a wide ICU table into dimensions, a fact table and long-format measurements."""
