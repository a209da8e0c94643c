"""Deterministic data repair models for imputation, column classification and record linkage."""
