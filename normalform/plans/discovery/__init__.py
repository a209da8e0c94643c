"""Schema discovery: infer keys, dependencies and a normalized design from a table's data."""
