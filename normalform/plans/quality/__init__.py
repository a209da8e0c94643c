"""Data quality across datasets: constraint checks, exact profiles and approximate statistics."""
