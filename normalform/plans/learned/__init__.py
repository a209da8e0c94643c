"""Data repairs using models trained on the input data.

When labels are available, 20% of the examples are held out from training and flagged `is_test`, so
each result can be evaluated directly from its output.
"""
