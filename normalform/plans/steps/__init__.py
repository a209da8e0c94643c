"""Individual job steps, each run in isolation on a full table so its output can be inspected."""
