"""Shared test helpers: result comparisons, synthetic inputs and brute-force reference implementations."""
