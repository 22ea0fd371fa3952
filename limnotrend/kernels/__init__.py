"""Helpers that run inside Spark tasks and process one series or file at a time."""
