"""Operators that turn a text corpus into training data for language models.

Each module contains one operator or its executor-side computation, and ``queries`` applies them to
whole tables. Nothing else in the library imports this package.
"""
