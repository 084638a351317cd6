"""Operators that turn a web corpus into training data for language models.

Each operator is a DataFrame transformation in its own module. ``jobs`` applies them to a directory
of tables. Nothing else in Starloom depends on this package.
"""
