"""Operators that turn crawled pages and documents into training data for language models.

This package depends on the rest of the library, and nothing in the rest of the library imports it.
"""
