"""Preparation of training data: language, deduplication, mixing, tokens, pages and vectors.

Every operator takes DataFrames and returns DataFrames. Modules hold one
operator each; ``queries`` applies them to whole tables. Nothing else in the
library imports this package, and it can be removed without touching the rest.
"""
