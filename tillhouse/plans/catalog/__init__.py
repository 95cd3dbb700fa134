"""Queries on products, specs and stock."""
