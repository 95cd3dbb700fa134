"""Clickstream analytics queries."""
