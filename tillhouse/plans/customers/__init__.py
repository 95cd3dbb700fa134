"""Customer-level queries."""
