"""Build and maintain the customer-product graph."""
