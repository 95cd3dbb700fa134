"""Queries on carts, orders, payments and deliveries."""
