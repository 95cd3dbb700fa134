"""Affinity analysis jobs that find related products and related accounts."""
