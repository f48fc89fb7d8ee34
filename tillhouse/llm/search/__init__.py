"""Approximate and exact inner-product search over embeddings."""
