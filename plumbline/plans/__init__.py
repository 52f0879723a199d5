"""Layered models and the multi-table plans built on them."""
