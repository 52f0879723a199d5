"""Readers of the delivered tables and the layered catalog they are written to."""
