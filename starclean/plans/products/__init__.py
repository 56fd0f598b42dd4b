"""Conformed product dimension for the shop, store and order star schemas."""
