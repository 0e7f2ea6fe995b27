"""Denormalized views of the store, with ids resolved to names and codes."""
