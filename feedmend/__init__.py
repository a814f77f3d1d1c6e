"""Reconcile messy customer, product and order exports into unified tables, and report on them."""

__version__ = "0.1.0"
