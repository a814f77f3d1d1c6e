"""Batch load jobs. Each runs its plans, commits its tables in one transaction and reports row counts."""
