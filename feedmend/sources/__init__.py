"""Readers for feeds and uploads, and the Parquet warehouse that loads write to."""
