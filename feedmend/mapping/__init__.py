"""Schema inference and column mapping for uploaded files."""
