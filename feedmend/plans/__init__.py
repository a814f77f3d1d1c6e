"""Business rules implemented as DataFrame transformations. They do not write to tables."""
