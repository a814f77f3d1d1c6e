"""Sales metrics, data profiles and audits for the feeds and the unified tables."""
