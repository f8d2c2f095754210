"""Data sources and storage: the source manifest, CSV readers and versioned tables."""
