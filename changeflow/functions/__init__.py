"""Column-level building blocks: change tests, lineage, JSON envelopes, flags."""
