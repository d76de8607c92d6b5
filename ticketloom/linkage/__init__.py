"""Record linkage for cases that exact matching misses: typos, shared names and duplicates."""
