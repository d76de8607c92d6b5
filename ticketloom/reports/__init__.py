"""Small reporting jobs that list and aggregate data directly from the source tables."""
