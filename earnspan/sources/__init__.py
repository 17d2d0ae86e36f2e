"""Read and stage the billing sources, and persist results."""
