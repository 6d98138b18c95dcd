"""Reading raw inputs and landed payloads, and writing lake tables."""
