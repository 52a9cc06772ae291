"""Near-duplicate detection for texts and vectors using exact similarity joins and clustering."""
