"""Detection and review of candidate duplicates: adverts that may refer to the same home."""
