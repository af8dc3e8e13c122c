"""Keeping pair counts, audit totals and collocations current while deliveries arrive as a stream."""
