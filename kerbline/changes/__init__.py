"""Incremental updates to stored tables from corrections, late-arriving rentals and new extracts."""
