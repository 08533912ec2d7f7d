"""Readers of the lake's raw inputs: landed pages, records, listings, run events."""
