"""Readers and writers: landed tables, CSV folders and versioned tables."""
