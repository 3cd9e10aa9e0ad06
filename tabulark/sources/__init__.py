"""Readers and writers for tables, CSV exports, binary image records and model weights."""
