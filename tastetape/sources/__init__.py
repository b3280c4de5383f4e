"""Readers and writers for input tables, text file formats and persisted tables."""
