"""Merge school records from seven sources into one row per school and compare them with exam scores."""
