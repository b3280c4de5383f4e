"""Preparing a text corpus for training language models: filtering, deduplicating, mixing and packing."""
