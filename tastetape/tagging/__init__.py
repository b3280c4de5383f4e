"""Sequence tagging: parsing annotated passages, training taggers and evaluating predicted spans."""
