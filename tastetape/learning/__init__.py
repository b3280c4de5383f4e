"""Classifiers, regression models and word embeddings trained as Spark jobs."""
