"""Score features by their association with class labels, model errors and other features."""
