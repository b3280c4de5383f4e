"""Article and business clustering, and cluster evaluation."""
