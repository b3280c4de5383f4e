"""Topic models and topic quality diagnostics."""
