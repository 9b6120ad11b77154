"""Feature preparation, evaluation metrics, model training and selection."""
