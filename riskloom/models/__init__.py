"""Feature preprocessing, model training and scoring."""
