"""Model training and retraining experiments."""
