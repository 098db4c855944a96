"""Rolling form features, the training set and its splits."""
