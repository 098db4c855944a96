"""Jobs that evaluate saved model bundles on completed games."""
