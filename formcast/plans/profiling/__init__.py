"""Feature and request profiling."""
