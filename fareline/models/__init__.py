"""Models trained on trip history and evaluated on held-out data."""
