"""Models trained on registration data. Rows are aggregated before training."""
