"""Models trained on the loan portfolio, persisted for later scoring and evaluated on held-out data."""
