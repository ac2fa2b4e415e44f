"""Models trained on delivery history and evaluated with a time-based train/test split."""
