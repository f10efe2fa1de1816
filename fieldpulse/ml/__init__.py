"""Model frames, splits, metrics, training and scoring."""
