"""Models trained on a snapshot's earlier data and applied to the remaining holdout period."""
