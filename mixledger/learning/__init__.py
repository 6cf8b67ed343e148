"""Machine learning models trained on the catalog. Each uses a holdout set for evaluation."""
