"""Point-in-time features and feature matrices for model training."""
