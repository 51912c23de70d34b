"""Training and inference for the MLlib models."""
