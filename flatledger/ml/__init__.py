"""Training data, the price per square metre model, and model validation."""
