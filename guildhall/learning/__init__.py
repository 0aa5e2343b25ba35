"""Small ML models trained on warehouse data. Each result includes the data to evaluate its model."""
