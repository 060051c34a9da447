"""Spark ML models trained on analysed disturbances."""
