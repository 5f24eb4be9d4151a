"""Prediction and clustering models trained on historical fleet data."""
