"""Prediction and clustering models trained on payment history."""
