"""Prediction, forecasting and segmentation models trained on the warehouse tables."""
