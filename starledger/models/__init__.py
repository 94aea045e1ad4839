"""Scoring and prediction models trained on ratings."""
