"""Preprocessing, training, scoring and explanation for the failure model, plus its text encoders."""
