"""Splitting, preprocessing, resampling and fitting for many classifiers at once."""
