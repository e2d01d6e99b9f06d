"""Statistical and machine learning models, fitted in distributed passes over the full dataset."""
