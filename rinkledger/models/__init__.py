"""Machine learning models that train on historical rows and score the full dataset."""
