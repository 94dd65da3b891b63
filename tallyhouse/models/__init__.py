"""Machine learning jobs on warehouse data: segmentation, propensity scoring, attribution and forecasting."""
