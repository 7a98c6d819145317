"""Model training, scoring and explanation on MLlib."""
