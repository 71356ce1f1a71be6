"""Fitted state (features and weights) and the Spark jobs that train and apply it."""
