"""Machine learning models and data mining jobs based on positions and match results."""
