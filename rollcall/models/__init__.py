"""Machine learning jobs: prediction, recommendation, clustering and outlier detection."""
