"""Machine learning jobs: valuation, classification, segmentation and matching."""
