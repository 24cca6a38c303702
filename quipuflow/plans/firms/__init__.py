"""Clustering and descriptive statistics of listed firms based on their financial ratios."""
