"""Classify ten-day price patterns as rising or falling with a convolutional network."""
