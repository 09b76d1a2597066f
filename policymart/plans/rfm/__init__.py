"""Recency, frequency and monetary (RFM) segmentation of persons, and the customer mart."""
