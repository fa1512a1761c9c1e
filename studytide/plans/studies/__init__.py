"""Exploratory engagement analysis: profiling, preprocessing, segmentation and supervised classification."""
