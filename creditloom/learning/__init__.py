"""Distributed training for the five model families, and the resulting classifiers."""
