"""Readers for the dataset tables."""
