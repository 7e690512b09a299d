"""Readers and writers for the recommender's inputs and outputs."""
