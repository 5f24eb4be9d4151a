"""Normalise the wide export into 17 validated tables."""
