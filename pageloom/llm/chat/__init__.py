"""Render conversations as training text, with the spans a model should be trained to generate."""
