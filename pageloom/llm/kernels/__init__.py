"""Vectorised steps that a task applies to one bounded block of rows."""
