"""Whole jobs composed from the operators, and one entry per query."""
