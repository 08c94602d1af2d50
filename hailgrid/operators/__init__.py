"""Reusable DataFrame operators: tracts, spatial index, scoring, classes and checks."""
