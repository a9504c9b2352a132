"""Readers and validators for the input tables."""
