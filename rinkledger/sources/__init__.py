"""Schemas and batch, streaming and CSV readers for the input tables."""
