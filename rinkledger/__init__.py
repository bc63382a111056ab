"""Spark jobs that turn hockey shot logs and game sales records into tables, audits and models."""

__version__ = "0.1.0"
