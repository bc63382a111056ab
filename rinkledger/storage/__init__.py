"""Durable storage for results and intermediate data, so jobs can recover from restarts and executor loss."""
