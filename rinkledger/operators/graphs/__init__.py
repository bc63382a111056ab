"""Iterative Spark graph algorithms that process any number of graphs at once.

Each takes edges with `source` and `target` columns. The `by` columns identify the graph and must be non-null.
The result has one row per graph and `node`. The edges are scanned repeatedly, so materialize them first.
"""

MAX_ITERATIONS = 10_000


class ConvergenceError(RuntimeError):
    """Raised when an algorithm reaches its iteration limit before converging."""
