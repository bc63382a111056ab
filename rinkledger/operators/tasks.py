"""Serialization support for the few Python functions that run inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_in_tasks(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
