"""Lets executors run this package's Arrow helpers without having the package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize the module's functions by value instead of by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
