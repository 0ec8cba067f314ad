"""Shipping task code to Python workers.

Functions that run inside tasks (`mapInArrow`, `applyInPandas`) are pickled by value, so
executors need not have this package installed or on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
