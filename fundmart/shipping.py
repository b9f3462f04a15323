"""Shipping the library's executor-side Python code with each task.

A few operators run Python inside tasks (pandas UDFs, grouped maps). When the package is installed on the
executors their functions are found by import; when it is not (an interactive session, a job submitted from a
checkout), registering the module with cloudpickle's by-value mode sends the code inside the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they are sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
