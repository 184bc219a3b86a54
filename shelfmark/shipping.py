"""Getting the few Python functions that run inside tasks to the workers."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Send a module's functions along with the tasks that use them, so workers need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
