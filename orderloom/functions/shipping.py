"""Ship the library's Python helpers to the executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's code with the tasks that call it, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
