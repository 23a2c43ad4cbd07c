"""Makes Python code used inside tasks travel with the task.

Executors need not have this package installed; functions used by UDFs and
``mapInPandas`` are pickled by value so that the task carries their code.
"""

from __future__ import annotations

import sys


def by_value(module_name: str) -> None:
    """Pickles the functions of ``module_name`` by value when Spark ships them to tasks."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[module_name])
    except (ImportError, ValueError, AttributeError, KeyError):
        pass
