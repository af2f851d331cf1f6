"""Predefined queries over a directory of input tables. Each is a function of ``(spark, data_dir)``.

Queries write intermediate tables to a new directory under ``spark.checkpoint.dir``. To keep those tables,
call the underlying job in ``tendershare.plans`` or ``tendershare.streaming`` with your own warehouse.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and name[0] != "_"
        and "data_dir" in inspect.signature(function).parameters
    }
