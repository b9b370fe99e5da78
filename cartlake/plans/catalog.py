"""Registry that maps query names to query functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import (
    batch_layer,
    dashboard,
    estimates,
    lake,
    layers,
    models,
    points,
    products,
    shoppers,
    streams,
    views,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        views,
        batch_layer,
        dashboard,
        points,
        lake,
        layers,
        shoppers,
        products,
        streams,
        estimates,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
