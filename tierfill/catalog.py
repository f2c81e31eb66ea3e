"""Registry of all queries that run on a folder of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierfill.plans.allocation import queries as allocation
from tierfill.plans.changes import queries as changes
from tierfill.plans.insight import queries as insight
from tierfill.plans.materials import queries as materials
from tierfill.plans.planning import queries as planning
from tierfill.plans.quality import queries as quality
from tierfill.plans.snapshots import queries as snapshots
from tierfill.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        allocation,
        planning,
        quality,
        snapshots,
        changes,
        materials,
        insight,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
