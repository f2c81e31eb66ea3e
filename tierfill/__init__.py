"""Clear-to-build planning and allocation of scarce supply on Apache Spark."""

import sys

from pyspark import cloudpickle

from tierfill.plans.allocation.engine import Allocation
from tierfill.rules import FallbackTier, Lookahead, Recipe
from tierfill.session import build_session
from tierfill.sources.drop_folder import DropFolder
from tierfill.sources.tables import Tables

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Allocation",
    "DropFolder",
    "FallbackTier",
    "Lookahead",
    "Recipe",
    "Tables",
    "build_session",
]
