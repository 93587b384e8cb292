"""A peer-to-peer lending warehouse on Apache Spark."""

from loanloom.params import Params
from loanloom.plans.warehouse import Warehouse

__all__ = ["Params", "Warehouse"]
