"""A Spark taxi-trip warehouse that builds an audited star schema and reports from monthly files."""

from farehouse.period import Month, Period
from farehouse.runtime import get_session
from farehouse.sources.warehouse import Warehouse

__all__ = ["Month", "Period", "Warehouse", "get_session"]
