"""Quarantine rows that fail the quality rules, so they can be investigated."""

from pyspark.sql import DataFrame

from farehouse.operators.conform import nans_to_nulls
from farehouse.operators.rules import (
    DEFAULT_RULES,
    QualityRules,
    filter_valid_trips,
    rejected_trips,
)
from farehouse.runtime import run_concurrently
from farehouse.sources.tables import Load
from farehouse.sources.warehouse import Warehouse

ACCEPTED_TABLE = "screened.accepted_trips"
QUARANTINE_TABLE = "screened.rejected_trips"


def screen_trips(
    warehouse: Warehouse, raw: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Write each raw row to the accepted or quarantine table; return rejected rows with reasons."""
    outputs = {
        ACCEPTED_TABLE: filter_valid_trips(raw, rules),
        QUARANTINE_TABLE: rejected_trips(raw, rules),
    }

    def stage_table(table_name: str) -> Load:
        return warehouse.table(table_name).stage(nans_to_nulls(outputs[table_name]))

    for load in list(run_concurrently(warehouse.spark, stage_table, outputs)):
        load.table.publish(load, replacing_all=True)
    return warehouse.table(QUARANTINE_TABLE).read()
