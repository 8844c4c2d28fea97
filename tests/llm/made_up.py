"""Synthetic text and DataFrame helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from farehouse.runtime import create_local_dataframe

SYLLABLES = {
    "ka": "ka ki ku mo na ri shi to wa yo".split(),
    "or": "or grum thak dur zog ush bur nak gash ul".split(),
    "él": "él ae lië thé vi síl mir èn aur ión".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def with_clashing_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns named like an operator's internal columns, plus one that needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in [*column_names.split(), "a.b `c`"]}
    )


def get_python_plan_nodes(df: DataFrame) -> list[str]:
    """Return the physical plan lines for nodes that execute Python."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [
        line
        for line in plan
        if any(keyword in line for keyword in ("Python", "Arrow", "Pandas"))
    ]
