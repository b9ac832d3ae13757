"""Small result tables kept in the shared folder between the steps of an operator."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from edgeforge.plans.warehouse import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read back.

    Unlike a checkpoint, a written table has a known size, so Catalyst itself
    decides whether a later join broadcasts it, and no step is computed twice.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
