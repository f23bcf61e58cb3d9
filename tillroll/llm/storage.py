"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillroll.session import require_shared_dir


def stored(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a frame once and read it back: this cuts lineage, and a lost executor takes no rows along."""
    spark = frame.sparkSession
    path = f"{require_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
