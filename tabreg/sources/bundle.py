"""Model bundles: preparation state, fitted models and metadata in one folder.

A bundle holds everything scoring needs, fitted on the training table and never on a
scoring batch: cleaning fill values, the level vocabulary, training feature means (used
for features that are missing in a scored row), the point model and, when present, the
interval models. Small state is JSON; models use Spark ML persistence.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession



def write_json(path: str, name: str, obj: dict) -> None:
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(obj),)], "doc string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/{name}")


def read_json(path: str, name: str) -> dict:
    spark = SparkSession.getActiveSession()
    return json.loads(spark.read.text(f"{path}/{name}").first()[0])


def bundle_exists(spark: SparkSession, path: str) -> bool:
    """True when a bundle's metadata has been written at `path`."""
    try:
        spark.read.text(f"{path}/metadata.json").schema
        return True
    except AnalysisException:
        return False
