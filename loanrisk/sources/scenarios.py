"""Supervisory scenarios as they are published: one CSV file for each."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists
from .csv_files import read_csv
from .tables import TABLE_SCHEMAS

SCHEMA = TABLE_SCHEMAS["stress_scenarios"]


def read_scenario_files(spark: SparkSession, files: Sequence[tuple[str, str]]) -> DataFrame:
    """The quarterly macro paths of named files, given as pairs of scenario name and path.

    Columns are found by their header.  A file that does not exist is left out with a
    warning.
    """
    found = []
    for name, path in files:
        if path_exists(spark, path):
            rows = read_csv(spark, path, T.StructType([f for f in SCHEMA if f.name != "scenario"]))
            found.append(rows.select(F.lit(name).alias("scenario"), "*"))
        else:
            warnings.warn(f"scenario {name}: there is no file {path}", stacklevel=2)
    return reduce(DataFrame.unionAll, found, spark.createDataFrame([], SCHEMA))
