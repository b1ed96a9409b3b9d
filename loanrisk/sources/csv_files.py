"""Single CSV files for people and tools outside Spark, such as report summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import fresh_path

# Text as it is, with quotes doubled inside quotes; NULL is an empty field.
_AS_WRITTEN = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a small result as one plain file with exactly this name, replacing the content
    of an earlier one.  One task writes it, so it is no way to store a large table."""
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    made = Path(fresh_path(spark, "csv"))
    df.coalesce(1).write.options(**_AS_WRITTEN).csv(made.toString())
    source, target = made.getFileSystem(conf), Path(path)
    part = next(s.getPath() for s in source.listStatus(made) if s.getPath().getName().startswith("part-"))
    jvm.org.apache.hadoop.fs.FileUtil.copy(source, part, target.getFileSystem(conf), target, True, True, conf)
    source.delete(made, True)


def read_csv(spark: SparkSession, path: str, fields: T.StructType, first: str | None = None) -> DataFrame:
    """The named fields of a CSV file, found by its header in any order.

    A field that the file lacks, an empty one and one that does not parse are NULL; the
    file's other columns are ignored.  The field called ``first`` is the file's first
    column, whatever its header says.
    """
    # by position: Spark gives other names to columns whose headers repeat
    header = spark.read.options(**{**_AS_WRITTEN, "header": False}).csv(path).first()
    raw = spark.read.options(**_AS_WRITTEN).csv(path)
    named = list(enumerate(header or ()))[first is not None:]
    found = {name: i for i, name in reversed(named)} | ({first: 0} if first else {})
    raw = raw.toDF(*(f"_{i}" for i in range(len(raw.columns))))
    return raw.selectExpr(*(
        f"try_cast(_{found[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`" if f.name in found
        else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields))
