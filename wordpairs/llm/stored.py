"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordpairs.session import new_work_dir


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the stored rows.

    Later steps read the stored rows instead of repeating the work, and a lost executor
    costs only its running tasks. The folder is new, and the file system removes it when
    the application ends.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, kind)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    df.write.option("compression", "zstd").parquet(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
