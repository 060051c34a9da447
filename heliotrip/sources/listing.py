"""Expose a scan's file listing as a DataFrame, so tasks can process files without building a path list in Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

_FILES_PER_TASK = 256


def list_scan_files(scan: DataFrame) -> DataFrame:
    """Return the `file_name` of every file in a scan, including empty files, formatted like `_metadata.file_path`.

    This distributes Spark's existing listing for the scan, so files that arrived later are excluded from both.
    """
    spark = scan.sparkSession
    scala = scan.sparkSession._jvm.scala
    paths = scala.jdk.CollectionConverters.SeqHasAsJava(
        scala.Predef.genericWrapArray(scan._jdf.inputFiles())
    ).asJava()
    paths_rdd = spark._jsc.parallelize(paths, paths.size() // _FILES_PER_TASK + 1)
    paths_ds = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        regexp_replace("value", r"^([^/]+:)///", "$1/").alias("file_name")
    )


def load_listed_files(reader: DataFrameReader, files_df: DataFrame) -> DataFrame:
    """Load the files listed in the `file_name` column, passing their paths directly to Spark's file index."""
    spark = files_df.sparkSession
    decoded_path = url_decode(replace("file_name", lit("+"), lit("%2B")))
    escaped_paths_df = files_df.select(
        regexp_replace(decoded_path, r"[\\*?\[\]{}]", r"\\$0")
    )
    paths = getattr(escaped_paths_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).collect()
    return DataFrame(reader._jreader.load(paths), spark)
