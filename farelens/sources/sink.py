"""The report sink: a headed CSV dataset that reads back unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV into the folder ``path``, replacing what it held.

    Column names become the header labels.  NULL is an empty field, an empty text a
    quoted empty field, and text is written exactly (leading and trailing spaces
    kept); no index column is added.  Spark writes one part file per partition.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Read a report folder back by its header.

    ``columns`` maps each output column to ``(header label, Spark type)``.
    """
    raw = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*[F.col(f"`{label}`").cast(t).alias(name) for name, (label, t) in columns.items()])
