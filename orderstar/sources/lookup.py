"""The currency-name lookup, kept by hand as a UTF-8 CSV file with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.schemas import LOOKUP_CSV_HEADER, LOOKUP_SCHEMA


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup with a fixed two-column schema; the header line is skipped.

    No inference, trimming or case change; a quote inside a quoted field is
    written doubled, as spreadsheet tools do.
    """
    return (spark.read.schema(LOOKUP_SCHEMA)
            .option("header", "true")
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path))


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Write the lookup as one CSV file with the header ``CurrencyCode,CurrencyName``."""
    code, name = LOOKUP_CSV_HEADER
    (df.select(F.col("currency_code").alias(code), F.col("currency_name").alias(name))
     .coalesce(1).write.mode("overwrite")
     .option("header", "true").option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
