"""What a dimension row looked like at any past time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.schemas import STAR_SCHEMAS
from orderstar.sources.tables import read_source

ADDRESS_COLUMNS = {
    "address_line_1": "counterparty_legal_address_line_1",
    "address_line_2": "counterparty_legal_address_line_2",
    "district": "counterparty_legal_district",
    "city": "counterparty_legal_city",
    "postal_code": "counterparty_legal_postal_code",
    "country": "counterparty_legal_country",
    "phone": "counterparty_legal_phone_number",
}


def version_periods(df: DataFrame, key: str) -> DataFrame:
    """Every version of a raw table once, with ``since`` and ``until`` (null for the newest) around its validity."""
    versions = df.dropDuplicates([key, "last_updated"])
    later = F.lead("last_updated").over(Window.partitionBy(key).orderBy("last_updated"))
    return versions.select("*", F.col("last_updated").alias("since"), later.alias("until"))


def counterparty_periods(counterparty: DataFrame, address: DataFrame) -> DataFrame:
    """One row per counterparty and unbroken period in which its dimension row stays the same.

    Versions of counterparties meet the versions of their legal address that
    were valid at the same time. Before its first version an address is
    unknown, which counts as a version of nulls. Periods that follow each other
    with equal columns are then joined into one.
    """
    c = version_periods(counterparty, "counterparty_id")
    a = version_periods(address, "address_id").select(
        "address_id", *[F.col(k).alias(v) for k, v in ADDRESS_COLUMNS.items()],
        F.col("since").alias("known_since"), F.col("until").alias("known_until"))
    unknown = address.groupBy("address_id").agg(F.min("last_updated").alias("known_until"))
    a = a.unionByName(unknown, allowMissingColumns=True)
    together = (
        (c["legal_address_id"] == a["address_id"])
        & (c["until"].isNull() | a["known_since"].isNull() | (a["known_since"] < c["until"]))
        & (a["known_until"].isNull() | (a["known_until"] > c["since"]))
    )
    columns = STAR_SCHEMAS["dim_counterparty"].fieldNames()
    states = c.join(a, together, "left").select(
        *columns, F.greatest("since", "known_since").alias("valid_from"), F.struct(*columns).alias("state"))
    in_time = Window.partitionBy("counterparty_id").orderBy("valid_from")
    same = F.col("state").eqNullSafe(F.lag("state").over(in_time))
    return states.withColumn("same", same).where(~F.col("same")).select(
        *columns, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def counterparty_history(spark: SparkSession, root: str) -> DataFrame:
    """Name and legal address of every counterparty through time, one row per period."""
    return counterparty_periods(read_source(spark, root, "counterparty"), read_source(spark, root, "address"))
