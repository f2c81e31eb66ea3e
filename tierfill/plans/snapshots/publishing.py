"""Publish tables to a drop folder as CSV extracts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.functions.dates import iso_week, parse_date, snapshot_stamp
from tierfill.operators.joins import union_all
from tierfill.session import run_concurrently
from tierfill.sources.extracts import DEMAND, MASTER, SUPPLY, ExtractKind
from tierfill.sources.sinks import write_csv


def publish(
    orders: DataFrame,
    deliveries: DataFrame,
    master: DataFrame,
    folder: str,
    keep: int | None = None,
) -> DataFrame:
    """Publish all three tables in full and return the rows read back, with their file names.

    Snapshots are timestamped with the latest booking time, so republishing the same data overwrites
    them without affecting other snapshots. With no bookings there is no timestamp, so only the
    master is published. ``keep`` limits the previous versions of each file kept in ``_replaced``.
    """
    booking_times = orders.select("booked_at").union(deliveries.select("booked_at"))
    (max_booked_at,) = booking_times.agg(F.max("booked_at")).first()

    def publish_facts(df: DataFrame, kind: ExtractKind) -> DataFrame:
        if max_booked_at is None:
            return _with_date_and_week(df).select(
                F.lit("").alias("file_name"), *kind.schema.names
            )
        return write_snapshot(
            _with_date_and_week(df), folder, kind, snapshot_stamp(max_booked_at), keep
        )

    published = run_concurrently(
        orders.sparkSession,
        partial(publish_facts, orders, DEMAND),
        partial(publish_facts, deliveries, SUPPLY),
        partial(write_snapshot, master, folder, MASTER, keep=keep),
    )
    return union_all(published)


def write_snapshot(
    rows: DataFrame,
    folder: str,
    kind: ExtractKind,
    stamp: str = "",
    keep: int | None = None,
) -> DataFrame:
    """Write one extract with the file name and header for ``kind`` and return the rows read back.

    Extracts cannot distinguish empty strings from nulls, so empty strings are published as null.
    The file only gets its final name once it is fully written.
    """
    file_name = kind.file_name(stamp)
    output_df = (
        rows.select(*kind.schema.names).replace("", None).toDF(*kind.header.split(","))
    )
    written_df = write_csv(output_df, f"{folder}/{file_name}", keep).toDF(
        *kind.schema.names
    )
    return written_df.select(F.lit(file_name).alias("file_name"), "*")


def _with_date_and_week(df: DataFrame) -> DataFrame:
    """Parse ``delivery_date`` and derive its ISO week, falling back to the existing ``week``."""
    parsed_df = df.withColumn("delivery_date", parse_date("delivery_date"))
    return parsed_df.withColumn("week", F.coalesce(iso_week("delivery_date"), "week"))
