"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierfill.sources.location import Location, TemporaryFolder

# A Spark local property, so that concurrent steps inherit the scope of their parent thread.
_SCOPE_PROPERTY = "tierfill.scratchScope"

_folders_by_application: dict[str, str] = {}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access.

    Data written there is deleted when the enclosing :func:`scratch_scope` or the application ends.
    """
    return f"{_get_current_folder(spark)}/{label}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder with the lifetime of a :func:`new_scratch_path`, unless removed earlier."""
    return TemporaryFolder(Location(spark, _get_current_folder(spark)), label)


def materialize(
    rows: DataFrame, divided_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch Parquet table and reading it back.

    Unlike a cache, the table survives executor loss. It also truncates the lineage and gives the
    planner accurate size statistics, so it is broadcast exactly when it is small enough. The table
    is partitioned by the ``divided_by`` columns, which enables partition pruning. Large tables may
    benefit from a stronger ``compression`` codec than the session default.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=list(divided_by), compression=compression)
    materialized = spark.read.schema(rows.schema).parquet(path)
    return materialized.select(*rows.columns) if divided_by else materialized


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free a block's scratch space on exit, for long-running applications that repeat a job.

    DataFrames that read from that space must not be used after the block.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = create_scratch_folder(spark, "scope")
    sc.setLocalProperty(_SCOPE_PROPERTY, str(folder))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        folder.remove()


def _get_current_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.applicationId not in _folders_by_application:
        folder = TemporaryFolder(Location(spark, _get_shared_folder(spark)), "tierfill")
        _folders_by_application[sc.applicationId] = str(folder)
    return (
        sc.getLocalProperty(_SCOPE_PROPERTY)
        or _folders_by_application[sc.applicationId]
    )


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierfill-"))
    return sc.getCheckpointDir()
