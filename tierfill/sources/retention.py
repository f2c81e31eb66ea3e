"""Retention policy for old output versions, and the only code path that deletes them.

Retention is opt-in, and a run deletes only versions that it wrote itself. This bounds the storage
used by a long-running publisher, watcher or stream. Versions from earlier runs are only listed,
for an operator or a storage lifecycle rule to clean up.
"""

from pyspark.sql import SparkSession

from tierfill.sources.location import Location

# The number of old versions to keep when a writer does not specify one. If unset, all are kept.
KEEP_VERSIONS_KEY = "spark.tierfill.keepVersions"

_owned_paths: set[str] = set()


def resolve_versions_to_keep(
    spark: SparkSession, keep: int | None = None
) -> int | None:
    """Return ``keep``, falling back to the session config. A ``None`` result means keep all."""
    if keep is None and (setting := spark.conf.get(KEEP_VERSIONS_KEY, None)):
        keep = int(setting)
    if keep is not None and keep < 0:
        raise ValueError("The number of old versions to keep cannot be negative")
    return keep


def mark_as_owned(location: Location) -> Location:
    """Mark ``location`` as owned by this run, which named it and wrote all of its contents."""
    _owned_paths.add(str(location))
    return location


def delete_if_owned(location: Location) -> None:
    """Delete ``location`` only if it was registered with :func:`mark_as_owned`."""
    if str(location) in _owned_paths:
        location.remove()
        _owned_paths.remove(str(location))
