"""Numbered snapshots of a Parquet table, for jobs that update a table.

A table folder holds ``v=000001``, ``v=000002``, ... subfolders.  A job writes
the next version in full and Spark's ``_SUCCESS`` marker commits it; readers
take the highest committed version, so a failed write is never seen and a
table can be "updated in place" while older versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            committed = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[len(_PREFIX):]), committed))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:06d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return [v for v, ok in _versions(spark, root) if ok]


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def next_version(spark: SparkSession, root: str) -> int:
    """One past every version folder present, committed or not."""
    versions = _versions(spark, root)
    return (versions[-1][0] if versions else 0) + 1


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(version_path(root, version))


def newest_parts(spark: SparkSession, root: str, versions: list[int]) -> dict[str, str]:
    """Each partition folder's name (``column=value``) with its path in the newest of ``versions`` that has it.

    For tables whose versions hold only the partitions they changed.
    """
    newest = {}
    for version in sorted(versions):
        fs, folder = _fs(spark, version_path(root, version))
        for status in fs.listStatus(folder):
            if status.isDirectory():
                newest[status.getPath().getName()] = status.getPath().toString()
    return newest


def remove_version(spark: SparkSession, root: str, version: int) -> None:
    """Delete a version; only for versions that the caller wrote itself and nobody reads any more."""
    fs, folder = _fs(spark, version_path(root, version))
    fs.delete(folder, True)


def write_next(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; return its number.

    Each version is a new folder, so ``df`` may be computed from the current
    version: that version stays intact while it is read, and an interrupted
    write leaves only an uncommitted folder that readers skip.
    """
    version = next_version(df.sparkSession, root)
    df.write.mode("error").parquet(version_path(root, version))
    return version
