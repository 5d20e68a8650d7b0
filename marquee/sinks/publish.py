"""Versioned table publishing: readers see the old or the new version, never half.

A table lives in a folder with one subfolder per version,
``<table>/v=<sortable time>-<id>/``. A version is complete when Spark's commit
has written its ``_SUCCESS`` marker; the current version is the newest complete
one. A refresh writes a new version and only then becomes visible, so a failed
refresh leaves the previous version readable. Several tables published by one
run share one version name, so a reader can pick a consistent set. Old versions
are kept; retention is left to the operator.

Folder listing goes through the Hadoop FileSystem API of the session, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas

VERSION_PREFIX = "v="


def new_version_name() -> str:
    """A version name that sorts by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def complete_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Names of the complete versions of a table, oldest first."""
    fs, hpath, jvm = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, table_path: str) -> str | None:
    versions = complete_versions(spark, table_path)
    return versions[-1] if versions else None


def check_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select a table's fixed columns in order and type; a missing column is an error."""
    target = schemas.struct_type(ddl)
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for the fixed schema: {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields])


def publish_table(df: DataFrame, table_path: str, version: str | None = None, ddl: str | None = None,
                  sort_within: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_path``; returns the version path.

    With ``ddl`` the fixed column list and types are enforced first. A version
    folder is never replaced: an existing one is an error.
    """
    if ddl is not None:
        df = check_schema(df, ddl)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    target = f"{table_path.rstrip('/')}/{version or new_version_name()}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current(spark: SparkSession, table_path: str, ddl: str | None = None) -> DataFrame:
    """The newest complete version of a table."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no complete version of {table_path}")
    reader = spark.read if ddl is None else spark.read.schema(ddl)
    return reader.parquet(f"{table_path.rstrip('/')}/{version}")


COMMITS = "_commits"


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """A new small file that appears under its name only once it is complete."""
    fs, target, jvm = _fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, target):
        raise FileExistsError(path)


def read_whole(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def folder_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """The values of the ``column=value`` folders right under ``path``."""
    fs, hpath, _ = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return {n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")}


def commit_version(spark: SparkSession, root: str, version: str,
                   parts: dict[str, list[str]] | None = None) -> None:
    """Mark a version of a set of tables as complete.

    ``parts`` names, per table, the folders that make up its version when it is
    the union of several writes (an appended table: its earlier folders plus
    the rows added by this run); other tables are read from their own folder
    of this version.
    """
    write_whole(spark, f"{root.rstrip('/')}/{COMMITS}/{version}", json.dumps({"parts": parts}, sort_keys=True) if parts else "")


def committed_parts(spark: SparkSession, root: str, version: str) -> dict[str, list[str]]:
    """The per-table folder lists recorded by a commit (empty when none)."""
    text = read_whole(spark, f"{root.rstrip('/')}/{COMMITS}/{version}")
    return json.loads(text)["parts"] if text else {}


def read_parts(spark: SparkSession, paths, ddl: str | None = None) -> DataFrame:
    """A table stored as one folder or as the union of several folders."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read if ddl is None else spark.read.schema(ddl)
    return reader.parquet(*paths)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions of a table set whose every table was written, oldest first."""
    fs, hpath, _ = _fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(hpath):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(hpath))
    return sorted(n for n in names if not n.startswith("."))


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   ddls: dict[str, str] | None = None, order: dict[str, list[str]] | None = None,
                   version: str | None = None, parallel: bool = True, commit: bool = True) -> dict[str, str]:
    """Publish several tables under one version name; returns table -> version path.

    The writes are independent Spark jobs; with ``parallel`` they are submitted
    from separate threads so the scheduler can run them side by side. With
    ``commit`` the version is marked complete once every table has committed,
    so readers of the set (``read_committed``) see all old or all new tables.
    """
    version = version or new_version_name()
    ddls = ddls or {}

    def write(name: str) -> str:
        return publish_table(tables[name], f"{root.rstrip('/')}/{name}", version, ddls.get(name),
                             (order or {}).get(name))

    if not parallel or len(tables) < 2:
        written = {name: write(name) for name in tables}
    else:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {name: pool.submit(write, name) for name in tables}
            written = {name: future.result() for name, future in futures.items()}
    if commit:
        commit_version(spark, root, version)
    return written


def committed_folders(spark: SparkSession, root: str, name: str) -> list[str] | None:
    """The folders of a table as of the newest committed version of its set that
    contains it; None when there is none."""
    for version in reversed(committed_versions(spark, root)):
        parts = committed_parts(spark, root, version)
        if name in parts:
            return parts[name]
        path = f"{root.rstrip('/')}/{name}/{version}"
        fs, hpath, jvm = _fs(spark, f"{path}/_SUCCESS")
        if fs.exists(hpath):
            return [path]
    return None


def read_committed(spark: SparkSession, root: str, name: str, ddl: str | None = None) -> DataFrame:
    """A table as of the newest committed version of its set that contains it."""
    folders = committed_folders(spark, root, name)
    if folders is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return read_parts(spark, folders, ddl)


def register_current_views(spark: SparkSession, root: str, names) -> None:
    """Point a temporary view of each name at its newest committed version."""
    for name in names:
        read_committed(spark, root, name).createOrReplaceTempView(name)


def sink_full_refresh(df: DataFrame, table_path: str, ddl: str) -> str:
    """Replace a table: write a complete new version with the fixed schema; the
    previous version stays readable until this one has committed."""
    return publish_table(df, table_path, ddl=ddl)
