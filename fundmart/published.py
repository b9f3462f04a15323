"""Groups of Parquet tables that change together.

New contents are always written to new folders. A group's ``published`` table then records, per name, the folder
that holds its contents; readers follow the newest record. Added rows go to a new folder too, and the record then names
both folders in one path. All records of one change go into one file, so they appear
together or not at all, and a job that stops earlier leaves the old contents in place. Folders that no newest record
names are no longer read and can be removed once nothing reads the older contents.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_DDL = "name string, folder string, version bigint"


def new_folder(name: str) -> str:
    """A folder, relative to the group's root, that no earlier write has used."""
    return f"contents/{uuid.uuid4().hex}/{name}"


def _records(spark: SparkSession, root: str) -> list:
    try:
        log = spark.read.schema(RECORD_DDL).parquet(f"{root}/published")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    newest = log.groupBy("name").agg(F.max_by("folder", "version").alias("folder"), F.max("version").alias("version"))
    return newest.collect()


def current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Each published name with the full path of its contents; empty when nothing is published below ``root``."""
    root = root.rstrip("/")
    return {r.name: f"{root}/{r.folder}" for r in _records(spark, root)}


def publish(spark: SparkSession, root: str, folders: Mapping[str, str]) -> None:
    """Make ``folders`` (name to folder relative to ``root``) the contents of their names, all at once."""
    root = root.rstrip("/")
    version = max((r.version for r in _records(spark, root)), default=0) + 1
    records = spark.createDataFrame([(name, folder, version) for name, folder in folders.items()], RECORD_DDL)
    records.coalesce(1).write.mode("append").parquet(f"{root}/published")


def write_and_publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> None:
    """Write every table to a new folder, then publish them together."""
    folders = {name: new_folder(name) for name in tables}
    for name, df in tables.items():
        df.write.parquet(f"{root.rstrip('/')}/{folders[name]}")
    publish(spark, root, folders)


def add_and_publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> None:
    """Write the rows of every table to a new folder, then publish them together as additions to what is there."""
    root = root.rstrip("/")
    old = {record.name: record.folder for record in _records(spark, root)}
    folders = {}
    for name, df in tables.items():
        new = new_folder(name)
        df.write.parquet(f"{root}/{new}")
        folders[name] = _both(old[name], new) if name in old else new
    publish(spark, root, folders)


def _both(folder: str, new: str) -> str:
    """One path for the contents of both folders of a name: ``contents/{first,second}/name``."""
    (top, known, name), (_, added, _) = folder.split("/"), new.split("/")
    return f"{top}/{{{known.strip('{}')},{added}}}/{name}"
