"""Snapshot files as ordinary CSV files in a storage folder.

A file's name and time of delivery come from its place: files copied in by
hand keep their name and count as delivered when they were last modified; files
stored under ``stored_name`` carry both in their name, whatever characters the
original name holds. Spark skips names that start with ``_`` or a dot, which a
stored name never does.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import Files

STORED = r"^at=(-?\d+)=(.*)$"


def stored_name(file_name: str, delivered_micros: int) -> str:
    """Name under which a delivery is stored (time in microseconds since 1970)."""
    return f"at={delivered_micros}={quote(file_name, safe='')}"


def store_files(files: DataFrame, folder: str) -> None:
    """Write every delivery (file_name, delivered_at, content) as a file of its own.

    Tasks write their own rows, each file under a hidden name that is then
    renamed, so a repeated task leaves whole files and no second copy.
    """
    Files(files.sparkSession).make_folder(folder)

    def write(rows):
        system, root = FileSystem.from_uri(folder)
        for row in rows:
            hidden = f"{root}/.{uuid.uuid4().hex}.tmp"
            with system.open_output_stream(hidden) as out:
                out.write(row.content)
            system.move(hidden, f"{root}/{stored_name(row.file_name, row.micros)}")

    files.select("file_name", F.unix_micros("delivered_at").alias("micros"), "content").foreachPartition(write)


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, delivered_at and content of every file in the folder; read-only."""
    files = spark.read.format("binaryFile").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    stored = name.rlike(STORED)
    micros = F.regexp_extract(name, STORED, 1).try_cast("bigint")
    return files.select(
        F.when(stored, F.try_url_decode(F.regexp_extract(name, STORED, 2))).otherwise(name).alias("file_name"),
        F.when(stored, F.timestamp_micros(micros)).otherwise(F.col("modificationTime")).alias("delivered_at"),
        "content")
