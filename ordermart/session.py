"""Session settings, the shared work folder and small file-system helpers.

Jobs that write (candidates, published snapshots, marts, stream progress)
write under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by every executor, unlike a machine-local temporary folder,
so a lost executor or a restarted job finds everything where it was left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Checkpoints of finished jobs are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ordermart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = current.get() if current.isDefined() else None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/ordermart/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the input tables, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_reader(spark: SparkSession, folder: str, name: str, schema) -> tuple:
    """A stream reader and path for the Parquet table ``<folder>/<name>.parquet``.

    A table stored as a folder of part files is watched directly; a table
    stored as one file is watched through its parent folder, filtered to
    exactly that file name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if Files(spark).is_dir(path):
        return reader, path
    return reader.option("pathGlobFilter", f"{name}.parquet"), folder.rstrip("/")


class Files:
    """Hadoop file-system operations for small markers and folder moves.

    Works for any path Spark can write (local, HDFS, object stores).
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isDirectory())

    def make_folder(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(folder).listStatus(self._path(folder)))

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write one file atomically: to a hidden name, then rename."""
        hidden = path.rsplit("/", 1)
        tmp = f"{hidden[0]}/.{hidden[1]}.{uuid.uuid4().hex}.tmp"
        fs = self._fs(path)
        out = fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(content))
        finally:
            out.close()
        if not fs.rename(self._path(tmp), self._path(path)):
            fs.delete(self._path(tmp), False)
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        fs = self._fs(dst)
        parent = self._path(dst).getParent()
        if parent is not None:
            fs.mkdirs(parent)
        return bool(fs.rename(self._path(src), self._path(dst)))

    def delete(self, path: str) -> None:
        """Delete a file or folder this job created in the same run."""
        self._fs(path).delete(self._path(path), True)
