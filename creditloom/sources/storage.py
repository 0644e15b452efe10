"""Shared working folder management and small-file I/O through the Hadoop FileSystem API."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPACT_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_COMMIT_MARKER = "_COMMITTED"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and ensure Spark checkpoints to it.

    On a cluster, configure it with `spark.checkpoint.dir`. Only local sessions fall back to a
    temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="creditloom-")
    checkpoint_dir = sc.getCheckpointDir()
    if not checkpoint_dir or urlparse(folder).path.strip("./") not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


class Workspace:
    """A temporary folder for a job's intermediate tables, deleted when the job ends.

    Use it as a context manager, and `materialize` any DataFrame that must outlive it.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_folder(spark, purpose)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back, so it survives executor loss.

        Unlike a checkpoint, Parquet supports column pruning and has a known size. Spark broadcasts
        the table only if it is small, and otherwise applies skew join handling to hot keys.
        """
        path = self.new_path()
        rows.write.options(**COMPACT_PARQUET).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is on remote storage."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def commit(spark: SparkSession, folder: str) -> None:
    """Write a commit marker to a fully written folder. Readers skip folders without one."""
    write_text(spark, f"{folder}/{_COMMIT_MARKER}", "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def find_last_committed(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Return the path of the last committed subfolder (by name) starting with `prefix`, if any."""
    names = [
        name for name in list_child_names(spark, folder) if name.startswith(prefix)
    ]
    paths = (f"{folder}/{name}" for name in reversed(names))
    return next((path for path in paths if is_committed(spark, path)), None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
