"""Path utilities for Hadoop-compatible file systems, and scratch storage shared by all executors."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"


class StoragePath:
    """A file or directory accessed through the Hadoop FileSystem API. Use for metadata only, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def contents(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def size_in_bytes(self) -> int:
        return self.contents()[1]

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        )

    def make_dir(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        if not self._fs.rename(self._path, StoragePath(self._spark, path)._path):
            raise OSError(f"cannot move {self._path} to {path}")

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete a directory recursively. Only use on directories that the caller created during this run."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)


def shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillstream-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    path = f"{shared_dir(spark)}/tillstream-{uuid.uuid4().hex}"
    scratch_dir = StoragePath(spark, path)
    scratch_dir.make_dir()
    scratch_dir.remove_on_exit()
    return path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back. An existing table is never overwritten."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but in columnar format, which is faster for rereading large datasets."""
    return save_table(df, f"{create_scratch_dir(df.sparkSession)}/staged")
