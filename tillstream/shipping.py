"""Distribute this package to the executors so their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from tillstream.storage import StoragePath, create_scratch_dir

_SHIPPED_CONTEXTS = WeakSet()
_LOCK = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors via the shared scratch directory, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _LOCK:
        if sc not in _SHIPPED_CONTEXTS and package_dir.is_dir():
            zip_path = f"{create_scratch_dir(spark)}/{package_dir.name}-source.zip"
            StoragePath(spark, zip_path).write_bytes(_zip_package(package_dir))
            sc.addPyFile(zip_path)
            _SHIPPED_CONTEXTS.add(sc)
