"""Distribute this package to executors so Python workers can import it without installing it."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import TemporaryFolder
from tallyhouse.workspace import shared_folder

_ARCHIVE_NAME = "tallyhouse-sources.zip"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to current and future executors, once per application."""
    with _lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = TemporaryFolder(spark, shared_folder(spark), "sources")
            folder.publish(_ARCHIVE_NAME, _build_source_archive())
            spark.sparkContext.addPyFile(f"{folder.location}/{_ARCHIVE_NAME}")
            _shipped_contexts.add(spark.sparkContext)


def _build_source_archive() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
