"""Distribute this package to the executors, for jobs that run NumPy code in their tasks."""

import io
import threading
import zipfile
from importlib import resources

from pyspark.sql import SparkSession

from kithgraph.storage.scratch import get_application_folder

_PACKAGE_NAME = "kithgraph"
_shipped_applications: set[str] = set()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it is not installed there."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId not in _shipped_applications:
            folder = get_application_folder(spark)
            zip_name = f"{_PACKAGE_NAME}-tasks.zip"
            folder.write_bytes(zip_name, _zip_package())
            sc.addPyFile((folder / zip_name).path)
            _shipped_applications.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        queue = [(_PACKAGE_NAME, resources.files(_PACKAGE_NAME))]
        for archive_path, resource in queue:
            if resource.is_dir():
                queue += [
                    (f"{archive_path}/{child.name}", child)
                    for child in resource.iterdir()
                ]
            elif archive_path.endswith(".py"):
                archive.writestr(archive_path, resource.read_bytes())
    return buffer.getvalue()
