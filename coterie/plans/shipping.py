"""Distribution of this package to the cluster's Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from coterie import files
from coterie.plans.scratch import new_shared_path

PACKAGE_DIR = Path(files.__file__).parent

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in PACKAGE_DIR.rglob("*.py"):
                name = source.relative_to(PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        path = f"{new_shared_path(spark, 'code')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
