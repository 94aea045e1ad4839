"""Distribute this package to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from starledger.folders import Location
from starledger.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to all executors, once per application.

    Does nothing if the package was imported from an archive, since it has then already been
    distributed with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    zip_file = (
        Location(spark, create_scratch_folder(spark, "code"))
        / f"{_PACKAGE_DIR.name}-modules.zip"
    )
    zip_file.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_file.path)
    _shipped_contexts.add(sc)
