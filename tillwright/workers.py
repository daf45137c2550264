"""Distribute this package to the Python workers on Spark executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from tillwright.session import apply_runtime_defaults
from tillwright.sources.files import SharedPath
from tillwright.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_application_ids: set[str] = set()
_shipping_lock = Lock()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship the package to all current and future executors, so it doesn't need to be installed on them."""
    sc = apply_runtime_defaults(spark).sparkContext
    with _shipping_lock:
        # If the package isn't a directory, it was imported from an archive that ``--py-files`` already distributed.
        if sc.applicationId in _shipped_application_ids or not _PACKAGE_DIR.is_dir():
            return
        archive = SharedPath(
            spark, f"{create_scratch_folder(spark)}/{_PACKAGE_DIR.name}.zip"
        )
        archive.create(_zip_package_sources())
        sc.addPyFile(archive.absolute())
        _shipped_application_ids.add(sc.applicationId)


def _zip_package_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
