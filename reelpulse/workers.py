"""Distribute this library to the executors so that their Python workers can import it."""

import io
import uuid
import zipfile
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import SparkSession

from reelpulse.storage import new_work_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors, once per application.

    Does nothing if the library was imported from a zip file, since the executors already have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = new_work_folder(spark, "library")
    zip_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    folder.write_note(zip_name, zip_buffer.getvalue())
    sc.addPyFile(quote((folder / zip_name).url, safe="/:@"))
    _shipped_app_ids.add(sc.applicationId)
