"""Distribute this library to the executors for steps that run its Python code there."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from eventpipe.scratch import create_scratch_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was already distributed as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(file.endswith(_ARCHIVE) for file in sc.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    zip_location = create_scratch_folder(spark, "code") / _ARCHIVE
    zip_location.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_location.uri())
