"""Making this package importable in the executors' Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import quotelake

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends the package's modules to all executors, once per application.
    Executors that join later receive them too."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(quotelake.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(), "quotelake-modules.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(root.rglob("*.py")):
            out.write(module, str(module.relative_to(root.parent)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
