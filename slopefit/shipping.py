"""Make this package importable by Python workers.

Pandas UDFs and ``mapInPandas`` functions are unpickled on the executors,
which must be able to import :mod:`slopefit`. When the package is not
installed on the cluster, it is zipped once per application and added with
``SparkContext.addPyFile``, as ``--py-files`` would.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="slopefit-pyfiles-")
    archive = os.path.join(folder, "slopefit.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _shipped.add(key)
