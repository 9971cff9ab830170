"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import ordermart

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, as ``--py-files`` would, so
    that they need no copy of their own and none on a shared path."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        package = os.path.dirname(os.path.abspath(ordermart.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), "ordermart")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _sent.add(context.applicationId)
