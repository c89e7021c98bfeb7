"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from opinionflow.sources.storage import shared_folder, write_bytes

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors through the shared folder, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    with _shipping_lock:
        # A package imported from an archive has already been distributed with --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{shared_folder(spark)}/{package_dir.name}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_arrow_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    data_type: DataType | str,
) -> Callable[..., Column]:
    """Create an Arrow UDF that can import this package.

    It is marked nondeterministic so that it runs once per row; Spark copies deterministic UDFs into filters.
    """

    @wraps(function)
    def wrapper(*columns: pa.Array) -> pa.Array:
        result = function(*columns)
        release_memory()
        return result

    ship_package(spark)
    return arrow_udf(wrapper, data_type).asNondeterministic()
