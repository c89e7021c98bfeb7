"""Temporary tables on shared storage, for operators whose intermediate results are as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from opinionflow.session import session_settings
from opinionflow.sources.storage import output_folder

# A single row can be several megabytes, so check the row group size starting from the first row.
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
WRITE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


class ScratchTable:
    """A temporary Parquet table holding the union of `dfs`, written sequentially to a new folder.

    Writing truncates the lineage, so each DataFrame's shuffle files are released as soon as it is written.
    The table is deleted by `remove`, on leaving a `with` block, or when the application exits.
    """

    def __init__(self, *dfs: DataFrame):
        spark = dfs[0].sparkSession
        path = output_folder(spark, "scratch")
        with session_settings(spark, WRITE_SPARK_CONF):
            for df in dfs:
                df.write.options(**WRITER_OPTIONS).mode("append").parquet(path)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._file_system.deleteOnExit(self._location)
        self.rows = spark.read.schema(dfs[0].schema).parquet(path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back. The table is deleted when the application exits."""
    return ScratchTable(df).rows
