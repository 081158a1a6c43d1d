"""Tables kept as numbered, immutable versions: ``<root>/v=00001``, ``v=00002``, ...

A version is complete once Spark has written its ``_SUCCESS`` marker, so a job
that stops half way leaves an incomplete folder that readers ignore and the
next commit supersedes. Upserts read the current version and write the next one,
which avoids overwriting a path that is being read. Folders are listed through
the Hadoop FileSystem API, so any store Spark can write to works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        fs, root = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    done.append(int(name[2:]))
        return sorted(done)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:05d}"

    def current(self) -> DataFrame | None:
        vs = self.versions()
        return self.spark.read.parquet(self.path(vs[-1])) if vs else None

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return it as read back."""
        vs = self.versions()
        path = self.path((vs[-1] if vs else 0) + 1)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)
