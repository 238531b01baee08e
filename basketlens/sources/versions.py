"""Written tables that are replaced as a whole.

A table is a folder with one sub-folder per version (``data/v=<k>``) and a small
``versions`` table naming the complete ones. A version is recorded only after all its
rows are written, so a run that fails half-way leaves the earlier version in place, and
a reader that began on the earlier version can finish on it.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, nested: bool = False) -> DataFrame:
    """The Parquet table at ``path``, or no rows when nothing was written there yet.

    Only a missing path counts as "nothing yet": any other read error is raised, so a
    storage fault is never taken for a fresh start. ``nested`` also reads all sub-folders.
    """
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", nested).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, table: str) -> int:
    """Number of the last complete version of ``table`` (0 when there is none)."""
    versions = read_or_empty(spark, f"{table}/versions", VERSIONS_SCHEMA, nested=True)
    return versions.agg(F.coalesce(F.max("version"), F.lit(0)).alias("v")).first()["v"]


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The last complete version of ``table``."""
    return spark.read.parquet(f"{table}/data/v={latest_version(spark, table)}")


class TableChanged(RuntimeError):
    """Another writer has begun a version of the table since the one that was read."""


def _claimed(spark: SparkSession, table: str, version: int) -> bool:
    """Reserve a version's number for this run; false if another run has it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/claims/{version}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getUri().getScheme() == "file":
        # For local files ``create`` first looks and then creates, so two runs could both succeed.
        files.mkdirs(path.getParent())
        return spark._jvm.java.io.File(path.toUri().getPath()).createNewFile()
    try:
        files.create(path, False).close()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return True


def replace_table(df: DataFrame, table: str, read_version: int | None = None) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return it read back.

    ``df`` may read the version it replaces. Each run reserves the number of its version before
    it writes, by creating a file that must not exist yet, so two runs at the same time write
    two versions, and the later one counts. If ``df`` was made from ``read_version``, name it:
    then ``TableChanged`` is raised instead of undoing what another run has written since.
    """
    spark = df.sparkSession
    version = (latest_version(spark, table) if read_version is None else read_version) + 1
    while not _claimed(spark, table, version):
        if read_version is not None:
            raise TableChanged(f"version {version} of {table} was begun by another run")
        version += 1
    df.write.mode("overwrite").parquet(f"{table}/data/v={version}")
    # A folder of its own, since two runs can't write into one at the same time.
    spark.createDataFrame([(version,)], VERSIONS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{table}/versions/{version}")
    return spark.read.parquet(f"{table}/data/v={version}")
