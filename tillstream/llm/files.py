"""I/O helpers for binary files that Spark tasks write to and read from a shared directory.

Each task attempt writes to a unique file name. Spark then commits a manifest listing the files from
successful attempts, so readers never see orphaned output from failed or duplicate attempts.
"""

import os
import re
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tillstream.sources.folders import HadoopDirectory
from tillstream.sources.workspace import materialize_to_parquet


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow filesystem and a path within it."""
    path = re.sub("^file:(//)?", "", location)
    if uri_match := re.fullmatch("([^/]+://[^/]*)(.*)", path):
        filesystem, root = _get_filesystem(uri_match[1])
        return filesystem, root.rstrip("/") + uri_match[2]
    return fs.LocalFileSystem(), os.path.abspath(path)


@cache
def _get_filesystem(store: str) -> tuple[fs.FileSystem, str]:
    """Return the store's client, cached per process. Maps Hadoop's ``s3a`` to Arrow's ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", store) + "/")


def create_file(location: str) -> pa.NativeFile:
    """Create a file and return a buffered output stream."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for buffered sequential reading."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_stream(path, compression=None, buffer_size=2**20)


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create an output directory and return its URI. Raise ``ValueError`` if it is not empty."""
    output_dir = HadoopDirectory(spark, folder)
    if output_dir.names():
        raise ValueError(f"{folder} is not empty")
    output_dir.create()
    return output_dir.uri()


def task_attempt_filename(suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():08d}-{uuid4().hex}{suffix}"


def commit_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks of ``files_df`` and save its rows as the directory's manifest."""
    return materialize_to_parquet(files_df, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed ``file`` in the directory, with its full ``location``."""
    location = concat(lit(f"{HadoopDirectory(spark, folder).uri()}/"), "file")
    return spark.read.parquet(f"{folder}/manifest").withColumn("location", location)
