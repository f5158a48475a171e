"""Intermediate tables in the cluster's shared checkpoint directory.

A result used by several steps is written there once. This truncates its lineage, and unlike blocks
cached on executors, the data survives executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import HadoopFileSystem, join_path, literal_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a new path under the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else join_path(get_shared_dir(spark), f"output-{uuid4().hex}")
    )


class Scratch:
    """A temporary directory for intermediate tables, deleted after a `with` block or at application exit.

    It is created in the shared directory by default. Pass `parent` to stage files near their destination.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self.spark = spark
        self.folder = join_path(
            parent or get_shared_dir(spark), f"scratch-{uuid4().hex}"
        )
        self._system, self._location = HadoopFileSystem(spark).locate(self.folder)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Eagerly write `df` to Parquet and return a DataFrame backed by those files."""
        path = join_path(self.folder, uuid4().hex)
        df.write.parquet(path)
        materialized_df = self.spark.read.schema(df.schema).parquet(literal_path(path))
        self._paths[materialized_df] = path
        return materialized_df

    def release(self, materialized_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by `materialize`. It must not be read again."""
        _, location = HadoopFileSystem(self.spark).locate(
            self._paths.pop(materialized_df)
        )
        self._system.delete(location, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` for the lifetime of the application."""
    return Scratch(df.sparkSession).materialize(df)
