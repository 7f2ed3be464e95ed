"""The shared scratch folder, which holds checkpoints and the output of jobs run without an output folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwright.sources import filesystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    folder = configured_dir or current_dir
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfwright-")
    if not (
        current_dir and current_dir.startswith(filesystem.qualify_path(spark, folder))
    ):
        context.setCheckpointDir(folder)
    return folder


def output_folder(
    spark: SparkSession, output_dir: str | None, apart_from: str | None = None
) -> str:
    """Resolve a job's output folder: `output_dir` if given, or a new one under the shared folder for a trial run.

    A job whose output table has the same name as one of its inputs passes its input folder as `apart_from`.
    """
    if output_dir is None:
        return f"{shared_folder(spark).rstrip('/')}/output-{uuid.uuid4().hex}"
    if not output_dir.strip("/ "):
        raise ValueError(f"{output_dir!r} is not an output folder")
    if apart_from and filesystem.qualify_path(
        spark, output_dir
    ) == filesystem.qualify_path(spark, apart_from):
        raise ValueError("the output folder must not be the input folder")
    return output_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so it is not recomputed on reuse or after executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        # Spark reads the setting when a DataFrame is created, so create a new one.
        return checkpoint(df.select("*"))


def scratch_table(df: DataFrame) -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back.

    A checkpoint inherits its plan's size estimate, which is multiplied by every join in a loop. A table reports its
    actual size, so iterative jobs use this instead.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # Threads may enter concurrently. Only the first sees the caller's original setting and restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
