"""Hadoop FileSystem helpers for direct file operations on any file system that Spark supports."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, timestamp_millis

# The characters that Spark and Hive escape in partition folder names, and their placeholder for an empty value.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Matches the output of Hadoop's FileStatus.toString() for a file.
_FILE_STATUS_PATTERN = (
    r"(?s)path=(.*); isDirectory=false; length=(\d+);.*? modification_time=(\d+);"
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return (file_path, modified_at, n_bytes) for files matching a glob pattern. The listing stays in the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    jvm = spark._jvm
    guava = spark._jvm.com.google.common
    statuses = fs.globStatus(hadoop_path)
    object_array = spark.sparkContext._gateway.new_array(jvm.Object, len(statuses))
    jvm.System.arraycopy(statuses, 0, object_array, 0, len(statuses))
    status_strings = guava.collect.Lists.transform(
        jvm.java.util.Arrays.asList(object_array),
        guava.base.Functions.toStringFunction(),
    )
    jdf = spark._jsparkSession.createDataset(
        status_strings, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    path, n_bytes, millis = (
        regexp_extract("value", _FILE_STATUS_PATTERN, group) for group in (1, 2, 3)
    )
    columns = [path, timestamp_millis(millis.cast("bigint")), n_bytes.cast("bigint")]
    return (
        DataFrame(jdf, spark)
        .filter(path != "")
        .select(*columns)
        .toDF("file_path", "modified_at", "n_bytes")
    )


def partition_folder_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the escaped `column=value` folder name that Spark uses for a partition."""
    return f"{column}={re.sub(_PARTITION_ESCAPE_PATTERN, lambda match: f'%{ord(match[0]):02X}', value) or _HIVE_DEFAULT_PARTITION}"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def commit_file(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a fully written staging file to `path`, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, hadoop_path, hadoop.Path(path), options)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
