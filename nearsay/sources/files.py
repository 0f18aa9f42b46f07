"""File utilities for any Hadoop-compatible file system accessible to the session."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file. Fails if the file already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, folder: str, target: str) -> None:
    """Rename a directory. If ``target`` is a non-empty directory, its contents are preserved."""
    (filesystem, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, folder
    ), _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    filesystem.rename(source_path, target_path)


def listing(spark: SparkSession, path: str) -> list[str]:
    """List a directory, skipping paths that Spark treats as hidden. For a file, list its own path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    entries = _to_string_list(
        spark, file_util.stat2Paths(filesystem.listStatus(hadoop_path))
    )
    return [
        entry
        for entry in entries
        if not entry.rpartition("/")[2].startswith(("_", "."))
    ]


def _to_string_list(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to strings in bulk, as per-element Py4J calls are too slow for large arrays."""
    objects = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "java.lang.Object"), len(array)
    )
    getattr(spark._jvm, "java.lang.System").arraycopy(array, 0, objects, 0, len(array))
    return (
        getattr(spark._jvm, "org.apache.commons.lang3.StringUtils")
        .join(objects, "\n")
        .splitlines()
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
