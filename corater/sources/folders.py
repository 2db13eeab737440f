"""Hadoop file system helpers for inspecting folders and preventing accidental overwrites."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark adds this file to a folder once a write to it has succeeded.
SUCCESS_MARKER = "_SUCCESS"

# Name prefixes of everything Spark writes to an output folder.
OUTPUT_PREFIXES = ("part-", "_", ".")

VERSION_PREFIX = "version="


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_same_folder(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    qualified_a, qualified_b = (
        file_system.makeQualified(path)
        for file_system, path in (
            resolve_hadoop_path(spark, path_a),
            resolve_hadoop_path(spark, path_b),
        )
    )
    return qualified_a.equals(qualified_b)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def claim_output(
    spark: SparkSession, folder: str, prefixes: tuple[str, ...] = OUTPUT_PREFIXES
) -> None:
    """Mark `folder` as a corater output, or raise `FileExistsError` if it contains unrelated data.

    Only a previous output, complete or partial, may be overwritten, and all its entries must match `prefixes`.
    Other Spark jobs use the same file names, so a hidden marker file next to the folder records ownership.
    """
    file_system, path = resolve_hadoop_path(spark, folder)
    path = file_system.makeQualified(path)
    _, marker = resolve_hadoop_path(
        spark, f"{path.getParent()}/.{path.getName()}.corater"
    )
    has_marker = file_system.exists(marker)
    for entry in file_system.listStatus(path) if file_system.exists(path) else []:
        name = entry.getPath().getName()
        if not (has_marker and name.startswith(prefixes)):
            raise FileExistsError(
                f"{folder} is not replaced, because it holds {name}, which no corater job wrote."
            )
    if not has_marker:
        file_system.create(marker).close()


def list_complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Return the version numbers of the completed `version=<number>` subfolders in ascending order."""
    file_system, pattern = resolve_hadoop_path(
        spark, f"{folder}/{VERSION_PREFIX}*/{SUCCESS_MARKER}"
    )
    markers = file_system.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().removeprefix(VERSION_PREFIX))
        for marker in markers
    )


def get_version_folder(folder: str, version: int) -> str:
    """Return the path of the given table version."""
    return f"{folder}/{VERSION_PREFIX}{version}"
