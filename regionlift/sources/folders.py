"""Path and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the session and working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_children(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names directly under a directory, if it exists, skipping those that Spark treats as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        yield from (name for name in names if not name.startswith(("_", ".")))


def ensure_replaceable(spark: SparkSession, path: str, extension: str) -> str:
    """Return `path` after checking that it is safe to overwrite, i.e. has only part files ending in `extension`."""
    for name in list_children(spark, path):
        if not (name.startswith("part-") and name.endswith(extension)):
            raise ValueError(
                f"Will not replace {path}: it holds {name}, which is no earlier output of this kind."
            )
    return path


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def watch_for_rewrites(
    spark: SparkSession, paths: Collection[str]
) -> Callable[[], list[str]]:
    """Record one file per directory and return a function that lists the directories where it still exists.

    Every Spark write generates new file names, so this identifies the directories that were not overwritten.
    """
    if not paths:
        return lambda: []
    fs, _ = resolve_hadoop_path(spark, next(iter(paths)))
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    listings = {path: fs.listStatus(to_hadoop_path(path)) for path in paths}
    sample_files = {
        path: listing[0].getPath() for path, listing in listings.items() if len(listing)
    }
    return lambda: [
        path for path, sample_file in sample_files.items() if fs.exists(sample_file)
    ]
