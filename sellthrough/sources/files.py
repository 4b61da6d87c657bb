"""Helpers for directories and small JSON records on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as Spark reports it in file metadata."""
    fs, path = get_fs_and_path(spark, location)
    return (
        get_fs_and_path(spark, fs.makeQualified(path).toString())[1].toUri().toString()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = get_fs_and_path(spark, location)
    fs.mkdirs(path)


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list the files Spark would read, mapping each path relative to ``folder`` to its size in bytes."""
    fs, root = get_fs_and_path(spark, folder)
    file_sizes = {}
    pending_dirs = [("", root)] if fs.exists(root) else []
    while pending_dirs:
        prefix, parent = pending_dirs.pop()
        for status in fs.listStatus(parent):
            path = status.getPath()
            name = path.getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending_dirs.append((f"{prefix}{name}/", path))
            else:
                file_sizes[prefix + name] = status.getLen()
    return file_sizes


def move_files(
    spark: SparkSession, source_dir: str, target_dir: str, renames: Mapping[str, str]
) -> None:
    """Move files between directories on the same file system. ``renames`` maps old relative paths to new ones."""
    fs = get_fs_and_path(spark, source_dir)[0]
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    for folder in {name.rpartition("/")[0] for name in renames.values()}:
        fs.mkdirs(hadoop_path(f"{target_dir}/{folder}"))
    for old_name, new_name in renames.items():
        if not fs.rename(
            hadoop_path(f"{source_dir}/{old_name}"),
            hadoop_path(f"{target_dir}/{new_name}"),
        ):
            raise OSError(
                f"Could not rename {source_dir}/{old_name} to {target_dir}/{new_name}."
            )


def read_json_record(spark: SparkSession, location: str) -> dict | None:
    """Read a JSON object written by `write_json_record`, or return None if the file does not exist."""
    fs, path = get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json_record(spark: SparkSession, location: str, record: dict) -> None:
    """Write a JSON object to a temporary file and rename it, so a crash never leaves a partial record."""
    fs, temp_path = get_fs_and_path(spark, f"{location}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(record, indent=2).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(temp_path, hadoop.Path(location), options)
