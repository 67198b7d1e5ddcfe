"""Single files: opening one inside a task, and streaming from one."""

from __future__ import annotations

import os
import urllib.parse
from typing import BinaryIO

from pyspark.sql import SparkSession


def open_input(path: str) -> BinaryIO:
    """A readable binary file for ``path`` (a Spark path such as 'file:/a b.csv' or 's3a://...').

    Local files are opened directly; other file systems through Arrow's file systems.
    """
    import pyarrow.fs as pafs

    scheme, sep, rest = path.partition(":")
    if not sep or len(scheme) == 1:  # a plain local path (or a drive letter)
        return open(path, "rb")
    if scheme == "file":
        local = rest[2:] if rest.startswith("//") else rest
        if not os.path.exists(local):
            local = urllib.parse.unquote(local)
        return open(local, "rb")
    fs, inner = pafs.FileSystem.from_uri(scheme + ":" + urllib.parse.quote(rest, safe="/:@"))
    return fs.open_input_file(inner)


def read_bytes(path: str) -> bytes:
    """Whole content of the file at ``path``."""
    with open_input(path) as f:
        return f.read()


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as a stream can read it.

    A stream takes a path for a folder unless it is a pattern. A single file is named by a pattern
    that matches nothing else: its last letter in brackets.
    """
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(file) and system.getFileStatus(file).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
