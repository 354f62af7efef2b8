"""Small Hadoop file-system helpers, so the same code works on local disks and cluster storage."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def file_system(spark: SparkSession, path: str):
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` over ``dst`` in one step (an earlier ``dst`` is replaced)."""
    jvm = spark._jvm
    src_path = hadoop_path(spark, src)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src_path.toUri(), spark._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src_path, hadoop_path(spark, dst), options)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    file_system(spark, path).delete(hadoop_path(spark, path), True)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    out = file_system(spark, path).create(hadoop_path(spark, path), True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str):
    """Text of a small file, or None when it does not exist."""
    fs = file_system(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream))
        return reader.readLine()
    finally:
        stream.close()


def task_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a task that opens files itself; ``path`` is absolute or a URI."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
