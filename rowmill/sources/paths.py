"""Path utilities for any Hadoop file system that the session is configured to use."""

import re
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def join(folder: str, *parts: object) -> str:
    """Join ``folder`` and ``parts`` into a path."""
    return "/".join([str(folder).rstrip("/"), *map(str, parts)])


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers do not expand patterns like ``*`` or ``{a,b}``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark reports it for input files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def require_existing(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"path does not exist: {path}")
    return path


def require_new(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileExistsError`` if it already exists."""
    if exists(spark, path):
        raise FileExistsError(f"path already exists: {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_first_file(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """Return the path and size of the first non-empty data file at or in ``path``, unless a subfolder precedes it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.isFile(hadoop_path):
        size = file_system.getFileStatus(hadoop_path).getLen()
        return (path, size) if size else None
    for status in getattr(spark._jvm, "java.util.TreeSet")(
        to_java_list(spark, file_system.listStatus(hadoop_path))
    ):
        if status.isDirectory():
            return None
        if status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            return status.getPath().toString(), status.getLen()
    return None


def to_java_list(spark: SparkSession, java_array: JavaObject) -> JavaObject:
    """Wrap a Java array as a Java list without passing its elements through Python."""
    scala_seq = getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array)
    return getattr(spark._jvm, "scala.collection.JavaConverters").seqAsJavaList(
        scala_seq
    )


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read one small UTF-8 file without starting a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file without starting a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a staged file or folder to ``target_path``, which must not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, require_new(spark, target_path)
    )
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"could not publish {staging_path} as {target_path}")


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that the caller named and wrote in this run. Never pass an externally supplied path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
