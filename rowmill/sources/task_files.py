"""Direct file access from tasks, on any file system that PyArrow supports: a shared mount, HDFS, S3 or GCS."""

import os
import re
from urllib.parse import quote

from pyarrow import fs

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    scheme, authority, rest = re.fullmatch(
        r"(?:([A-Za-z][\w+.-]*):(?=/)(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), os.path.abspath(rest)
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority or ''}{quote(rest)}"
    )
