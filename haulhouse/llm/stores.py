"""Access to shared storage from inside a task, for file formats that Spark has no writer for."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    scheme = urlparse(uri).scheme
    if scheme in ("file", ""):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )
