"""Binary files in the shared folder, written and read by tasks.

Paths are URIs of any store that pyarrow reaches (a mounted folder, HDFS, S3,
GCS).  Every attempt of a task writes files of its own name; only files named in
the table that the tasks return count, so a lost or repeated task does no harm.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_file(folder: str, stem: str, suffix: str, parts: list[bytes]) -> str:
    """Write a new file under ``folder`` and return its path."""
    path = f"{folder}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    store, name = _open(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name, compression=None) as out:
        for part in parts:
            out.write(part)
    return path


def open_file(path: str):
    """A seekable reader of a stored file."""
    store, name = _open(path)
    return store.open_input_file(name)


def spread(files: DataFrame) -> DataFrame:
    """Deal the rows of a file list to as many tasks as there are files, at most 10,000."""
    return files.repartition(max(1, min(files.count(), 10_000)))
