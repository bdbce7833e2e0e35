"""Writing whole files (spreadsheets, exports) from executors.

Spark's writers produce part files of rows; a workbook is one file of bytes.
Each row of (path, content) is written to its path by the task that holds
it, through the Arrow file system layer, which speaks local, HDFS and object
store paths alike. A retried task writes the same bytes to the same path, so
retries never leave duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

# URI schemes whose paths start with the bucket name.
OBJECT_STORES = ("s3", "s3a", "gs", "gcs")


def _file_system(path: str):
    """(file system, path within it) for a local path or a URI; names may hold spaces."""
    from pyarrow import fs

    if not re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path):
        return fs.LocalFileSystem(), path
    # Only scheme and host are split off: names may hold '#', '?' and '%'.
    scheme, _, rest = path.partition(":")
    host, slash, name = rest[2:].partition("/") if rest.startswith("//") else ("", "", rest)
    name = slash + name
    if scheme == "file":
        return fs.LocalFileSystem(), name
    filesystem, _ = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    if scheme in OBJECT_STORES:
        return filesystem, host + name
    return filesystem, name


def _write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = []
        for path, content in zip(batch["path"], batch["content"]):
            filesystem, local = _file_system(path)
            filesystem.create_dir(local.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(local) as out:
                out.write(bytes(content))
            sizes.append(len(content))
        yield batch.drop(columns=["content"]).assign(bytes=sizes)


def store_files(files: DataFrame) -> DataFrame:
    """Write every (path, content) row to its path when evaluated.

    Other columns pass through; ``content`` is replaced by its size ``bytes``.
    """
    fields = [f for f in files.schema.fields if f.name != "content"]
    schema = StructType([*fields, StructField("bytes", LongType())])
    return files.mapInPandas(_write, schema)


def delete_folder(path: str) -> None:
    """Delete a folder this library created (from the driver)."""
    filesystem, local = _file_system(path)
    filesystem.delete_dir(local)
