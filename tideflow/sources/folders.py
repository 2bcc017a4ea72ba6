"""Watched folders: taking new files once, and copying files between folders.

File rows use Spark's binary-file layout: ``path, modificationTime, length,
content``. A watched folder takes each path once, at its first version, and
leaves the file in place; Spark's streaming file source remembers taken paths
in its checkpoint, so a restart does not take them again.

Copies are written by executors through ``pyarrow.fs``, which understands
local paths and object-store or cluster-file-system URIs. Each file is written
in a staging folder beside the outbox and then moved into it, so the outbox never
shows a partial file, and a file already present is left alone, so repeating a
copy does not write twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.session import ship_package

FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
COPIED_SCHEMA = "path STRING, name STRING, length BIGINT, copied BOOLEAN"


def file_name(path) -> F.Column:
    return F.substring_index(path, "/", -1)


def direct_children(files: DataFrame, folder: str, skip_prefixes: tuple[str, ...] = (".",)) -> DataFrame:
    """Files directly inside ``folder`` (a URI ending with '/'), hidden names skipped."""
    rest = F.substring(F.col("path"), len(folder) + 1, 1 << 30)
    keep = F.col("path").startswith(folder) & ~rest.contains("/")
    for prefix in skip_prefixes:
        keep = keep & ~file_name(F.col("path")).startswith(prefix)
    return files.where(keep)


def first_versions(files: DataFrame) -> DataFrame:
    """Per path the version with the smallest modification time (the one a watcher takes)."""
    first = files.groupBy("path").agg(
        F.min_by(F.struct("modificationTime", "length", "content"), F.col("modificationTime")).alias("_f"))
    return first.select("path", "_f.modificationTime", "_f.length", "_f.content")


def watch_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of new files directly in ``folder``, with the explicit binary-file schema.

    Spark's file listing leaves out names starting with '_' or '.'.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _filesystem(uri: str):
    if "://" in uri or uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri[len("file:"):])
    return fs.LocalFileSystem(), uri


def copy_files(files: DataFrame, outbox: str) -> DataFrame:
    """Write each file's content to ``outbox/<name>``; returns ``path, name, length, copied``.

    ``copied`` is false where the file was already in the outbox. Files are written to the folder
    ``<outbox>-staging`` first; it is on the same file system, so they can be moved.
    """
    ship_package(files.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _filesystem(outbox)
        staging = f"{root.rstrip('/')}-staging"
        for folder in (root, staging):
            filesystem.create_dir(folder, recursive=True)
        for batch in batches:
            out = []
            for path, name, content in zip(batch["path"], batch["name"], batch["content"]):
                final = f"{root.rstrip('/')}/{name}"
                info = filesystem.get_file_info(final)
                if info.type.name != "NotFound":
                    out.append((path, name, info.size, False))
                    continue
                tmp = f"{staging}/{uuid.uuid4().hex}"
                try:
                    with filesystem.open_output_stream(tmp) as fh:
                        fh.write(bytes(content))
                    filesystem.move(tmp, final)
                except BaseException:
                    # Only the temporary file this task just created is removed.
                    if filesystem.get_file_info(tmp).type.name != "NotFound":
                        filesystem.delete_file(tmp)
                    raise
                out.append((path, name, len(content), True))
            yield pd.DataFrame(out, columns=["path", "name", "length", "copied"])

    named = files.select("path", file_name(F.col("path")).alias("name"), "content")
    return named.mapInPandas(write, COPIED_SCHEMA)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file directly in ``folder`` as ``name, content, length`` (hidden names included).

    The listing is metadata work on the driver, as for any file source; the
    contents are read by executors.
    """
    ship_package(spark)
    filesystem, root = _filesystem(folder)

    names = [info.base_name for info in filesystem.get_file_info(fs.FileSelector(root))
             if info.type == fs.FileType.File]
    paths = spark.createDataFrame([(n,) for n in names], "name STRING")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local_fs, local_root = _filesystem(folder)
        for batch in batches:
            rows = []
            for name in batch["name"]:
                with local_fs.open_input_stream(f"{local_root.rstrip('/')}/{name}") as fh:
                    data = fh.read()
                rows.append((name, data, len(data)))
            yield pd.DataFrame(rows, columns=["name", "content", "length"])

    return paths.repartition(max(1, min(len(names), spark.sparkContext.defaultParallelism))).mapInPandas(
        read, "name STRING, content BINARY, length BIGINT")
