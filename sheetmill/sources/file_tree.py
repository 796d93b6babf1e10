"""Distributed writing, listing and reading of workbook files at ``{root}/{archive_id}/{path}``.

Spark's built-in file sources ignore names starting with '_' or '.', skip empty files, and cannot write
bytes to a specific file name, so this module uses PyArrow file systems. If a key is not a valid file path,
its content is stored in ``_by_digest`` under the key's digest, with the key itself in a sidecar file.
"""

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions.addresses import is_report_file, parse_path_period
from sheetmill.location import Location
from sheetmill.operators.relational import broadcast_if_small, alias_columns
from sheetmill.schemas import FILE_KEY
from sheetmill.scratch import staging

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Archive, prefix, year and month. Below these levels, a single task lists each directory recursively.
_SHUFFLED_LEVELS = 4
_BYTES_PER_BATCH = 32 << 20
_ENTRY_SCHEMA = "entry string, key string, is_folder boolean"
_UNFINISHED = "_unfinished"
_BY_DIGEST, _KEY_SUFFIX = "_by_digest", ".key"
_RESERVED_PATH_SEGMENTS = ("", ".", "..")
# The name length limit of common file systems, and the object store path limit less an allowance for the root.
_MAX_NAME_BYTES, _MAX_PATH_BYTES = 255, 768


def write_files(files_df: DataFrame, keys: DataFrame, root: str) -> None:
    """Write each file's ``content`` so that :func:`list_tree` lists it by key, even if the key is not a valid path.

    ``keys`` lists the same files without their content. Each file is written to a temporary path and then
    moved into place, so tasks are safe to retry.
    """
    root_dir = Location(files_df.sparkSession, root)
    segments = F.split("path", "/")
    (root_dir / _UNFINISHED).make_folder()
    is_invalid_path = (F.octet_length("path") > _MAX_PATH_BYTES) | F.exists(
        segments,
        lambda seg: seg.isin(*_RESERVED_PATH_SEGMENTS)
        | seg.contains("\0")
        | (F.octet_length(seg) > _MAX_NAME_BYTES),
    )
    parent_paths = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    dirs_df = (
        keys.filter(~is_invalid_path)
        .select("archive_id", F.explode(parent_paths).alias("path"))
        .distinct()
    )
    with staging() as stage:
        dir_conflicts_df = stage(
            keys.join(dirs_df, list(FILE_KEY)).select(
                *FILE_KEY, F.lit(True).alias("is_folder")
            )
        )
        flagged_df = files_df.join(
            broadcast_if_small(dir_conflicts_df, F.octet_length("path")),
            list(FILE_KEY),
            "left",
        )
        columns = alias_columns(
            key=F.concat_ws("/", *FILE_KEY),
            by_digest=is_invalid_path | F.isnotnull("is_folder"),
        )
        write_df = flagged_df.select(*columns, "content").mapInArrow(
            partial(_write, root_dir.qualified()), "key string"
        )
        write_df.write.format("noop").mode("append").save()


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List report files with their ``archive_id``, ``path``, report period and ``entry`` (path relative to ``root``).

    Each directory level is repartitioned before it is listed, so a large archive is listed in parallel.
    """
    uri = Location(spark, root).qualified()
    parallelism = spark.sparkContext.defaultParallelism
    entries_df = spark.range(1, numPartitions=1).select(
        *alias_columns(entry=F.lit(""), key=F.lit(""), is_folder=F.lit(True))
    )
    for level in range(_SHUFFLED_LEVELS + 1):
        expanded_df = entries_df.mapInArrow(
            partial(_list_entries, uri, level == _SHUFFLED_LEVELS), _ENTRY_SCHEMA
        )
        entries_df = expanded_df.repartition(parallelism, "entry")
    files_df = entries_df.select(
        F.regexp_extract("key", "^(-?[0-9]+)/", 1)
        .try_cast("bigint")
        .alias("archive_id"),
        F.regexp_replace("key", "^[^/]*/", "").alias("path"),
        "entry",
    )
    return files_df.filter(
        F.isnotnull("archive_id") & is_report_file(F.col("path"))
    ).withColumns(parse_path_period("path"))


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return the files listed by :func:`list_tree` with their ``content``."""
    files_df = list_tree(spark, root)
    schema = files_df.withColumn("content", F.lit(None).cast("binary")).schema
    return files_df.mapInArrow(
        partial(_read_contents, Location(spark, root).qualified()), schema
    ).drop("entry")


def _write(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem = _open_tree(root)
    temp_path = f"{_UNFINISHED}/{uuid.uuid4().hex}"

    def write_file(path: str, content: bytes) -> None:
        if any(seg in _RESERVED_PATH_SEGMENTS for seg in path.split("/")):
            raise ValueError(f"{path!r} names no file within the tree")
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.create_dir(posixpath.dirname(path))
        filesystem.move(temp_path, path)

    for batch in batches:
        for file in batch.to_pylist():
            path = file["key"]
            if file["by_digest"]:
                digest = hashlib.sha256(path.encode()).hexdigest()
                path = f"{_BY_DIGEST}/{digest[:2]}/{digest}"
            write_file(path, file["content"])
            if file["by_digest"]:
                write_file(path + _KEY_SUFFIX, file["key"].encode())
        yield batch.select(["key"])


def _list_entries(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each directory into its contents, passing files through unchanged."""
    filesystem = _open_tree(root)
    file_types = (
        [fs.FileType.File] if recursive else [fs.FileType.File, fs.FileType.Directory]
    )
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for dir_path in batch.filter(batch["is_folder"])["entry"].to_pylist():
            infos = filesystem.get_file_info(
                fs.FileSelector(dir_path, recursive=recursive)
            )
            yield pa.RecordBatch.from_pylist(
                [_build_entry(filesystem, f) for f in infos if f.type in file_types],
                batch.schema,
            )


def _build_entry(filesystem: fs.FileSystem, info: fs.FileInfo) -> dict:
    """Build a listing entry, resolving a sidecar key file to its content file."""
    if info.path.startswith(f"{_BY_DIGEST}/") and info.path.endswith(_KEY_SUFFIX):
        with filesystem.open_input_stream(info.path, compression=None) as stream:
            return {
                "entry": info.path.removesuffix(_KEY_SUFFIX),
                "key": stream.readall().decode(),
                "is_folder": False,
            }
    return {"entry": info.path, "key": info.path, "is_folder": not info.is_file}


def _read_contents(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = _open_tree(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for num_read, path in enumerate(batch["entry"].to_pylist(), start=1):
            with filesystem.open_input_stream(path, compression=None) as stream:
                contents.append(stream.readall())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                yield batch[num_read - len(contents) : num_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _open_tree(root: str) -> fs.FileSystem:
    base_fs, base_path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(base_path, base_fs)
