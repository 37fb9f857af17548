"""Read the files listed in a DataFrame by ``path`` and ``size_bytes``, either whole or as splits.

The DataFrame can be any subset of an inventory. Its rows are distributed across tasks, which open only the listed
files. This module only fetches bytes; parsing is left to Spark's built-in functions. For filesystems that PyArrow
cannot open, ``hadoop_only`` supplies each file's bytes to the tasks instead.
"""

import codecs
import math
import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from barframe.schemas import BOOLEAN, LONG, TEXT, build_schema
from barframe.sources import filesystem
from barframe.sources.hadoop_only import FETCHED_COLUMN, with_fetched
from barframe.sources.inventory import is_reachable, resolve_filesystem

BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Maximum file size to read in a single task when splitting would require a shuffle.
WHOLE_FILE_BYTES = 64 << 20

# Maps each file extension to its codec and magic bytes.
_COMPRESSION_CODECS = {
    "gz": ("gzip", b"\x1f\x8b"),
    "bz2": ("bz2", b"BZh"),
    "zst": ("zstd", b"\x28\xb5\x2f\xfd"),
}

_CONTENT_SCHEMA = build_schema(content=BinaryType(), read_error=TEXT)
_SPLIT_ROWS_SCHEMA = build_schema(
    file_id=TEXT, piece=LONG, serial=LONG, value=BinaryType(), is_ended=BOOLEAN
)
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 50_000
_PEEK_BYTES = 64 << 10


def read_files(files: DataFrame) -> DataFrame:
    """Add each file's ``content``. Unreadable files get a ``read_error`` instead and do not fail the scan.

    Files larger than ``spark.sql.sources.binaryFile.maxLength`` are treated as unreadable.
    """
    max_bytes = filesystem.get_conf_bytes(
        files.sparkSession, "spark.sql.sources.binaryFile.maxLength"
    )
    return _with_content(files, partial(_read_all_bytes, max_bytes))


def peek_files(files: DataFrame) -> DataFrame:
    """Like ``read_files``, but ``content`` is only the first byte after any byte-order mark and whitespace."""
    return _with_content(files, _read_first_content_byte)


def fits_one_task(whole_file_bytes: int) -> Column:
    """Return whether a listed file is uncompressed and no larger than ``whole_file_bytes``."""
    return (F.col("size_bytes") <= whole_file_bytes) & ~_is_compressed()


def read_splits(files: DataFrame, separator: str) -> DataFrame:
    """Read files of any size as values delimited by a single-byte separator. Requires a ``file_id`` column.

    Each ``value`` belongs to the split (``piece``) in which it starts, and ``serial`` is its zero-based index there.
    ``is_ended`` is false only for a final value with no trailing separator. Splits are sized like Spark's own,
    except that a compressed file is always a single split. An unreadable file fails the scan.
    """
    split_bytes, distribute = _plan_scan_partitions(files)
    size, offset = F.col("size_bytes"), F.col("piece")
    step = F.when(_is_compressed(), size).otherwise(split_bytes)
    split_offsets = files.filter(size > 0).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), size - 1, step))
    )
    splits = split_offsets.select(
        "file_id",
        "path",
        "size_bytes",
        "piece",
        F.least(offset + step, size).alias("end"),
    )
    return distribute(splits).mapInArrow(
        partial(_scan_splits, separator.encode()), _SPLIT_ROWS_SCHEMA
    )


def strip_bom(text: Column) -> Column:
    """Strip the byte-order mark from the text of a ``read_splits`` row if it is the first row of its file."""
    is_first_row = (F.col("piece") == 0) & (F.col("serial") == 0)
    return F.when(is_first_row, F.regexp_replace(text, BYTE_ORDER_MARK, "")).otherwise(
        text
    )


def _is_compressed() -> Column:
    return F.substring_index("path", ".", -1).isin(*_COMPRESSION_CODECS)


def _plan_scan_partitions(
    files: DataFrame,
) -> tuple[int, Callable[[DataFrame], DataFrame]]:
    """Return the target bytes per task and a function that distributes rows, based on Spark's file scan settings."""
    spark = files.sparkSession
    open_cost = filesystem.get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    max_bytes = filesystem.get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    cost = F.greatest(F.sum(F.col("size_bytes") + open_cost), F.lit(1))
    total_cost, max_size, min_path, max_path = files.agg(
        cost, F.max("size_bytes"), F.min("path"), F.max("path")
    ).first()
    if min_path and not is_reachable(min_path):
        common_dir = os.path.commonprefix([min_path, max_path]).rpartition("/")[0]
        return max(max_size, 1), partial(
            with_fetched,
            min_path if min_path == max_path else f"{common_dir}/",
            max_size,
        )
    task_bytes = min(
        max_bytes,
        max(open_cost, math.ceil(total_cost / spark.sparkContext.defaultParallelism)),
    )
    return task_bytes, lambda df: df.repartition(math.ceil(total_cost / task_bytes))


def _with_content(
    files: DataFrame, read: Callable[[pa.NativeFile], bytes]
) -> DataFrame:
    _, distribute = _plan_scan_partitions(files)
    return distribute(files).mapInArrow(
        partial(_scan_files, read), StructType([*files.schema, *_CONTENT_SCHEMA])
    )


def _scan_files(
    read: Callable[[pa.NativeFile], bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = (
            np.flatnonzero(
                np.diff(np.cumsum(batch["size_bytes"].to_numpy()) // _BATCH_BYTES)
            )
            + 1
        )
        for chunk in (
            batch[start:end]
            for start, end in zip([0, *boundaries], [*boundaries, len(batch)])
        ):
            sources = chunk.select(
                [
                    name
                    for name in chunk.column_names
                    if name in ("path", FETCHED_COLUMN)
                ]
            )
            passthrough = chunk.select(
                [name for name in chunk.column_names if name != FETCHED_COLUMN]
            )
            contents, errors = zip(
                *(_try_read_file(source, read) for source in sources.to_pylist())
            )
            new_columns = pa.array(contents, pa.binary()), pa.array(errors, pa.string())
            yield pa.record_batch(
                [*passthrough.columns, *new_columns],
                [*passthrough.column_names, *_CONTENT_SCHEMA.names],
            )


def _try_read_file(
    source: dict, read: Callable[[pa.NativeFile], bytes]
) -> tuple[bytes | None, str | None]:
    try:
        with _open_file(source) as file:
            return read(_decompress(source["path"], file)), None
    except OSError as error:
        return None, f"cannot read the file: {error}"


def _open_file(source: dict) -> pa.NativeFile:
    if FETCHED_COLUMN not in source:
        fs, path = resolve_filesystem(source["path"])
        return fs.open_input_file(path)
    if source[FETCHED_COLUMN] is None:
        raise FileNotFoundError(f"{source['path']} is gone or has grown")
    return pa.BufferReader(source[FETCHED_COLUMN])


def _decompress(path: str, file: pa.NativeFile) -> pa.NativeFile:
    codec, magic_bytes = _COMPRESSION_CODECS.get(path.rpartition(".")[2], (None, b""))
    is_compressed = codec and file.read_at(len(magic_bytes), 0) == magic_bytes
    file.seek(0)
    return pa.CompressedInputStream(file, codec) if is_compressed else file


def _read_all_bytes(max_bytes: int, stream: pa.NativeFile) -> bytes:
    blocks, size = [], 0
    while block := stream.read(max(size, _PEEK_BYTES)):
        blocks.append(block)
        size += len(block)
        if (stream.size() if stream.seekable() else size) > max_bytes:
            raise OSError(f"it has more than {max_bytes} bytes")
    return b"".join(blocks)


def _read_first_content_byte(stream: pa.NativeFile) -> bytes:
    block = stream.read(_PEEK_BYTES).removeprefix(codecs.BOM_UTF8)
    while block.isspace():
        block = stream.read(_PEEK_BYTES)
    return block.lstrip()[:1]


def _scan_splits(
    separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (row for batch in batches for row in batch.to_pylist()):
        file_id, path, start, end = (
            source[name] for name in ("file_id", "path", "piece", "end")
        )
        with _open_file(source) as file:
            first_offset, next_index = (
                _find_next_value_offset(file, start, end, separator),
                0,
            )
            if first_offset >= end:
                continue
            length = (
                _find_next_value_offset(file, end, file.size(), separator)
                - first_offset
            )
            stream = (
                _decompress(path, file)
                if length == file.size()
                else file.get_stream(first_offset, length)
            )
            for values, is_terminated in _split_stream(stream, separator):
                file_ids, split_ids, terminated = (
                    pa.repeat(value, len(values))
                    for value in (file_id, start, is_terminated)
                )
                indices, next_index = np.arange(
                    next_index, next_index + len(values)
                ), next_index + len(values)
                yield pa.record_batch(
                    [file_ids, split_ids, indices, values, terminated],
                    _SPLIT_ROWS_SCHEMA.names,
                )


def _find_next_value_offset(
    file: pa.NativeFile, offset: int, limit: int, separator: bytes
) -> int:
    """Return the start of the first value at or after ``offset``, or at least ``limit`` if none starts before it."""
    if not offset:
        return 0
    for position in range(offset - 1, limit, _PEEK_BYTES):
        if relative_offset := file.read_at(_PEEK_BYTES, position).find(separator) + 1:
            return position + relative_offset
    return limit


def _split_stream(
    stream: pa.NativeFile, separator: bytes
) -> Iterator[tuple[pa.Array, bool]]:
    remainder = b""
    while block := stream.read(max(_BATCH_BYTES, len(remainder))):
        values = pc.split_pattern(pa.array([remainder + block]), separator).values
        terminated, remainder = values[:-1], values[-1].as_py()
        yield from (
            (terminated[start : start + _BATCH_ROWS], True)
            for start in range(0, len(terminated), _BATCH_ROWS)
        )
    if remainder:
        yield pa.array([remainder]), False
