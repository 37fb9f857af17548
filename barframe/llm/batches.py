"""Helpers for running NumPy code over Arrow text batches, chunked to limit per-task memory usage."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barframe.llm.frames import coalesce_text

CHUNK_BYTES = 1 << 20


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of about ``chunk_bytes`` each. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return map(slice, [0, *split_indices], [*split_indices, len(texts)])


def compute_text_struct(
    func: Callable[[pa.Array], Sequence], schema_ddl: str
) -> Column:
    """Compute a struct column from the ``text`` column, treating nulls as empty strings.

    ``func`` takes a chunk of texts and returns one array or list per field in ``schema_ddl``.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_chunk(chunk: pa.Array) -> pa.StructArray:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(func(chunk), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    @F.arrow_udf(schema)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(texts[chunk_slice]) for chunk_slice in chunk_slices(texts)]
        )

    return process_batch(coalesce_text())


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array at the ascending offsets in ``starts``."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def group_into_lists(
    list_indices: np.ndarray, values: np.ndarray | pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``list_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32), values
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and integer values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )
