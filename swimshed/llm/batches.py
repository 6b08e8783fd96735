"""Helpers for applying Python functions to text in size-bounded Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 << 20

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to chunks of the `text` column as an Arrow UDF, returning one value per row.

    A text is never split across chunks. Invalid UTF-8 is replaced with U+FFFD.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk])

    return F.arrow_udf(process_batches, schema)(F.make_valid_utf8("text"))


def map_texts(func: Callable[[str], tuple], schema: str) -> Column:
    """Apply `func` to each `text` value, returning one struct per row. Nulls are passed as empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))
    return map_text_chunks(
        lambda texts: pa.array(
            [func(text or "") for text in texts.to_pylist()], arrow_type
        ),
        schema,
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into slices that exceed `chunk_bytes` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their n + 1 boundary offsets. The input must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one value."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += values
    mixed *= _HASH_MULTIPLIER
    return mixed
