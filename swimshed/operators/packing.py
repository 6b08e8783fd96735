"""Pack each batch's rows into arrays by key, so that a shuffle sends the key once and sorts far fewer rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from swimshed.kernels.rings import to_list_array
from swimshed.operators.overlay import find_key_run_starts


def pack_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Pack each key's sorted, distinct value combinations into one array per column, with their counts in `copies`.

    Each batch is packed independently, so nothing is buffered or spilled. A key that spans several batches
    produces several rows. Nulls compare equal and sort first.
    """
    fields = [StructField(name, ArrayType(df.schema[name].dataType)) for name in values]
    schema = StructType(
        [
            *(df.schema[key] for key in keys),
            *fields,
            StructField("copies", ArrayType(IntegerType())),
        ]
    )
    return df.select(*keys, *values).mapInArrow(
        partial(_pack_batches, keys=list(keys), values=list(values)), schema
    )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str], values: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [
            batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys
        ]
        codes += [_rank_values(batch[name]) for name in values]
        order = np.lexsort(codes[::-1])
        sorted_codes = pa.record_batch(
            [column[order] for column in codes], batch.column_names
        )
        distinct_starts = find_key_run_starts(sorted_codes)
        key_starts = find_key_run_starts(sorted_codes.select(keys))
        array_sizes = np.diff(
            np.searchsorted(distinct_starts, key_starts), append=len(distinct_starts)
        )
        counts = pa.array(np.diff(distinct_starts, append=batch.num_rows), pa.int32())
        distinct_values = (
            batch.select(values)
            .take(order[distinct_starts])
            .append_column("copies", counts)
        )
        arrays = [
            to_list_array(column, array_sizes) for column in distinct_values.columns
        ]
        yield pa.record_batch(
            [*batch.select(keys).take(order[key_starts]).columns, *arrays],
            [*keys, *values, "copies"],
        )


def _rank_values(column: pa.Array) -> np.ndarray:
    encoded = column.dictionary_encode()
    return pc.rank(encoded.dictionary).take(encoded.indices).fill_null(0).to_numpy()
