"""Polygon shapefile reader that splits files into record ranges so that large files are read in parallel."""

from __future__ import annotations

import codecs
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from swimshed.filesystem import escape_glob, get_arrow_filesystem
from swimshed.kernels.overlay import assemble_polygons
from swimshed.kernels.rings import Rings
from swimshed.sources.conversion import build_cast_expressions
from swimshed.sources.schemas import SHAPE_TYPE, Columns, to_ddl, columns_of_type
from swimshed.workspace import repartition_by_keys

RECORDS_PER_RANGE = 2000

# Sizes and codes from the shapefile and dBASE format specifications.
_HEADER_BYTES = 100
_INDEX_ENTRY_BYTES = 8
_RECORD_HEADER_BYTES = 8
_FILE_CODE = 9994
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
_DBF_BLOCK_BYTES = 32


def read_shapefiles(
    spark: SparkSession,
    path: str,
    attributes: Columns,
    records_per_range: int = RECORDS_PER_RANGE,
) -> DataFrame:
    """Read a .shp file or a directory of them, one row per record: attributes, `UNREADABLE_COLUMN` and `geometry`.

    Attribute names are case-insensitive. The job fails on a truncated file, mismatched record counts, or a
    .prj file that declares a projected coordinate system.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.shp")
        .load(escape_glob(path))
    )
    stems = files.selectExpr("left(path, length(path) - 4) AS stem")
    record_counts = stems.mapInArrow(
        _count_records, "stem string, records bigint"
    ).filter("records > 0")
    range_starts = record_counts.selectExpr(
        "*", f"explode(sequence(0, records - 1, {records_per_range})) AS start"
    )
    ranges = range_starts.selectExpr(
        "stem", "start", f"least({records_per_range}, records - start) AS count"
    )
    records = repartition_by_keys(ranges, "stem", "start").mapInArrow(
        partial(_read_ranges, names=list(attributes)),
        to_ddl({**columns_of_type("string", *attributes), "geometry": SHAPE_TYPE}),
    )
    cast_exprs = build_cast_expressions(
        {name: f"rtrim({name})" for name in attributes}, attributes
    )
    return records.selectExpr(
        *cast_exprs, "if(size(geometry) > 0, geometry, NULL) AS geometry"
    )


class _Shapefile:
    """Reader for a .shp file and the sidecar files that share its stem."""

    def __init__(self, stem: str):
        self.files, self.stem = get_arrow_filesystem(stem)
        self.records, self.table_start, self.row_bytes = struct.unpack(
            "<IHH", self.read("dbf", 4, 8)
        )

    def size(self, suffix: str) -> int:
        return self.files.get_file_info(f"{self.stem}.{suffix}").size or 0

    def read(self, suffix: str, offset: int, length: int) -> bytes:
        with self.files.open_input_file(f"{self.stem}.{suffix}") as stream:
            if offset + length > stream.size():
                raise ValueError(f"{self.stem}.{suffix} is truncated")
            return stream.read_at(length, offset)

    def side_file(self, suffix: str) -> str:
        size = self.size(suffix)
        return self.read(suffix, 0, size).decode("latin-1").strip() if size else ""

    def check(self) -> None:
        for suffix in ("shp", "shx"):
            file_code, length_words = struct.unpack(">i20xI", self.read(suffix, 0, 28))
            if file_code != _FILE_CODE or 2 * length_words != self.size(suffix):
                raise ValueError(f"{self.stem}.{suffix} is truncated or no shapefile")
        if self.size("dbf") < self.table_start + self.records * self.row_bytes:
            raise ValueError(f"{self.stem}.dbf is truncated")
        shape_count = (self.size("shx") - _HEADER_BYTES) // _INDEX_ENTRY_BYTES
        if shape_count != self.records:
            raise ValueError(
                f"{self.stem} has unequal record counts: {shape_count} shapes, {self.records} rows"
            )
        if self.side_file("prj").startswith("PROJ"):
            raise ValueError(
                f"{self.stem}.prj names an unsupported coordinate system; degrees are needed"
            )

    def table(self, start: int, count: int) -> np.ndarray:
        """Read attribute rows as a structured array of raw bytes with lowercase field names."""
        header = self.read("dbf", 0, self.table_start)
        fields = [("deleted flag", "S1")]
        for offset in range(
            _DBF_BLOCK_BYTES, len(header) - _DBF_BLOCK_BYTES, _DBF_BLOCK_BYTES
        ):
            name, width = struct.unpack_from("11s5xB", header, offset)
            fields.append((name.split(b"\0")[0].decode("ascii").lower(), f"S{width}"))
        buffer = self.read(
            "dbf", self.table_start + start * self.row_bytes, count * self.row_bytes
        )
        return np.frombuffer(buffer, np.dtype(fields))

    def encoding(self) -> str:
        name = self.side_file("cpg") or "utf-8"
        return codecs.lookup(f"cp{name}" if name.isdigit() else name).name

    def shapes(self, start: int, count: int) -> pa.Array:
        index = self.read(
            "shx",
            _HEADER_BYTES + start * _INDEX_ENTRY_BYTES,
            count * _INDEX_ENTRY_BYTES,
        )
        offsets, lengths = 2 * np.frombuffer(index, ">u4").reshape(-1, 2).T.astype(
            np.int64
        )
        start_offset = int(offsets.min())
        end_offset = int((offsets + lengths).max())
        buffer = self.read(
            "shp", start_offset + _RECORD_HEADER_BYTES, end_offset - start_offset
        )
        points, ring_sizes = zip(
            *(
                self._record(buffer, offset)
                for offset in (offsets - start_offset).tolist()
            )
        )
        row_indexes = np.repeat(np.arange(count), [len(sizes) for sizes in ring_sizes])
        ring_sizes = np.concatenate(ring_sizes)
        rings = Rings(
            np.delete(np.concatenate(points), np.cumsum(ring_sizes) - 1),
            ring_sizes - 1,
            ring_sizes > 0,
            row_indexes,
        )
        # Exterior rings (shells) are clockwise, and a record may list shells and holes in any order.
        return assemble_polygons(rings._replace(shell=rings.areas() <= 0)).to_arrow(
            count
        )

    def _record(self, buffer: bytes, offset: int) -> tuple[np.ndarray, np.ndarray]:
        (shape_type,) = struct.unpack_from("<i", buffer, offset)
        if shape_type == _NULL_SHAPE:
            return np.empty(0, complex), np.empty(0, np.int64)
        if shape_type not in _POLYGON_SHAPES:
            raise ValueError(
                f"{self.stem}.shp holds shapes of type {shape_type}, not polygons"
            )
        ring_count, point_count = struct.unpack_from("<2i", buffer, offset + 36)
        ring_starts = np.frombuffer(buffer, "<i4", ring_count, offset + 44).astype(
            np.int64
        )
        points = np.frombuffer(
            buffer, "<c16", point_count, offset + 44 + 4 * ring_count
        )
        return points, np.diff(ring_starts, append=point_count)


def _count_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapefiles = [_Shapefile(stem) for stem in batch["stem"].to_pylist()]
        for shapefile in shapefiles:
            shapefile.check()
        yield batch.append_column(
            "records", pa.array([shapefile.records for shapefile in shapefiles])
        )


def _read_ranges(
    batches: Iterable[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for stem, start, count in zip(*batch.to_pydict().values()):
            shapefile = _Shapefile(stem)
            table, encoding = shapefile.table(start, count), shapefile.encoding()
            attribute_arrays = {
                name: pa.array(np.char.decode(table[name.lower()], encoding))
                for name in names
            }
            records = pa.record_batch(
                {**attribute_arrays, "geometry": shapefile.shapes(start, count)}
            )
            yield records.filter(table["deleted flag"] != b"*")
