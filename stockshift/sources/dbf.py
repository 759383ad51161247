"""dBase (DBF) files as a partitioned Spark data source.

Records have a fixed length, so record ``i`` of a file starts at
``header_length + i * record_length``.  The driver reads only the headers and
plans ranges of records; each task seeks to its range and decodes it into an
Arrow batch.  One large file is therefore read by many tasks in parallel.

Field types C (text), N (number), F (float), D (date) and L (logical) are
supported.  Text loses its trailing padding, so blank text is empty.  Blank numbers
and dates read as NULL, and any other field type is refused with an error.  Every row
carries ``deleted`` (the deletion mark) and ``record`` (1-based position in
the table: files by name, records as stored, deleted ones counted).
"""

from __future__ import annotations

import datetime as _dt
import decimal as _decimal
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SUPPORTED_TYPES = "CNFDL"


def _open(path: str):
    import pyarrow.fs as pafs

    fs, p = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    return fs, p


def list_files(path: str) -> list[str]:
    """The DBF files at a path: the file itself, or ``*.dbf`` in a folder, sorted by name."""
    import pyarrow.fs as pafs

    fs, p = _open(path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.File:
        return [path]
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(path)
    sel = pafs.FileSelector(p, recursive=False)
    names = sorted(
        (i.base_name, i.path) for i in fs.get_file_info(sel)
        if i.type == pafs.FileType.File and i.base_name.lower().endswith(".dbf")
    )
    prefix = path[: len(path) - len(p)] if "://" in path else ""
    return [prefix + full for _, full in names]


def read_header(path: str):
    """(records, header_length, record_length, fields) of one file."""
    fs, p = _open(path)
    with fs.open_input_file(p) as f:
        head = f.read(32)
        n_rec, hlen, rlen = struct.unpack("<IHH", head[4:12])
        raw = f.read(hlen - 32)
    fields = []
    for i in range(0, len(raw), 32):
        d = raw[i : i + 32]
        if not d or d[0] == 0x0D or len(d) < 32:
            break
        name = d[:11].split(b"\x00", 1)[0].decode("ascii").strip().lower()
        ftype = chr(d[11])
        flen, fdec = d[16], d[17]
        if ftype not in SUPPORTED_TYPES:
            raise ValueError(f"{path}: field {name} has unsupported dBase type {ftype!r}")
        fields.append((name, ftype, flen, fdec))
    return n_rec, hlen, rlen, fields


def spark_type(ftype: str, flen: int, fdec: int):
    if ftype == "C":
        return StringType()
    if ftype == "D":
        return DateType()
    if ftype == "L":
        return BooleanType()
    if ftype == "F":
        return DoubleType()
    if fdec == 0 and flen <= 18:
        return LongType()
    return DecimalType(min(38, max(flen, 18)), fdec)


def schema_of(fields) -> StructType:
    return StructType(
        [StructField(n, spark_type(t, ln, dc), True) for n, t, ln, dc in fields]
        + [StructField("deleted", BooleanType(), False), StructField("record", LongType(), False)]
    )


class _Range(InputPartition):
    def __init__(self, path, first, count, offset, hlen, rlen, fields):
        self.path, self.first, self.count, self.offset = path, first, count, offset
        self.hlen, self.rlen, self.fields = hlen, rlen, fields


def _decode(raw: bytes, ftype: str, fdec: int, encoding: str, dtype):
    text = raw.decode(encoding)
    if ftype == "C":
        return text.rstrip(" \x00")
    s = text.strip(" \x00")
    if s == "" or set(s) <= {"*", "?"} or (ftype == "D" and not s.strip("0")):
        return None
    if ftype == "D":
        return _dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))
    if ftype == "L":
        return True if s in "TtYy" else (False if s in "FfNn" else None)
    if ftype == "F":
        return float(s)
    if isinstance(dtype, LongType):
        return int(s)
    return _decimal.Decimal(s).quantize(_decimal.Decimal(1).scaleb(-fdec))


class DbfReader(DataSourceReader):
    def __init__(self, options, schema):
        self.path = options["path"]
        self.encoding = options.get("encoding", "iso-8859-1")
        self.per_task = int(options.get("recordsPerPartition", "100000"))
        self.schema = schema

    def partitions(self):
        parts, offset = [], 0
        for path in list_files(self.path):
            n_rec, hlen, rlen, fields = read_header(path)
            for first in range(0, n_rec, self.per_task):
                parts.append(_Range(path, first, min(self.per_task, n_rec - first), offset, hlen, rlen, fields))
            offset += n_rec
        return parts or [_Range(None, 0, 0, 0, 0, 0, [])]

    def read(self, part):
        import numpy as np
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        if part.path is None or part.count == 0:
            return
        fs, p = _open(part.path)
        with fs.open_input_file(p) as f:
            f.seek(part.hlen + part.first * part.rlen)
            buf = f.read(part.count * part.rlen)
        n = len(buf) // part.rlen
        grid = np.frombuffer(buf, dtype=np.uint8, count=n * part.rlen).reshape(n, part.rlen)
        # Files of one folder may order their fields differently; a field that a file lacks is NULL.
        types = {field.name: field.dataType for field in self.schema.fields}
        cols, pos = {name: [None] * n for name in types}, 1
        for name, ftype, flen, fdec in part.fields:
            if name not in types:
                pos += flen
                continue
            # One fixed-width byte string per record for this field, cut without a Python loop.
            raw = np.ascontiguousarray(grid[:, pos : pos + flen]).view(f"S{flen}").ravel()
            cols[name] = [_decode(v, ftype, fdec, self.encoding, types[name]) for v in raw.tolist()]
            pos += flen
        cols["deleted"] = (grid[:, 0] == ord("*")).tolist()
        cols["record"] = list(range(part.offset + part.first + 1, part.offset + part.first + n + 1))
        yield pa.RecordBatch.from_pydict(cols, schema=to_arrow_schema(self.schema))


class DbfDataSource(DataSource):
    """``spark.read.format("dbf").option("encoding", ...).load(path)``."""

    @classmethod
    def name(cls):
        return "dbf"

    def schema(self):
        files = list_files(self.options["path"])
        if not files:
            raise FileNotFoundError(self.options["path"])
        return schema_of(read_header(files[0])[3])

    def reader(self, schema):
        return DbfReader(self.options, schema)


def read_dbf(spark: SparkSession, path: str, encoding: str = "iso-8859-1", records_per_partition: int = 100000) -> DataFrame:
    """Read one DBF file, or a folder of them, as typed rows with ``deleted`` and ``record``."""
    spark.dataSource.register(DbfDataSource)
    return (
        spark.read.format("dbf")
        .option("encoding", encoding)
        .option("recordsPerPartition", str(records_per_partition))
        .load(path)
    )
