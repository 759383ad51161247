"""The folder a run writes its keyed tables to.

Plain Parquet folders cannot be merged into in place, and Spark will not
overwrite a table it is reading.  Each write therefore goes to a new version
folder ``<root>/<table>/v00001, v00002, ...``.  A commit record, one small file
in ``<root>/_commits``, names the current version of every table, and reads go by
the newest record.  Writes inside ``all_or_nothing`` share one record, so their
tables change together.  A run that stops before the record is written leaves
versions that no record names: a rerun starts from the last committed state.
One run at a time may write to a store.  Nothing here deletes files.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run tables, set as the session's checkpoint folder.

    It is the one that ``spark.checkpoint.dir`` names.  Only a session that runs in one
    process may go without: it gets a new temporary folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = root or tempfile.mkdtemp(prefix="stockshift-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._open: dict[str, int] | None = None  # versions written since ``all_or_nothing`` began

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        """A new, empty store below the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/stockshift-runs/{label}-{uuid.uuid4().hex}")

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        fs, p = _fs(self.spark, f"{self.root}/{folder}")
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())

    def _committed(self) -> dict[str, int]:
        """Table versions that the newest commit record names."""
        numbers = self._numbers("_commits", "c")
        if not numbers:
            return self._unrecorded()
        fs, p = _fs(self.spark, f"{self.root}/_commits/c{numbers[-1]:08d}")
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _unrecorded(self) -> dict[str, int]:
        """The newest finished version of each table in a store that has no commit records yet."""
        fs, root = _fs(self.spark, self.root)
        names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()] if fs.exists(root) else []
        done = {name: [n for n in self._numbers(name, "v") if path_exists(self.spark, f"{self.root}/{name}/v{n:05d}/_SUCCESS")] for name in names}
        return {name: versions[-1] for name, versions in done.items() if versions}

    def _commit(self, versions: dict[str, int]) -> None:
        """Make ``versions`` current, all at once: the record appears under its name only when it is whole."""
        number = (self._numbers("_commits", "c") or [0])[-1] + 1
        fs, draft = _fs(self.spark, f"{self.root}/_commits/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(self._committed() | versions).encode()))
        stream.close()
        _, record = _fs(self.spark, f"{self.root}/_commits/c{number:08d}")
        if fs.exists(record) or not fs.rename(draft, record):
            raise RuntimeError(f"another run has written to {self.root}")

    @contextmanager
    def all_or_nothing(self) -> Iterator["TableStore"]:
        """Tables written inside become current together at the end, or not at all if it stops before.

        Reads inside see what was written inside.  A block within a block belongs to the outer one.
        """
        if self._open is not None:
            yield self
            return
        if not self._numbers("_commits", "c"):
            self._commit({})  # from here on, unfinished work doesn't count
        self._open = {}
        try:
            yield self
            if self._open:
                self._commit(self._open)
        finally:
            self._open = None

    def tables(self) -> list[str]:
        return sorted(self._committed() | (self._open or {}))

    def exists(self, name: str) -> bool:
        return name in self.tables()

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The current version; an empty frame of ``schema`` when there is none."""
        version = (self._committed() | (self._open or {})).get(name)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"there is no table {name} under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/{name}/v{version:05d}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return its rows."""
        version = (self._numbers(name, "v") or [0])[-1] + 1
        path = f"{self.root}/{name}/v{version:05d}"
        df.write.mode("errorifexists").parquet(path)
        if self._open is None:
            self._commit({name: version})
        else:
            self._open[name] = version
        return self.spark.read.parquet(path)

    def write_observed(self, name: str, df: DataFrame, metrics: dict) -> dict:
        """Write ``df`` as the next version; aggregate ``metrics`` (name -> Column) during the write."""
        from pyspark.sql import Observation

        obs = Observation(f"metrics_{name}")
        self.write(name, df.observe(obs, *[c.alias(k) for k, c in metrics.items()]))
        return dict(obs.get)

    def write_counted(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its row count, measured during the write."""
        from pyspark.sql import functions as F

        return int(self.write_observed(name, df, {"rows": F.count(F.lit(1))})["rows"])
