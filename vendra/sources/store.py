"""Parquet tables in a shared folder, published atomically.

Each table ``<root>/<name>`` holds immutable data folders and a commit log
``<root>/<name>/_log``. A commit first writes its data folder, then one small
log entry naming the data folders that make up the new version. Readers use
the newest log entry only, so a failed or half-written job leaves the last
published version readable, and a table is never overwritten while a job
reads it. Appends add a data folder to the next version; overwrites replace
the list; a tagged write replaces only the folders carrying the same tag
(used for per-interval loads).
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = "version bigint, entry string"


def _schema(text: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(text))


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that must store tables without an explicit location put them there.
    On a cluster an unset checkpoint folder is an error, because a
    machine-local fallback would not survive a lost executor. A ``local``
    master (one machine, as in tests) gets a fresh temporary folder instead.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vendra-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder for one job run."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@dataclass
class Version:
    number: int
    schema: str
    parts: list[dict] = field(default_factory=list)


class TableStore:
    """A folder of atomically published Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log(self, name: str) -> str:
        return f"{self.path(name)}/_log"

    def current(self, name: str) -> Version | None:
        """The newest committed version of ``name``, or None when it was never created."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").json(self._log(name))
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            return None
        entry = json.loads(row[0]["entry"])
        return Version(row[0]["version"], entry["schema"], entry["parts"])

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        """The published rows of ``name`` (empty, with its schema, when it has no data)."""
        v = self.current(name)
        if v is None:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        schema = _schema(v.schema)
        if not v.parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[p["path"] for p in v.parts])

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def _commit(self, name: str, previous: Version | None, schema: T.StructType, parts: list[dict]) -> Version:
        number = 0 if previous is None else previous.number + 1
        entry = json.dumps({"schema": schema.json(), "parts": parts})
        log_row = self.spark.createDataFrame([(number, entry)], _LOG_SCHEMA)
        # Of two jobs that publish at once, the second fails instead of hiding the first one's version.
        log_row.coalesce(1).write.mode("errorifexists").json(f"{self._log(name)}/v{number:08d}")
        return Version(number, schema.json(), parts)

    def _write_data(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        data = f"{self.path(name)}/data-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data)
        return data

    def create(self, name: str, schema: T.StructType) -> bool:
        """Create an empty typed table unless it exists; True when created."""
        if self.exists(name):
            return False
        self._commit(name, None, schema, [])
        return True

    def overwrite(self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> Version:
        """Replace the table's contents with ``df``, once it is written and ``check`` accepts what was written."""
        previous = self.current(name)
        data = self._write_data(name, df)
        if check is not None:
            check(self.spark.read.schema(df.schema).parquet(data))
        return self._commit(name, previous, df.schema, [{"path": data, "tag": None}])

    def append(self, name: str, df: DataFrame) -> Version:
        """Add the rows of ``df`` to the table, creating it when missing."""
        previous = self.current(name)
        data = self._write_data(name, df)
        parts = [] if previous is None else list(previous.parts)
        parts.append({"path": data, "tag": None})
        schema = df.schema if previous is None else _schema(previous.schema)
        return self._commit(name, previous, schema, parts)

    def replace_tagged(self, name: str, df: DataFrame, tag: str) -> Version:
        """Replace the rows written under ``tag`` (e.g. one load interval), keeping the rest."""
        previous = self.current(name)
        data = self._write_data(name, df)
        parts = [] if previous is None else [p for p in previous.parts if p.get("tag") != tag]
        parts.append({"path": data, "tag": tag})
        schema = df.schema if previous is None else _schema(previous.schema)
        return self._commit(name, previous, schema, parts)

    def replace_partitions(
        self, name: str, df: DataFrame, tag_col: str, tags: Sequence | None, check: Callable[[DataFrame], None] | None = None
    ) -> Version:
        """Replace the rows of the partitions ``tags`` of ``tag_col``, or the whole table (None), in one write.

        ``df`` holds the new rows of those partitions and no others; one without
        rows is dropped. ``check`` may reject the rows once they are written. Small partitions are written as one file, and large ones
        are split over several tasks. Each partition folder becomes the part for
        its tag, and the parts of all other tags are kept. ``tag_col`` is not
        stored.
        """
        previous = self.current(name)
        data = self._write_data(name, df.withColumn(tag_col, F.col(tag_col).cast("string")).hint("rebalance", tag_col), [tag_col])
        if check is not None:
            check(self.spark.read.schema(df.schema).parquet(data))
        written = self.spark.read.schema(f"`{tag_col}` string").parquet(data).distinct().collect()
        wanted = {str(t) for t in tags or ()}
        parts = [] if previous is None or tags is None else [p for p in previous.parts if p.get("tag") not in wanted]
        parts += [{"path": f"{data}/{tag_col}={t}", "tag": t} for t in sorted(r[0] for r in written)]
        schema = df.drop(tag_col).schema if previous is None else _schema(previous.schema)
        return self._commit(name, previous, schema, parts)

    def rows_of_tags(self, name: str, tags: Sequence) -> DataFrame:
        """Rows currently held under any of ``tags``."""
        v = self.current(name)
        schema = _schema(v.schema)
        wanted = {str(t) for t in tags}
        paths = [p["path"] for p in v.parts if p.get("tag") in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def tagged_rows(self, name: str, tag: str) -> DataFrame:
        """Rows currently held under ``tag``."""
        v = self.current(name)
        schema = _schema(v.schema)
        paths = [p["path"] for p in v.parts if p.get("tag") == tag]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
