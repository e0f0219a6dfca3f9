"""Removing lines that many documents share, from counts kept in levelled sorted runs.

How many documents hold a line is stored as runs: tables of line hashes sorted
by hash, with the number of documents each. A new batch of documents adds one
small run to the lowest level, and a level that is full is merged into one run
of the next. So a batch costs as much as its own lines, not as all lines seen.

A line that a run already shows in enough documents is settled: later batches
leave it out by an anti-join with the runs, so that the commonest lines are not
stored again and again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.sources.store import new_run_dir

#: Everything from tab to carriage return, and the blank.
BLANKS = " \t\n\x0b\f\r"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A to Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def lines_of(text: Column) -> Column:
    """The text's lines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Document counts of lines, stored under the cluster's shared folder."""

    def __init__(self, spark: SparkSession, settled_at: int, fanout: int = 4):
        self.spark = spark
        self.settled_at = settled_at
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]
        self._root = new_run_dir(spark, "line-runs")
        self._written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self._root}/{self._written}"
        self._written += 1
        run.sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("line bigint, docs bigint").parquet(*paths)

    def add(self, lines: DataFrame) -> None:
        """Count a batch: one row with the hash ``line`` per document and distinct line.

        Lines that an earlier run has settled are left out of the new run.
        """
        run = lines.groupBy("line").agg(F.count("*").alias("docs"))
        earlier = [p for level in self.levels for p in level]
        if earlier:
            settled = self._read(earlier).where(F.col("docs") >= self.settled_at).select("line")
            run = run.join(settled.hint("merge"), "line", "left_anti")
        self._write(run, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._read(full).groupBy("line").agg(F.sum("docs").alias("docs")), level + 1)
            level += 1

    def shared(self, docs: int) -> DataFrame:
        """The lines counted in at least ``docs`` documents, which may not exceed ``settled_at``."""
        if docs > self.settled_at:
            raise ValueError(f"lines are counted up to {self.settled_at} documents, not {docs}")
        paths = [p for level in self.levels for p in level]
        return self._read(paths).groupBy("line").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= docs).select("line")


def drop_shared_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    most_lost: float = 1.0,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove all copies of lines that at least ``min_docs`` documents hold.

    Lines are compared by ``line_key``; keys shorter than ``min_chars`` stay. A
    document that would lose more than the part ``most_lost`` of its characters
    stays as it is: it is a copy rather than a text with boilerplate. The
    documents are counted in ``batches`` parts.

    Returns the columns of ``docs`` with the text rebuilt from the lines left (""
    when none is), and ``n_lines`` and ``n_dropped``, which replace columns of
    those names. A null text counts as one empty line. Rows with equal ids count
    as one document; rows with a null id too.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped") or c in (id_col, text_col)]
    digest = lambda line: F.xxhash64(line_key(line))
    long_enough = lambda line: F.char_length(F.btrim(line, F.lit(BLANKS))) >= min_chars
    keys = F.array_distinct(F.transform(F.filter(lines_of(F.col(text_col)), long_enough), digest))
    found = docs.select(F.col(id_col).alias("id"), F.explode(keys).alias("line")).distinct()

    runs = LineRuns(docs.sparkSession, settled_at=min_docs)
    for part in range(batches):
        runs.add(found.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == part).select("line"))

    # A key of its own makes Spark shuffle both sides, so that it can split the rows of a very common line.
    key = F.bitwise_not("line").alias("key")
    hot = found.select("id", "line", key).join(runs.shared(min_docs).select(key), "key").groupBy("id").agg(F.collect_set("line").alias("hot"))
    d, h = docs.select(F.struct(*own).alias("row"), F.col(id_col).alias("id")).alias("d"), hot.alias("h")
    joined = d.join(h, F.col("d.id").eqNullSafe(F.col("h.id")), "left").select("row", "hot")
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    left = F.filter(lines_of(text), lambda line: ~(long_enough(line) & F.array_contains("hot", digest(line))))
    judged = joined.select("row", "hot", F.when(F.col("hot").isNotNull(), left).alias("left"))
    rebuilt = F.array_join("left", "\n")
    whole = F.col("left").isNull()
    if most_lost < 1:
        whole |= F.char_length(text) - F.char_length(rebuilt) > F.lit(most_lost) * F.char_length(text)
    n_lines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return judged.select(
        *[F.when(whole, text).otherwise(rebuilt).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in own],
        n_lines.cast("bigint").alias("n_lines"),
        F.when(whole, 0).otherwise(n_lines - F.size("left")).cast("bigint").alias("n_dropped"),
    )
