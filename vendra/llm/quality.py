"""Quality rules for documents: their own words and lines, and lines their site repeats.

The base rules need one document at a time: how many words it has, and how many
of them stand in three-word windows that occur again. The other rule looks
across documents. Lines are normalised, hashed and counted per host; those that
too many documents of a host hold are its boilerplate. A document that consists
mostly of them, or is too short without them, is rejected.

Copies of one document would make all its lines look like boilerplate. So a
line counts once for each different text that holds it, however often the text
was copied and however often the line stands in it.

Everything is a DataFrame expression. Only hashes of lines are shuffled; counts
are aggregated before the shuffle, so that a host with a third of all documents
makes no large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.llm.lines import BLANKS, lines_of

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50

_WORD_BREAK = "[ \\t\\n\\x0B\\f\\r]+"
_SYMBOLS = "#*$%&|<>"


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the columns of the base rules, replacing columns of those names.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in windows of three that occur twice or more in
    the text; and ``base_failed``. Null texts count as empty.
    """
    own = [c for c in docs.columns if c not in COUNTS]
    text = F.coalesce(F.col(text_col), F.lit(""))
    without = lambda chars: F.translate(text, chars, "")
    n_words = F.size("_words")
    window = lambda k: F.slice("_words", k, F.greatest(n_words - 2, F.lit(0)))
    three = F.arrays_zip(window(1).alias("a"), window(2).alias("b"), window(3).alias("c"))
    hashes = F.transform(three, lambda w: F.xxhash64(w))
    filled = F.filter(lines_of(text), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    step = docs.select(
        *own,
        F.array_remove(F.split(text, _WORD_BREAK), "").alias("_words"),
        F.char_length(without(BLANKS)).cast("bigint").alias("word_chars"),
        (F.octet_length(text) - F.octet_length(without(_SYMBOLS))).cast("bigint").alias("n_symbols"),
        filled.alias("_lines"),
    )
    kept = [*own, "word_chars", "n_symbols"]
    repeats = (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")
    step = step.select(
        *kept, n_words.cast("bigint").alias("n_words"), repeats.alias("n_dup_lines"), hashes.alias("_windows")
    )
    kept += ["n_words", "n_dup_lines"]
    # Equal windows are neighbours once sorted; most texts have few and skip that.
    twice = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.select(*kept, F.when(twice, placed).alias("_sorted"))
    size = F.size("_sorted")
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.slice("_sorted", 1, size - 1))
    after = F.slice("_sorted", 2, size)
    trio = F.arrays_zip(F.col("_sorted").alias("own"), before.alias("before"), after.alias("after"))
    equal = lambda t, other: F.coalesce(t["own"]["h"] == t[other]["h"], F.lit(False))
    found = F.filter(trio, lambda t: equal(t, "before") | equal(t, "after"))
    places = F.sort_array(F.transform(found, lambda t: t["own"]["i"]))
    step = step.select(*kept, F.when(size > 0, places).alias("_at"))
    gaps = F.zip_with("_at", F.slice("_at", 2, F.size("_at")), lambda a, b: F.least(F.lit(3), b - a))
    repeated = F.coalesce(F.aggregate(gaps, F.lit(0), lambda s, x: s + x), F.lit(0)).cast("bigint")
    step = step.select(*kept, repeated.alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return step.withColumn("base_failed", failed)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def site_lines(
    docs: DataFrame,
    most_docs: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """The boilerplate of each document: lines that more than ``most_docs`` documents of its host hold.

    Documents with the same text count once. Lines are compared without case,
    digits' values and blanks at the ends; a null host is one more host. Returns
    ``id``, ``lines`` (hashes, see ``line_hash``), ``share`` (their part of the
    document's characters) and ``words_left`` (words in its other lines), for
    documents that have any. Rows with the same id are judged together.
    """
    lines = F.filter(lines_of(F.col(text_col)), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = lambda line: F.size(F.array_remove(F.split(line, _WORD_BREAK), ""))
    sized = F.transform(
        lines, lambda line: F.struct(line_hash(line).alias("line"), F.char_length(line).alias("chars"), words(line).alias("words"))
    )
    host, whole = F.xxhash64(host_col).alias("host"), F.xxhash64(text_col).alias("whole")
    rows = docs.select(F.col(id_col).alias("id"), host, whole, F.explode(sized).alias("s"))
    rows = rows.select("id", "host", "whole", "s.*")
    seen = rows.select("host", "line", "whole").distinct()
    often = seen.groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > most_docs)
    # A key of its own makes Spark shuffle both sides for the join, so that it can split the rows of a common line.
    key = F.xxhash64("host", "line").alias("key")
    often = often.select(key, F.lit(True).alias("often"))
    judged = rows.select("id", key, "line", "chars", "words").join(often, "key", "left")
    found = F.when(F.col("often"), F.col("chars")).otherwise(0)
    hashes = F.collect_set(F.when(F.col("often"), F.col("line")))
    share = F.sum(found) / F.sum("chars")
    left = F.sum(F.when(F.col("often"), 0).otherwise(F.col("words"))).alias("words_left")
    return judged.groupBy("id").agg(hashes.alias("lines"), share.alias("share"), left).where("share > 0")


def line_hash(line: Column) -> Column:
    """Hash of a line for counting: lower case, every number as 0, no blanks at the ends."""
    return F.xxhash64(F.lower(F.btrim(F.regexp_replace(line, "[0-9]+", "0"), F.lit(BLANKS))))


def judge(
    docs: DataFrame,
    most_docs: int = 50,
    most_share: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Apply all rules: one row per document with its counts, ``site_share`` and ``kept``.

    A document is kept if the base rules pass, at most ``most_share`` of its
    characters are boilerplate of its host, and at least ``MIN_WORDS`` words are
    left without it. Returns ``id_col`` and those columns.
    """
    counted = with_counts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text").drop("text")
    d, s = counted.alias("d"), site_lines(docs, most_docs, id_col, text_col, host_col).select("id", "share", "words_left").alias("s")
    share = F.coalesce("s.share", F.lit(0.0))
    good = ~F.col("base_failed") & (share <= most_share) & (F.coalesce("s.words_left", F.lit(MIN_WORDS)) >= MIN_WORDS)
    return d.join(s, F.col("d.id").eqNullSafe(F.col("s.id")), "left").select(
        F.col("d.id").alias(id_col), *COUNTS, share.alias("site_share"), good.alias("kept")
    )


def keep_good(
    docs: DataFrame,
    most_docs: int = 50,
    most_share: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """The documents that pass all rules, without the boilerplate lines of their host; same columns as ``docs``.

    Rows with the same id stay if one of them passes.
    """
    own = docs.columns
    # The verdicts are aggregated by id, so that Spark can't move the filter, and all counts with it, into the scan.
    counted = with_counts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    good = counted.groupBy("id").agg(F.min("base_failed").alias("failed")).where("not failed").alias("g")
    s = site_lines(docs, most_docs, id_col, text_col, host_col).alias("s")
    good = good.join(s, F.col("g.id").eqNullSafe(F.col("s.id")), "left").where(
        f"share is null or (share <= {most_share} and words_left >= {MIN_WORDS})"
    )
    rows = docs.select(F.struct(*own).alias("_row"), F.col(id_col).alias("_id"))
    joined = rows.join(good.select("g.id", "lines"), F.col("_id").eqNullSafe(F.col("id")))
    text = F.col("_row")[text_col]
    left = F.array_join(F.filter(lines_of(text), lambda line: ~F.array_contains("lines", line_hash(line))), "\n")
    cleaned = F.when(F.col("lines").isNull(), text).otherwise(left)
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in own])
