"""Drawing the documents of a corpus that are most like a target collection.

Every run of one to three words is a feature, and its checksum picks one of a
fixed number of buckets. How much more often a bucket occurs in the target than
in the corpus is its gain; a document's weight is the sum of its features'
gains. Noise from a hash of the id turns "the highest scores" into a draw in
proportion to the exponential of the weights, without replacement.

Texts are handled as UTF-8 bytes: one table of 256 bytes lower-cases A to Z and
blanks every separator, and the checksum of a run goes on from that of the run
without its last word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.llm.graph import kept
from vendra.llm.order import numbered
from vendra.llm.words import batch

#: Letters, digits and all bytes of other characters stay; everything else separates words.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def features(text: bytes | None, buckets: int) -> tuple[int, np.ndarray]:
    """How many words the text has, and the bucket of each run of one to three words."""
    words = (text or b"").translate(_TABLE).split()
    more = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, more, one))
    three = list(map(crc32, more[1:], two))
    return len(words), np.array(one + two + three, np.int64) % buckets


def _texts(b: pa.RecordBatch) -> Iterator[bytes | None]:
    column = b["text"].cast(pa.large_binary())
    return (x.as_py() for x in column)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (a column ``text``) fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for b in batches:
            for text in _texts(b):
                seen.update(features(text, buckets)[1].tolist())
        yield batch(bucket=np.array(list(seen), np.int64), times=np.array(list(seen.values()), np.int64))

    counts = np.zeros(buckets, np.int64)
    for r in texts.mapInArrow(counted, "bucket bigint, times bigint").groupBy("bucket").agg(F.sum("times").alias("times")).collect():
        counts[r["bucket"]] = r["times"]
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, 1,000 times the logarithm of its smoothed share of the target over that of the corpus, rounded down."""
    t_all, s_all = int(target.sum()) + len(target), int(corpus.sum()) + len(corpus)
    ratios = ((t + 1) * s_all / ((s + 1) * t_all) for t, s in zip(target.tolist(), corpus.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    buckets: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words, those like ``target`` more likely.

    Returns a row per document: ``id_col``, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``, from 1 for the highest
    score; ties go to the smaller id. Documents that are not drawn have no rank.

    Null and empty texts have no words and weight 0. Repeated rows are documents
    of their own with equal scores. Null ids share one noise. An empty target
    gives common features the lowest gains, so rare ones are preferred.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gain = gains(bucket_counts(target.select(F.col(text_col).alias("text")), buckets), bucket_counts(texts.select("text"), buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(n, len(found), int(gain[found].sum())) for n, found in map(partial(features, buckets=buckets), _texts(b))]
            words, found, weight = np.array(rows, np.int64).reshape(-1, 3).T
            yield batch(id=b["id"], n_words=words, n_features=found, weight=weight)

    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(weighed, f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(part))))

    placed = numbered(kept(rows.withColumn("drawn", F.col("n_words") >= min_words)), "drawn", [F.desc("score"), F.asc("id")])
    rank = F.when(F.col("drawn") & (F.col("pos") < F.floor(F.col("size") * percent / 100)), F.col("pos") + 1)
    return placed.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", rank.alias("rank"))
