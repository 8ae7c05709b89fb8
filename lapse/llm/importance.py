"""Choosing documents that read like a target collection (importance resampling).

Texts are compared by runs of one to three words, hashed into buckets. A bucket that is more
frequent in the target than in the documents has a positive gain. A document's weight is the
sum over its runs, and documents are drawn without replacement with probabilities that grow
with exp(weight / 1000), by adding seeded Gumbel noise and taking the highest scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from lapse.llm.words import FOLD
from lapse.operators.ranking import materialize, positions

#: Runs of ASCII letters and digits and of characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words in the longest run.
LONGEST = 3

_BYTES_AT_ONCE = 200_000


@cache
def _splitter() -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


def _parts(text: bytes) -> Iterator[bytes]:
    """The text in parts that end between words, since offsets take many times its memory."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + _BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[begin:end]
        begin = end


def run_buckets(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words in each part of a text, and the bucket of each run that ends there.

    A run goes from the offset pair of its first word to that of its last one. Its words count
    as joined by one space, so its checksum goes on from that of the run without its last word.
    """
    before: list[bytes] = []
    for part in _parts(text.translate(FOLD)):
        # Read as Latin-1, each byte is one character, so offsets are places in the bytes.
        offsets = _splitter().pre_tokenize_str(part.decode("latin-1"))
        words = before + [part[start:end] for _, (start, end) in offsets]
        following = [b" " + word for word in words]
        sums: Iterable[int] = map(crc32, words)
        found = []
        for length in range(1, LONGEST + 1):
            if len(words) < length:
                break
            sums = list(sums)
            found.append(np.array(sums[max(0, len(before) - length + 1):], np.uint32))
            sums = map(crc32, following[length:], sums)
        if found:
            yield len(offsets), np.concatenate(found) % buckets
        before = words[max(0, len(words) - LONGEST + 1):]


def with_runs(texts: DataFrame, text: str = "text", buckets: int = 10_000) -> DataFrame:
    """Replace the text by n_words and runs, the bucket numbers of all its runs in 4 bytes or less.

    Null texts have none.
    """
    kind = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("struct<n_words:long,runs:binary>")
    def find(values: pa.Array) -> pa.Array:
        counts, runs = [], []
        for value in values.cast(pa.large_binary()):
            found = list(run_buckets(value.as_py() or b"", buckets))
            counts.append(sum(n for n, _ in found))
            runs.append(b"".join(part.astype(kind).tobytes() for _, part in found))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(runs, pa.binary())],
                                          ["n_words", "runs"])

    return texts.withColumn("_runs", find(text)).drop("n_words", "runs", text).select(
        "*", "_runs.*").drop("_runs")


def bucket_counts(runs: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch[0]:
                counts += np.bincount(np.frombuffer(value.as_py(), kind), minlength=buckets)
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": place, "n": counts[place]})

    totals = runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, with one run more in each."""
    in_docs, in_target = float(docs.sum() + len(docs)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_docs / ((s + 1.0) * in_target)))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def draw_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
                   percent: int = 5, min_words: int = 20, seed: int = 42,
                   buckets: int = 10_000) -> DataFrame:
    """Weight and score of every document, and the rank of the drawn ones (else null).

    Of the documents with min_words words or more, the given percentage is drawn, rounded
    down. Equal scores are ranked by key. Columns: the key, n_words, n_features, weight, score
    and rank; other columns of the documents don't matter. Null and empty texts have no words
    and weight 0. A null key counts as an empty one in the noise and is ranked last among
    equals; rows with the same key get the same noise and each its own rank. An empty target
    gives every document gains from its own frequencies alone.
    """
    # Finding the runs takes nearly all the time, so they are stored for the second use.
    runs = materialize(with_runs(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")),
                                 "_text", buckets), "word-runs")
    wanted = with_runs(target.select(F.col(text).alias("_text")), "_text", buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))
    kind = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("struct<n_features:long,weight:long>")
    def weigh(values: pa.Array) -> pa.Array:
        found = [np.frombuffer(value.as_py(), kind) for value in values]
        return pa.StructArray.from_arrays(
            [pa.array([len(own) for own in found], pa.int64()),
             pa.array([int(gains[own].sum()) for own in found], pa.int64())],
            ["n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_key").cast("string"), F.lit(""))),
                    256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    noise = F.floor(-1000 * F.log(-F.log(uniform))).cast("long")
    weighed = materialize(runs.select("_key", "n_words", weigh("runs").alias("w")).select(
        F.col("_key").alias(key), "n_words", "w.*", (F.col("w.weight") + noise).alias("score")),
        "importance")
    eligible = weighed.where(F.col("n_words") >= min_words)
    drawn = eligible.count() * percent // 100
    ranked = positions(eligible, [F.desc("score"), F.asc_nulls_last(key)], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", rank).unionByName(
        weighed.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))
