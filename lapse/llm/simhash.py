"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most four bits are linked. Candidates come from the Golay
code: a fingerprint is cut into three segments, and among four flipped bits either

* one segment has no flip and another at most two, or
* two segments have one flip each, so a half of each is intact, and the third at most two.

So the keys join each nearby codeword of a segment with another whole segment, or with a
half of both others. Fingerprints that share a key are compared, and each connected group
in a bucket is reported as a star.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.components import connected_components
from lapse.llm.golay import BITS, nearby_codewords
from lapse.session import checkpoint_dir

#: The largest distance that the keys above are complete for.
MAX_BITS = 4

#: Lowest bit and width of each segment, and the width of its lower half.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HALF = 11

_SHINGLES_AT_ONCE = 20_000


def text_fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint as a signed 64-bit integer; zero for a text without words.

    Words are separated by ASCII white space, with A-Z lower-cased. A bit is set if more
    than half of the shingles have it set in their XXH64 hash. Repeated shingles count
    each time; a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for begin in range(0, total, _SHINGLES_AT_ONCE):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), seed)
             for i in range(begin, min(total, begin + _SHINGLES_AT_ONCE))], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4,
                     seed: int = 42) -> DataFrame:
    """Add column fingerprint (long, never null) of the whole text; null text is empty."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(text.as_py() or b"", shingle, seed)
                         for text in texts], pa.int64())

    return docs.withColumn("fingerprint", fingerprint(F.col(text).cast("binary")))


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all fingerprints in a row, and where those of each begin."""
    bits = fingerprints.view(np.uint64)
    segments = [((bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)
                for shift, width in _SEGMENTS]
    halves = [(segment & (1 << _HALF) - 1, segment >> _HALF) for segment in segments]
    kinds = []
    for i, segment in enumerate(segments):
        near = nearby_codewords(segment).astype(np.int64) << BITS
        j, k = (i + 1) % 3, (i + 2) % 3
        intact = [segments[j], segments[k]] + [
            a << (_HALF + 1) | b for a in halves[j] for b in halves[k]]
        kinds += [near | other[:, None] for other in intact]
    keys = np.sort(np.concatenate(
        [keys | (kind << (BITS + 12)) for kind, keys in enumerate(kinds)], axis=1), axis=1)
    new = np.ones(keys.shape, dtype=bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return keys[new], np.concatenate(([0], np.cumsum(new.sum(axis=1))))


def link_stars(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """For each fingerprint linked in this group: itself and the first of its component."""
    bits = group.view(np.uint64)  # of signed numbers, the bits of the absolute value count
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
    label, before = np.arange(len(group)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(near, label, len(group)).min(axis=1)
    moved = np.flatnonzero(label != np.arange(len(group)))
    return list(zip(group[moved].tolist(), group[label[moved]].tolist()))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS,
                        block: int = 1024) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within max_bits of each other.

    The input has one distinct long column, fingerprint. A key held by more than `block`
    fingerprints is cut into parts, and each pair of parts is compared by a task of its
    own, so no group grows with the data and no pair is left out.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"keys are complete up to {MAX_BITS} differing bits")

    @F.arrow_udf("array<long>")
    def keys(values: pa.Array) -> pa.Array:
        found, begins = fingerprint_keys(values.to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found))

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def stars(groups: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in link_stars(
            group.values.to_numpy(zero_copy_only=False), max_bits)] for group in groups]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    # A fixed number of partitions: a few megabytes of fingerprints have many keys.
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = fingerprints.repartition(partitions).select(
        "fingerprint", F.explode(keys("fingerprint")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    # Spark takes the keys to be as small as the fingerprints that they are made from, so without
    # the hint it may collect all of them to send them to every worker.
    groups = (
        keyed.hint("merge").join(shared, "key")
        .select("key", "fingerprint", F.explode(pairs).alias("pair"))
        .groupBy("key", "pair").agg(F.collect_list("fingerprint").alias("fingerprints"))
        .where(F.size("fingerprints") > 1))
    return groups.select(F.explode(stars("fingerprints")).alias("edge")).select("edge.*").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, fingerprint (hexadecimal) and component_id.

    component_id is the smallest id among all documents reachable over links of at most
    max_bits differing bits. Documents without words share fingerprint zero and are linked
    like any other. Rows with a null id keep a row of their own and take part in linking;
    their component_id is null only if every id in the component is.
    """
    checkpoint_dir(docs.sparkSession)
    marked = with_fingerprint(docs.select(doc_id, text), text, shingle).select(
        doc_id, "fingerprint").checkpoint()
    lowest = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("lowest"))
    roots = connected_components(
        linked_fingerprints(lowest.select("fingerprint"), max_bits), "a", "b")
    rooted = lowest.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    labels = rooted.join(components, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(
        doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
