"""Compression of vectors into one short code per part (product quantisation).

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry
of that part's codebook. Components are whole 256ths, so all sums and distances are exact and
the codes don't depend on how the rows are spread over tasks.

The nearest entry is found by Orchard's search: every entry has a list of all entries by
distance. From the best entry so far, its list is followed; a nearer entry takes its place and
the search goes on in that one's list. Once the list is beyond twice the distance of the best
entry, the triangle inequality rules out the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.keys import sent_if_small
from lapse.operators.ranking import materialize
from lapse.session import checkpoint_dir

SCALE = 256

#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27

_ROWS_AT_ONCE = 20_000


class Codebook:
    """The entries for one part position, with each entry's neighbours by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.neighbours = gaps.argsort(axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)
        self.by_first = entries[:, 0].argsort(kind="stable")

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ties go to the lower number.

        All parts are searched together, one step of their lists at a time.
        """
        size = len(self.entries)
        # Any start is right. One that is near in the first component saves steps.
        place = np.searchsorted(self.entries[self.by_first, 0], parts[:, 0])
        best = self.by_first[np.minimum(place, size - 1)]
        distance = ((parts - self.entries[best]) ** 2).sum(axis=1)
        seen = np.zeros((len(parts), size), bool)
        seen[np.arange(len(parts)), best] = True
        step = np.zeros(len(parts), np.int64)
        active = np.arange(len(parts))
        while len(active):
            entry = self.neighbours[best[active], step[active]]
            # Distances are squared, so twice the distance is four times as much.
            within = self.gaps[best[active], step[active]] <= 4 * distance[active]
            active, entry = active[within], entry[within]
            step[active] += 1
            unseen = ~seen[active, entry]
            fresh, entry = active[unseen], entry[unseen]
            seen[fresh, entry] = True
            new = ((parts[fresh] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (new < distance[fresh]) | ((new == distance[fresh]) & (entry < best[fresh]))
            improved = fresh[nearer]
            best[improved], distance[improved], step[improved] = entry[nearer], new[nearer], 0
            active = active[step[active] < size]
        return best, distance


def _whole(vectors: pa.Array, parts: int) -> Iterator[np.ndarray]:
    """Whole components by vector, part position and place in the part, some rows at a time."""
    for begin in range(0, len(vectors), _ROWS_AT_ONCE):
        some = vectors.slice(begin, _ROWS_AT_ONCE)
        values = some.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(
            len(some), parts, -1)


def _usable(vector: str, parts: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0), F.lit(False))


def _improved(kept: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down."""
    parts, entries, width = books.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Codebook(book) for book in books]
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for values in _whole(batch[0], parts):
                for position, book in enumerate(searched):
                    nearest, _ = book.nearest(values[:, position])
                    np.add.at(sums[position, :, :width], nearest, values[:, position])
                    sums[position, :, width] += np.bincount(nearest, minlength=entries)
        flat = sums.reshape(-1)
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_pydict({"place": place, "n": flat[place]})

    # One number for each component of each entry, whatever the number of vectors.
    totals = kept.select(vector).mapInArrow(add_up, "place long, n long").groupBy("place").agg(
        F.sum("n").alias("n")).toArrow()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[totals["place"].to_numpy()] = totals["n"].to_numpy()
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[:, :, width:]
    return np.where(used > 0, sums[:, :, :width] // np.maximum(used, 1), books)


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                  parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Entries by part position, number and place in the part.

    They start as the parts of the vectors with the smallest keys and are improved over all
    vectors in each round. Fewer vectors give fewer entries; none give an empty array.
    """
    kept = vectors.where(_usable(vector, parts))
    first = kept.select(key, vector).orderBy(F.asc_nulls_last(key), vector).limit(entries).collect()
    same = [row[1] for row in first if len(row[1]) == len(first[0][1])]
    if not same:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(same[0])
    books = np.concatenate(list(_whole(pa.array(same), parts))).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _improved(kept.where(F.size(vector) == width), vector, books)
    return books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def with_codes(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Add columns code (two hex digits a part) and error (squared distance, all parts).

    Left out are rows whose vector is null, has a null or non-finite component, or has another
    length than the codebooks. Components beyond half a million are cut to that. Columns named
    code or error are replaced.
    """
    parts, entries, width = books.shape
    if not entries:
        return vectors.limit(0).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")})

    @F.arrow_udf("struct<code:string,error:long>")
    def encode(values: pa.Array) -> pa.Array:
        searched = [Codebook(book) for book in books]
        codes, errors = [], []
        for whole in _whole(values, parts):
            found = [book.nearest(whole[:, i]) for i, book in enumerate(searched)]
            numbers = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            codes += [row.tobytes().hex() for row in numbers]
            errors.append(sum(distance for _, distance in found))
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.string()), pa.array(np.concatenate([np.zeros(0, np.int64), *errors]))],
            ["code", "error"])

    kept = vectors.where(_usable(vector, parts) & (F.size(vector) == parts * width))
    found = "_found_code"
    return kept.withColumn(found, encode(vector)).withColumns(
        {"code": F.col(found)["code"], "error": F.col(found)["error"]}).drop(found)


def compression_report(vectors: DataFrame, books: np.ndarray, key: str = "vec_id",
                       vector: str = "embedding", label: str = "label") -> DataFrame:
    """Code and error of each vector, with the errors summed over its label.

    Null labels belong together. Sums are made before rows meet, so a frequent label is no
    large group.
    """
    checkpoint_dir(vectors.sparkSession)
    coded = materialize(with_codes(vectors, books, vector).select(key, label, "code", "error"),
                        "vector-codes")
    sums = sent_if_small(coded.groupBy(F.col(label).alias("_label")).agg(
        F.sum("error").alias("label_error")))
    return coded.join(sums, F.col(label).eqNullSafe(F.col("_label"))).select(
        key, "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
