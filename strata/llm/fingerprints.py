"""Document fingerprints: invertible Bloom lookup sketches of a text's paragraphs.

A paragraph here is a sentence or a line, whichever ends first. Each paragraph's 64-bit digest (with
its number among equal ones) goes into one cell in each of three parts of a table; a cell keeps the
number, the sum and the check sum of its digests. Subtracting two tables cancels what both texts
share. Cells left with a single digest give it away; taking it out of its other cells frees more,
until all differing digests are recovered. If some remain, larger tables are tried.

Null and empty texts have an empty sketch. Texts are ordered by descending document id, then by their
key; null ids come last, and every row has its own place, repeated or not.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import row_key
from strata.llm.words import mix, word_hashes

HASHES = 3
CELLS = 15  # of a fingerprint, and of the first try
GROWTH = 4
_PARAGRAPH_BYTES = np.array([b not in b".!?\r\n" for b in range(256)])
# Cells held at once when many texts are compared.
BATCH_CELLS = 1_000_000


@dataclass
class Tables:
    """Sketches of several texts, one after the other: ``cells`` per text."""

    cells: int
    count: np.ndarray
    keys: np.ndarray
    checks: np.ndarray

    def minus(self, other: Tables) -> Tables:
        return Tables(self.cells, self.count - other.count, self.keys - other.keys, self.checks - other.checks)


def digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Paragraph digests of all texts, distinct within a text, and the row of each."""
    hashes, at = word_hashes(texts, _PARAGRAPH_BYTES, lower=False)
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(hashes)]
    first = np.flatnonzero(new)
    number = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    return mix(hashes + number.astype(np.uint64)), row


def _places(keys: np.ndarray, row: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each digest, one in each part of its text's table."""
    part = cells // HASHES
    return np.stack([row * cells + k * part + (mix(keys + np.uint64(k + cells)) % np.uint64(part)).astype(np.int64) for k in range(HASHES)])


def _check(keys: np.ndarray) -> np.ndarray:
    return mix(keys ^ np.uint64(0xD6E8FEB86659FD93))


def build_tables(keys: np.ndarray, row: np.ndarray, rows: int, cells: int = CELLS) -> Tables:
    """Sketches of ``rows`` texts with the given digests."""
    t = Tables(cells, np.zeros(rows * cells, np.int64), np.zeros(rows * cells, np.uint64), np.zeros(rows * cells, np.uint64))
    for place in _places(keys, row, cells):
        np.add.at(t.count, place, 1)
        np.add.at(t.keys, place, keys)
        np.add.at(t.checks, place, _check(keys))
    return t


def peel(t: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what differs: digests, their rows, +1 or -1 for the side they are on, and the rows that failed."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    look = np.flatnonzero(np.abs(t.count) == 1)
    while len(look):
        sign = t.count[look]
        keys = np.where(sign > 0, t.keys[look], np.uint64(0) - t.keys[look])
        checks = np.where(sign > 0, t.checks[look], np.uint64(0) - t.checks[look])
        pure = (np.abs(sign) == 1) & (_check(keys) == checks)
        keys, sign, row = keys[pure], sign[pure], look[pure] // t.cells
        order = np.lexsort((keys, row))
        keys, sign, row = keys[order], sign[order], row[order]
        once = np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[: len(keys)]
        keys, sign, row = keys[once], sign[once], row[once]
        found.append((keys, row, sign))
        places = _places(keys, row, t.cells)
        for place in places:
            np.subtract.at(t.count, place, sign)
            np.subtract.at(t.keys, place, np.where(sign > 0, keys, np.uint64(0) - keys))
            np.subtract.at(t.checks, place, np.where(sign > 0, _check(keys), np.uint64(0) - _check(keys)))
        places = np.unique(places)
        look = places[np.abs(t.count[places]) == 1]
    failed = np.unique(np.flatnonzero((t.count != 0) | (t.keys != 0)) // t.cells)
    keys, row, sign = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return keys, row, sign, failed


def differences(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests found in only one text of each pair, with their row and +1 (left) or -1 (right).

    ``left`` and ``right`` are (digests, rows) in row order. Pairs whose tables can't be peeled are
    tried again with tables ``GROWTH`` times as large.
    """
    out, open_, cells = [], np.arange(rows), CELLS
    while len(open_):
        failed = []
        step = max(BATCH_CELLS // cells, 1)
        for at in range(0, len(open_), step):
            some = open_[at : at + step]
            sides = []
            for keys, row in (left, right):
                place = np.minimum(np.searchsorted(some, row), len(some) - 1)
                own = some[place] == row
                sides.append(build_tables(keys[own], place[own], len(some), cells))
            keys, row, sign, bad = peel(sides[0].minus(sides[1]))
            good = ~np.isin(row, bad)
            out.append((keys[good], some[row[good]], sign[good]))
            failed.append(some[bad])
        open_, cells = np.concatenate(failed), cells * GROWTH
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def likeness(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """Share of common paragraphs among all of each pair of texts; 1 if both have none."""
    _, row, sign = differences(left, right, rows)
    only_left, only_right = np.bincount(row[sign > 0], minlength=rows), np.bincount(row[sign < 0], minlength=rows)
    common = np.bincount(left[1], minlength=rows) - only_left
    every = common + only_left + only_right
    return np.where(every > 0, common / np.maximum(every, 1), 1.0)


def fingerprint_texts(t: Tables) -> list[str]:
    """Each sketch as text."""
    rows = len(t.count) // t.cells
    cells = np.concatenate([t.count.astype(np.uint32).view(np.uint8).reshape(rows, -1), t.keys.view(np.uint8).reshape(rows, -1)], axis=1)
    return [base64.b64encode(c.tobytes()).decode() for c in cells]


def with_next(docs: DataFrame) -> DataFrame:
    """Documents by descending id in ranges that end with the first document of the next range.

    Columns part, halo, doc_id, key, text; rows are sorted by part, then halo (the borrowed document
    comes last), then order. The last range ends with the very first document. Only the ranges' bounds
    and one id per range pass through the driver.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", row_key().alias("key"), "text")
    shares = [i / parts for i in range(1, parts)]
    bounds = np.array(sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 10 * parts)).first()[0] or []), reverse=True), np.int64)

    def place(ids: pa.Array) -> pa.Array:
        known = np.searchsorted(-bounds, -ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), "left")
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), len(bounds) + 1, known), pa.int64())

    rows = rows.withColumn("part", F.arrow_udf(place, "long")("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), (-F.col("doc_id")).alias("down"), "key")
    firsts = sorted(rows.groupBy("part").agg(F.min(order).alias("o")).select("part", "o.key").collect())
    borrowed = [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)]
    lent = F.broadcast(spark.createDataFrame(borrowed, "first long, lent long"))
    copies = F.array(F.struct("part", F.lit(False).alias("halo")), F.struct(F.col("lent").alias("part"), F.lit(True).alias("halo")))
    joined = rows.join(lent, F.col("key") == F.col("first"), "left")
    spread = joined.select(F.explode(F.filter(copies, lambda c: c["part"].isNotNull())).alias("c"), "doc_id", "key", "text").select("c.*", "doc_id", "key", "text")
    return spread.repartition("part").sortWithinPartitions("part", "halo", F.col("doc_id").desc_nulls_last(), "key")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited text, and how alike they and the next text are.

    The edited text has its second half replaced by as much of the next document's beginning.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """

    def results(ids: list[int | None], texts: list[str], following: list[str]) -> pa.RecordBatch:
        halves = [len(t) // 2 for t in texts]
        edited = [t[: len(t) - h] + n[:h] for t, h, n in zip(texts, halves, following)]
        own, changed, later = (digests(pa.array(x, pa.large_string())) for x in (texts, edited, following))
        rows = len(ids)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                pa.array(fingerprint_texts(build_tables(*own, rows)), pa.string()), pa.array(fingerprint_texts(build_tables(*changed, rows)), pa.string()),
                pa.array(likeness(own, changed, rows)), pa.array(likeness(own, later, rows)),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row of a batch meets its successor in the next one
        for batch in batches:
            ids, texts, following = [], [], []
            for part, halo, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "halo", "doc_id", "text"))):
                text = text or ""
                if waiting and waiting[0] == part:
                    ids.append(waiting[1])
                    texts.append(waiting[2])
                    following.append(text)
                waiting = None if halo else (part, doc_id, text)
            if ids:
                yield results(ids, texts, following)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).mapInArrow(compare, schema)
