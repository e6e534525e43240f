"""How a chain of filters interacts: what each filter removes, in every order of the filters.

Documents are counted once by part and by the set of filters that they fail. With n filters, that is a
tensor of 2 x 2 x ... x 2 counts per part. Everything else follows from it by contraction: along each
axis, a pair of weights selects the documents that pass (1, 0), fail (0, 1), or all of them (1, 1). For
a step of an order, earlier filters' axes select *pass*, the step's own *fail*, later ones *all*.

A condition that is null counts as passed. Rows that repeat are counted each. An empty table has no parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def _count(tensor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Contract a tensor (2, ..., 2, marks) with one pair of weights per axis, for each row of ``weights``."""
    axes = "abcdefghij"[: tensor.ndim - 1]
    return np.einsum(f"{axes}z,{','.join('y' + a for a in axes)}->yz", tensor, *np.moveaxis(weights, 1, 0), optimize=True)


def interactions(tensor: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """One row per order of the filters and step.

    ``tensor`` has an axis per filter (0: passed, 1: failed); its last axis holds the number of documents
    and that of each mark. The columns are filter_order, step, kept, removed, redundant, unique_fails,
    shapley, and an array ``lost`` of the marked documents that the step removes.
    """
    n = len(names)
    steps = [(order, i) for order in permutations(range(n)) for i in range(n)]

    def select(earlier: tuple, own: tuple, later: tuple) -> np.ndarray:
        weights = np.empty((len(steps), n, 2), np.int64)
        for row, (order, i) in enumerate(steps):
            weights[row, order[:i]], weights[row, order[i]], weights[row, order[i + 1 :]] = earlier, own, later
        return _count(tensor, weights)

    removed = select(PASS, FAIL, ALL)
    own = np.array([order[i] for order, i in steps])
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, own, removed[:, 0])
    return pd.DataFrame({
        "filter_order": ["".join(names[f] for f in order) for order, _ in steps], "step": [i + 1 for _, i in steps],
        "kept": select(PASS, PASS, ALL)[:, 0], "removed": removed[:, 0], "redundant": select(ALL, FAIL, ALL)[:, 0] - removed[:, 0],
        "unique_fails": select(PASS, FAIL, PASS)[:, 0], "shapley": shapley[own], "lost": list(removed[:, 1:]),
    })


def audit_filters(docs: DataFrame, part: Column, filters: Mapping[str, Column], marks: Mapping[str, Column]) -> DataFrame:
    """Per part, order of the filters and step: kept, removed, redundant, unique_fails, shapley and a count per mark.

    ``filters`` maps up to ten one-letter names to the condition under which a document fails. ``marks``
    maps a column's name to a condition; it counts such documents among those that the step removes.
    ``redundant`` counts documents that fail the step's filter but were removed earlier, ``unique_fails``
    those that fail no other filter. ``shapley`` sums what the filter removes over all orders.
    """
    names, marked = list(filters), list(marks)
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    cells = docs.select(part.alias("part"), failed.alias("failed"), *[c.alias(m) for m, c in marks.items()]).groupBy("part", "failed").agg(
        F.count("*").alias("documents"), *[F.count_if(m).alias(m) for m in marked]
    )

    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((2,) * len(names) + (1 + len(marked),), np.int64)
        for failed, *counts in rows[["failed", "documents", *marked]].itertuples(index=False):
            tensor[tuple(failed >> i & 1 for i in range(len(names)))] = counts
        out = interactions(tensor, names)
        for i, mark in enumerate(marked):
            out[mark] = [lost[i] for lost in out["lost"]]
        return out.drop(columns="lost").assign(part=key[0])

    counts = ["kept", "removed", "redundant", "unique_fails", *marked, "shapley"]
    schema = f"part {cells.schema['part'].dataType.simpleString()}, filter_order string, step int, {', '.join(f'`{c}` long' for c in counts)}"
    return cells.groupBy("part").applyInPandas(lambda key, rows: report(key, rows)[["part", "filter_order", "step", *counts]], schema)
