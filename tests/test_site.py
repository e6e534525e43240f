"""The site of each demo: its menu against a plain-Python tree, and what its pages hold."""

from __future__ import annotations

import re
import uuid

import pandas as pd
import pytest
from helpers import valid

from strata.operators.modeling import number_rows


def expected_menu(folder):
    pages = {}
    for table in ("notebooks", "guide_notebooks"):
        exported = pd.read_parquet(f"{folder}/{table}.parquet").set_index("notebook_id")["exported_at"].to_dict()
        for nid, demo, path, _cells in valid(folder, table):
            parts = tuple(p for p in path.split("/") if p)
            if parts:
                pages[demo, parts] = max(pages.get((demo, parts), (exported[nid], nid)), (exported[nid], nid))
    rows = {}
    for (demo, parts), (_, nid) in pages.items():
        own = rows.setdefault(demo, {})
        place = [(0, p) for p in parts]
        for i in range(1, len(parts)):
            own[tuple(place[:i])] = None
        own[(*place[:-1], (1, parts[-1]))] = nid
    return {
        (demo, i, len(place) - 1, ("folder", "page")[place[-1][0]], place[-1][1], "/".join(p for _, p in place), own[place])
        for demo, own in rows.items() for i, place in enumerate(sorted(own))
    }


def test_rows_of_a_large_group_are_numbered_without_gaps(spark):
    rows = [("big", i * 7 % 1000) for i in range(1000)] + [("small", 3), ("small", 1)]
    got = number_rows(spark.createDataFrame(rows, "g string, k long").repartition(5), "g", "k", "n").collect()
    assert {(r["g"], r["k"], r["n"]) for r in got} == {("big", i, i) for i in range(1000)} | {("small", 1, 0), ("small", 3, 1)}
