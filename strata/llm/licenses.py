"""License scans: ordered signature rules over a text's words.

A text is lower-cased (A-Z) and reduced to its terms, joined by single spaces. Each rule has a
*gate* (a word that every match contains), a regular expression over that string and a label;
a rule runs only on texts that hold its gate. Matches are intervals of word positions. A match that
lies inside a match of an earlier tier, or inside a longer one of its own tier, is suppressed;
*phrases* (plain label mentions asked for by the caller) are reported as they stand and neither
suppress nor get suppressed.

Null and empty texts have no words and no detections. Every input row gives one output row, so
repeated rows, ids and null ids are kept as they are; columns other than id and text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.license_rules import SIGNATURES

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_DETECTION = pa.struct(
    [("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("tier", pa.int32()), ("phrase", pa.bool_())]
)
_SCHEMA = "n_words long, detections array<struct<label:string,first_word:long,end_word:long,tier:int,phrase:boolean>>"


@dataclass(frozen=True)
class Rule:
    label: str
    gate: bytes
    pattern: re.Pattern
    tier: int
    phrase: bool = False


def _compiled(words: str) -> re.Pattern:
    return re.compile(rb"(?<![^ ])(?:" + words.encode() + rb")(?![^ ])")


def signature_rules(table: Iterable[str] = SIGNATURES) -> list[Rule]:
    """Rules from tiers of lines ``label gate pattern``; earlier tiers take precedence."""
    rules = []
    for tier, lines in enumerate(table):
        for line in lines.strip().splitlines():
            label, gate, pattern = line.split(maxsplit=2)
            rules.append(Rule(label, gate.encode(), _compiled(pattern), tier))
    return rules


def phrase_rules(phrases: Mapping[str, str]) -> list[Rule]:
    """Plain phrases (words separated by single spaces) to be reported under a label."""
    return [Rule(label, max(text.split(), key=len).encode(), _compiled(re.escape(text)), -1, True) for text, label in phrases.items()]


def _inside(start: np.ndarray, end: np.ndarray, kept: list[tuple[int, int]]) -> np.ndarray:
    """Which intervals lie inside one of ``kept``."""
    if not kept:
        return np.zeros(len(start), bool)
    outer = np.array(sorted(kept))
    reach = np.append(-1, np.maximum.accumulate(outer[:, 1]))
    return reach[np.searchsorted(outer[:, 0], start, "right")] >= end


def detect(text: bytes, rules: list[Rule]) -> tuple[int, list[tuple[str, int, int, int, bool]]]:
    """Number of words of one text, and its detections in the order of their places."""
    words = _WORD.findall(text.lower())
    present = {r.gate for r in rules}.intersection(words)
    if not present:
        return len(words), []
    joined = b" ".join(words)
    found = [(r, m.start(), m.end()) for r in rules if r.gate in present for m in r.pattern.finditer(joined)]
    if not found:
        return len(words), []
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    start = np.searchsorted(gaps, [s for _, s, _ in found])
    end = np.searchsorted(gaps, [e for _, _, e in found]) + 1
    out, kept = [], []
    for tier in sorted({r.tier for r, _, _ in found}):
        own = [i for i, (r, _, _) in enumerate(found) if r.tier == tier]
        hidden = _inside(start[own], end[own], kept) if tier >= 0 else np.zeros(len(own), bool)
        own = sorted((i for i, h in zip(own, hidden) if not h), key=lambda i: (start[i], -end[i]))
        reach = -1
        for i in own:
            if tier >= 0 and end[i] <= reach:
                continue
            reach = max(reach, end[i])
            out.append((found[i][0].label, int(start[i]), int(end[i]), tier, found[i][0].phrase))
            if tier >= 0:
                kept.append((start[i], end[i]))
    return len(words), sorted(out, key=lambda d: d[1:])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``detections`` (label, word interval, tier, phrase)."""
    rules = phrase_rules(phrases or {}) + signature_rules()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [detect((t.as_py() or "").encode(), rules) for t in batch.column(1)]
            rows = [[dict(zip(("label", "first_word", "end_word", "tier", "phrase"), d)) for d in found] for _, found in results]
            columns = [batch.column(0), pa.array([n for n, _ in results], pa.int64()), pa.array(rows, pa.list_(_DETECTION))]
            yield pa.RecordBatch.from_arrays(columns, [batch.schema.names[0], "n_words", "detections"])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(scan, f"id {kind}, {_SCHEMA}").withColumnRenamed("id", id_column)
