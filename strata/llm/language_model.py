"""Class-based bigram language model: every word belongs to a class, and classes follow contexts.

``P(text) = product of P(class | context of the previous word) * P(word | class)``, up to and including
an end mark.

* Token counts cover every training text. Spark sums them per word (by 64-bit hash).
* Contexts are few. The exchange algorithm forms them: each of ``units`` word groups moves to the one
  that raises the likelihood of all training bigrams most, until none moves. The most frequent words
  are groups of their own; all others are grouped by their last two bytes, so every word, seen or not,
  has a context. The groups' bigram counts are a table of at most ``units`` squared numbers.
* Classes start as the contexts' words. Then every training word, however rare, moves to the class that
  makes its own occurrences likeliest, by the contexts that it follows. Spark counts these per word and
  moves all words at once; only the table of contexts by classes is sent to the tasks. Words with few
  occurrences lean on those of their ending. Words that training has not seen have their ending's class.
* Scoring reads each text once. Counts and classes of the most frequent words (at most ``hot_words``)
  are sent to the tasks; the rarer words of all texts are joined with the full vocabulary.

Null and empty texts consist of the end mark only. Rows are scored one by one, so repeated rows and
ids are kept. Without training texts, every word is as unlikely as any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import word_hashes_and_endings

ENDINGS = 255
_HALF = 0.5
# How many occurrences the contexts of its ending count for when a word chooses its class.
ENDING_WEIGHT = 2.0
# Bytes of text that are counted or scored at once: bounds the working memory (about 200 bytes per word).
PORTION = 4_000_000


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def portions(batches: Iterator[pa.RecordBatch], text: int = 0) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``PORTION`` bytes in column number ``text``, or one row."""
    for batch in batches:
        ends = np.append(0, np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(), dtype=np.int64))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + PORTION, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def token_counts(texts: DataFrame) -> DataFrame:
    """Count of each word over all texts: ``word`` (hash), ``ending`` (group of its last bytes), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, _, endings = word_hashes_and_endings(batch.column(0))
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(words), pa.array(endings[first] % ENDINGS), pa.array(n)], ["word", "ending", "n"])

    return texts.mapInArrow(count, "word long, ending long, n long").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 10) -> np.ndarray:
    """Class of each word group by the exchange algorithm; group 0 (the text boundary) keeps class 0.

    ``pairs[v, w]`` counts group w after group v. The likelihood of class bigrams is the sum of
    n log n over class pairs less the same sum over both margins.
    """
    units = len(pairs)
    order = np.argsort(-pairs.sum(0), kind="stable")
    order = order[order != 0]
    of = np.zeros(units, np.int64)
    of[order] = 1 + np.arange(units - 1) % (classes - 1)
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in order:
            own, self_pairs = of[w], pairs[w, w]
            after = np.bincount(of, pairs[w], classes)
            before = np.bincount(of, pairs[:, w], classes)
            after[own] -= self_pairs
            before[own] -= self_pairs
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= self_pairs
            diagonal = np.diag(table)
            gain = (_xlogx(table + after) - _xlogx(table)).sum(1) + (_xlogx(table + before[:, None]) - _xlogx(table)).sum(0)
            gain -= _xlogx(diagonal + after) + _xlogx(diagonal + before) - _xlogx(diagonal)
            gain += _xlogx(diagonal + after + before + self_pairs)
            for margin, extra in ((table.sum(1), after.sum() + self_pairs), (table.sum(0), before.sum() + self_pairs)):
                gain -= _xlogx(margin + extra) - _xlogx(margin)
            gain[0] = -np.inf
            best = int(gain.argmax())
            best = own if gain[best] <= gain[own] + 1e-9 else best
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pairs
            of[w] = best
            moved += best != own
        if not moved:
            break
    return of


@dataclass(frozen=True)
class Lexicon:
    """Frequent words (sorted hashes) with their counts and classes, and the word group of every word."""

    words: np.ndarray
    counts: np.ndarray
    groups: np.ndarray
    classes: np.ndarray

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count (0 if not frequent), group and class (0 if not frequent) of each word."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = self.words[at] == hashes
        group = np.where(hit, self.groups[at], 0)
        return np.where(hit, self.counts[at], 0), np.where(group > 0, group, 1 + endings % ENDINGS), np.where(hit, self.classes[at], 0)


@dataclass(frozen=True)
class ClassModel:
    lexicon: Lexicon
    of: np.ndarray  # context of each word group, also the class of its unseen words
    follow: np.ndarray  # log10 P(class | context)
    emit: np.ndarray  # log10 of each class's emission denominator
    tokens: int  # training tokens, end marks included
    distinct: int
    texts: int


def _with_ends(groups: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Group sequence of all texts, each followed by the boundary (0)."""
    return np.insert(groups, at[1:], 0)


def word_contexts(texts: DataFrame, lexicon: Lexicon, of: np.ndarray) -> DataFrame:
    """For each word of all texts: ``word``, ``ending``, ``n`` and how often it follows each context (``after``)."""
    contexts = int(of.max()) + 1
    shared = texts.sparkSession.sparkContext.broadcast((lexicon, of))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, context_of = shared.value
        for batch in portions(batches):
            hashes, at, endings = word_hashes_and_endings(batch.column(0))
            context = context_of[_with_ends(known.look_up(hashes, endings)[1], at)]
            before = np.delete(np.append(0, context[:-1]), at[1:] + np.arange(len(batch))) if len(batch) else context
            words, first, number = np.unique(hashes, return_index=True, return_inverse=True)
            pair, n = np.unique(number * contexts + before, return_counts=True)
            word = pair // contexts
            yield pa.RecordBatch.from_arrays(
                [_signed(words[word]), pa.array((pair % contexts).astype(np.int32)), pa.array(endings[first[word]] % ENDINGS), pa.array(n)],
                ["word", "before", "ending", "n"],
            )

    found = texts.mapInArrow(count, "word long, before int, ending long, n long")
    pairs = found.groupBy("word", "before").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
    return pairs.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("after"))


def _choose(batch: pa.RecordBatch, follow: np.ndarray, room: np.ndarray, of_ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Likeliest class of each word of ``word_contexts``, and how often it follows each context.

    ``room`` is each class's emission denominator, infinite for those that take no words.
    """
    after, rows, n = batch.column("after"), len(batch), batch.column("n").to_numpy()[:, None]
    row, pair = np.repeat(np.arange(rows), after.value_lengths().to_numpy()), after.flatten()
    cell = row * len(follow) + pair.field("before").to_numpy()
    seen = np.bincount(cell, pair.field("n").to_numpy(), rows * len(follow)).reshape(rows, len(follow))
    leaning = (of_ending @ follow)[batch.column("ending").to_numpy()]
    # A class has to hold the word's own occurrences too.
    return (seen @ follow + leaning - (n + ENDING_WEIGHT) * np.log10(room + n)).argmax(1), seen


def _probabilities(table: np.ndarray, size: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 P(class | context), and log10 of each class's emission denominator."""
    return np.log10((table + _HALF) / (table.sum(1, keepdims=True) + _HALF * table.shape[1])), np.log10(size + _HALF * (kinds + 1))


def fit_language_model(
    texts: DataFrame, counts: DataFrame, classes: int = 48, units: int = 1024, hot_words: int = 200_000, sweeps: int = 3,
) -> tuple[ClassModel, DataFrame]:
    """Learn contexts, classes and probabilities from all ``texts`` (one column) and their ``token_counts``.

    Returns the model and the whole vocabulary: ``word``, ``n`` and ``class``.
    """
    # Find the count above which at most hot_words words lie, from a histogram of logarithms.
    level = F.floor(F.log2("n") * 8).cast("int")
    above, least = 0, 2**31 - 1
    for value, n in sorted(((r[0], r[1]) for r in counts.groupBy(level).count().collect()), reverse=True):
        if above + n > hot_words:
            break
        above, least = above + n, value

    def frequent_words(table: DataFrame, *columns: str) -> list[np.ndarray]:
        hot = table.where(level >= least).select("word", *columns).toArrow()
        order = np.argsort(hot.column("word").to_numpy().view(np.uint64))
        return [hot.column(c).to_numpy()[order] for c in ("word", *columns)]

    words, n = frequent_words(counts, "n")
    words = words.view(np.uint64)
    frequent = np.lexsort((words, -n))[: units - 1 - ENDINGS]
    groups = np.zeros(len(words), np.int64)
    groups[frequent] = 1 + ENDINGS + np.arange(len(frequent))
    nothing = np.zeros(1, np.int64)
    lexicon = Lexicon(words, n, groups, np.zeros(len(words), np.int64)) if len(words) else Lexicon(nothing.view(np.uint64), nothing, nothing, nothing)

    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units * units, np.int64)
        for batch in portions(batches):
            hashes, at, endings = word_hashes_and_endings(batch.column(0))
            row = _with_ends(shared.value.look_up(hashes, endings)[1], at)
            total += np.bincount(np.append(0, row[:-1]) * units + row, minlength=units * units) if len(row) else 0
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    def summed(table: DataFrame, cells: int) -> np.ndarray:
        found, total = table.groupBy("pair").agg(F.sum("n").alias("n")).toArrow(), np.zeros(cells)
        total[found.column("pair").to_numpy()] = found.column("n").to_numpy()
        return total

    pairs = summed(texts.mapInArrow(pairs_of, "pair long, n long"), units * units).reshape(units, units)
    of = exchange_classes(pairs, classes)

    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    ends = table[:, 0].copy()
    # To begin with, a class has the words of the context with its number.
    size = table.sum(0)
    follow, emit = _probabilities(table, size, np.bincount(of, minlength=classes))
    of_ending = member.T @ pairs[:, 1 : 1 + ENDINGS] + table.sum(1, keepdims=True) / max(table.sum(), 1)
    of_ending = ENDING_WEIGHT * (of_ending / np.maximum(of_ending.sum(0), 1e-9)).T
    contexts = stored(word_contexts(texts, lexicon, of), "word-contexts")

    for _ in range(sweeps):
        room = np.where((size > 0) & (np.arange(classes) > 0), 10**emit, np.inf)
        guide = (follow, room, of_ending)

        def moved(batches: Iterator[pa.RecordBatch], guide: tuple[np.ndarray, ...] = guide) -> Iterator[pa.RecordBatch]:
            total = np.zeros((classes + 1, classes))  # contexts by classes, then the number of different words
            for batch in batches:
                chosen, seen = _choose(batch, *guide)
                total += np.vstack([seen.T @ np.eye(classes)[chosen], np.bincount(chosen, minlength=classes)])
            pair = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total.ravel()[pair].astype(np.int64))], ["pair", "n"])

        total = summed(contexts.mapInArrow(moved, "pair long, n long"), (classes + 1) * classes).reshape(classes + 1, classes)
        table, kinds = total[:-1], total[-1]
        size = table.sum(0)
        table[:, 0] = ends
        follow, emit = _probabilities(table, size, kinds)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = _choose(batch, *guide)[0]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(chosen.astype(np.int32))], ["word", "n", "class"])

    # The classes of the last sweep, which the probabilities belong to.
    vocabulary = stored(contexts.mapInArrow(assigned, "word long, n long, class int"), "vocabulary")
    if len(words):
        lexicon = replace(lexicon, classes=frequent_words(vocabulary, "class")[1].astype(np.int64))
    texts_read = int(ends.sum())
    return ClassModel(lexicon, of, follow, emit, int(size.sum()) + texts_read, int(kinds.sum()) + (texts_read > 0), texts_read), vocabulary


def score_texts(docs: DataFrame, vocabulary: DataFrame, model: ClassModel, keep: list[str]) -> DataFrame:
    """Each text's log10 probability under the class model and under single-word frequencies.

    Returns the columns ``keep`` with n_tokens, n_known, base_score and score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    classes = len(model.emit)
    # A rare word, the context before it, and the class it has if training has not seen it.
    rare = pa.list_(pa.struct([("word", pa.int64()), ("before", pa.int32()), ("unseen", pa.int32()), ("times", pa.int64())]))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, done = shared.value, TaskContext.get().partitionId() << 33
        for batch in portions(batches, 1):
            hashes, at, endings = word_hashes_and_endings(batch.column(1))
            n, group, of_class = m.lexicon.look_up(hashes, endings)
            context = m.of[_with_ends(group, at)]
            rows, words = len(batch), np.diff(at)
            of_word = np.repeat(np.arange(rows), words)
            last = at[1:] + np.arange(rows)  # places of the end marks
            before = np.append(0, context[:-1])[: len(context)]
            end, before = m.follow[before[last], 0], np.delete(before, last)
            hot = n > 0
            weight = np.bincount(of_word[hot], np.log10(n[hot] + _HALF), rows)
            shape = end + np.bincount(of_word[hot], (m.follow - m.emit)[before[hot], of_class[hot]], rows)
            cold, cold_row, place = hashes[~hot], of_word[~hot], before[~hot] * classes + m.of[group[~hot]]
            order = np.lexsort((place, cold, cold_row))
            cold, cold_row, place = cold[order], cold_row[order], place[order]
            change = (cold[1:] != cold[:-1]) | (cold_row[1:] != cold_row[:-1]) | (place[1:] != place[:-1])
            new = np.flatnonzero(np.append(True, change)[: len(cold)])
            listed = pa.StructArray.from_arrays(
                [_signed(cold[new]), pa.array((place[new] // classes).astype(np.int32)), pa.array((place[new] % classes).astype(np.int32)),
                 pa.array(np.diff(np.append(new, len(cold))))], fields=list(rare.value_type),
            )
            offsets = np.searchsorted(cold_row[new], np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(done + np.arange(rows)), pa.array(words + 1), pa.array(np.bincount(of_word[hot], minlength=rows)),
                 pa.array(weight), pa.array(shape), pa.ListArray.from_arrays(pa.array(offsets), listed)],
                ["kept", "row", "n_tokens", "hot", "weight", "shape", "rare"],
            )
            done += rows

    chosen = docs.select(F.struct(*keep).alias("kept"), "text")
    schema = f"kept {chosen.schema['kept'].dataType.simpleString()}, row long, n_tokens long, hot long, weight double, shape double, rare array<struct<word:long,before:int,unseen:int,times:long>>"
    # Written once: the row numbers tie the rare words to their texts.
    scored = stored(chosen.mapInArrow(local, schema), "token-scores")
    words = scored.select("row", F.explode("rare").alias("w")).select("row", "w.*")
    cells = np.indices(model.follow.shape).reshape(2, -1).astype(np.int32)
    steps = docs.sparkSession.createDataFrame(pa.table({"before": cells[0], "class": cells[1], "step": (model.follow - model.emit).ravel()}))
    n, times = F.coalesce("n", F.lit(0)), F.col("times")
    found = words.join(vocabulary, "word", "left").withColumn("class", F.coalesce("class", "unseen")).join(F.broadcast(steps), ["before", "class"])
    cold = found.groupBy("row").agg(
        F.sum(times * F.log10(n + _HALF)).alias("cold_weight"), F.sum(times * F.col("step")).alias("cold_shape"),
        F.sum(F.when(n > 0, times).otherwise(0)).alias("cold"),
    )
    end = float(np.log10(model.texts + _HALF))
    every = float(np.log10(model.tokens + _HALF * (model.distinct + 1)))
    weight = F.col("weight") + F.coalesce("cold_weight", F.lit(0.0))
    known = F.col("hot") + F.coalesce("cold", F.lit(0)) + int(model.texts > 0)
    return scored.join(cold, "row", "left").select(
        "kept.*", "n_tokens", known.cast("long").alias("n_known"),
        (weight + end - F.col("n_tokens") * every).alias("base_score"), (weight + F.col("shape") + F.coalesce("cold_shape", F.lit(0.0))).alias("score"),
    )


def class_model_scores(docs: DataFrame, held_out: Column, id_column: str = "doc_id", **options: int) -> DataFrame:
    """Score all documents with a model learnt from those for which ``held_out`` is false.

    Returns the id, held_out, n_tokens (words and end mark), n_known (of them seen in training),
    train_tokens, base_score and score.
    """
    docs = docs.select(F.col(id_column), held_out.alias("held_out"), F.col("text"))
    texts = docs.where(~F.col("held_out")).select("text")
    counts = stored(token_counts(texts), "token-counts")
    model, vocabulary = fit_language_model(texts, counts, **options)
    scores = score_texts(docs, vocabulary, model, [id_column, "held_out"])
    return scores.select(id_column, "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
