"""MinHash near-dedup with odd sketches.

1. A document's set holds the 64-bit hashes of its distinct word shingles. Documents with equal sets
   form one class; everything below works on classes.
2. ``BANDS`` groups of ``ROWS`` MinHash values each name a bucket. Two sets of similarity 0.8 miss each
   other in all buckets with a chance below 1 in 300,000.
3. All MinHash samples are folded into a parity bitmap, the odd sketch. The population count of two
   sketches' XOR estimates how many samples differ, and pairs far below the threshold are
   dropped by it: a pair at 0.8 passes unless it deviates by more than five standard deviations.
4. A second bitmap holds the parity of the whole set. The population count of an XOR never exceeds the
   number of shingles that only one of two sets has, so it rules pairs out without ever losing a link.
5. What remains is confirmed on the full sets.

Only links between different groups matter, so buckets don't yield all their pairs: each member is
compared with the most similar of its buckets' leaders, links join groups, and further rounds with
random leaders look only at buckets that still hold several groups. Once few pairs are left, or
leaders find little, classes outside a bucket's largest group look up their rarest shingles instead:
whatever is similar enough shares one of these, however many documents a bucket holds. Groups may lag
behind long chains of links until the end, when all links are followed.

Null and empty texts have no set and link with nothing. Repeated rows share a class. A group's id is
its smallest document id; null ids count only if there is no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import row_key
from strata.llm.storage import stored
from strata.llm.words import mix, word_hashes

BANDS, ROWS = 24, 4
SKETCH_BITS = 512
# Bits of the whole set's parity: sets of up to a few thousand shingles stay well below saturation.
PARITY_BITS = 2048
# Largest XOR population count of a pair that is still confirmed on full sets: the expected count at
# similarity 0.8 is 41 with a standard deviation of 7.6.
SKETCH_LIMIT = 83
LEADER_ROUNDS = 6
# With at most this many pairs left for each member of a bucket, partners are looked up by rare shingles.
PAIRS_PER_MEMBER = 16
# The same once a round with leaders links fewer than this share of the candidates.
LEADER_YIELD = 0.01

_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_SAMPLE = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles; a shorter text is one shingle."""
    hashes, at = word_hashes(texts)
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = mix(rolled + np.uint64(k + 1)) + hashes[k : len(hashes) - size + 1 + k]
    rolled = mix(rolled)
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b]:
                short = mix(np.array([short]))[0] ^ h
            yield np.array([short])
        else:
            yield np.zeros(0, np.uint64)


def odd_sketch(values: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the number of values at each of ``bits`` places, as 64-bit words."""
    parity = np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each band, and the odd sketch of the MinHash samples."""
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    top = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(top), 4096):  # keeps the products in cache
        least = np.minimum(least, (top[at : at + 4096, None] * _FACTORS + _SHIFTS).min(0))
    samples = mix(least.astype(np.uint64) ^ _SAMPLE)
    buckets = mix(np.add.reduceat(samples, np.arange(0, BANDS * ROWS, ROWS)))
    return buckets.view(np.int64), odd_sketch(samples, SKETCH_BITS)


def document_signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, row (key), n_shingles, node (key of the set, null if empty), buckets, sketch, parity and fold.

    ``fold`` is the set's parity again, folded into as few bits as a sketch has.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, node, buckets, sketch, parity, fold = [], [], [], [], [], []
            for s in shingle_sets(batch.column(2), size):
                n.append(len(s))
                node.append(int(mix(s.sum(keepdims=True) + mix(s ^ (s >> np.uint64(17))).sum())[0].view(np.int64)) if len(s) else None)
                b, k = signature(s) if len(s) else (np.zeros(0, np.int64),) * 2
                buckets.append(b)
                sketch.append(k)
                whole = odd_sketch(s, PARITY_BITS)
                parity.append(whole.tobytes())
                fold.append(np.bitwise_xor.reduce(whole.reshape(-1, SKETCH_BITS // 64)))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(buckets, longs), pa.array(sketch, longs),
                 pa.array(parity, pa.binary()), pa.array(fold, longs)],
                ["doc_id", "row", "n_shingles", "node", "buckets", "sketch", "parity", "fold"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row long, n_shingles long, node long, buckets array<long>, sketch array<long>, parity binary, fold array<long>"
    return stored(docs.select("doc_id", row_key().alias("row"), "text").mapInArrow(sign, schema), "signatures")


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``links`` has a and b; returns node and root.

    Every round takes the smallest root among a node's neighbours and then that root's own root.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    state = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        around = both.join(state, both["b"] == state["node"]).groupBy("a").agg(F.min("root").alias("near"))
        near = state.join(around, state["node"] == around["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = state.select(F.col("node").alias("root"), F.col("root").alias("next"))
        step = near.join(jump, "root", "left").select("node", F.least("root", "next").alias("root"), "old")
        new = stored(step.withColumn("moved", F.col("root") < F.col("old")).drop("old"), "roots")
        state = new.drop("moved")
        if new.where("moved").isEmpty():
            return state


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b and other columns) whose full sets are similar enough."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(F.arrow_udf(similar, "boolean")("set_a", "set_b")).select(pairs.columns)


def _differing(left: Column, right: Column) -> Column:
    """Population count of the XOR of two odd sketches."""
    return sum((F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) that can share ``percent`` of their union, by their odd sketches, sizes and parities.

    Sets of n and m shingles that do have at most (n + m) * (100 - percent) / (100 + percent) unshared ones.
    """

    def possible(n: pa.Array, m: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        n, m = n.to_numpy(), m.to_numpy()
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(len(x), -1) for x in (left, right))
        unshared = np.maximum(np.abs(n - m), np.bitwise_count(left ^ right).sum(1, dtype=np.int64))
        return pa.array(unshared * (100 + percent) <= (n + m) * (100 - percent))

    one, two = (nodes.select(F.col("node").alias(x), F.struct("sketch", "n_shingles", "parity").alias(f"of_{x}")) for x in ("a", "b"))
    both = pairs.join(one, "a").join(two, "b").where(_differing(F.col("of_a.sketch"), F.col("of_b.sketch")) <= SKETCH_LIMIT)
    return both.where(F.arrow_udf(possible, "boolean")("of_a.n_shingles", "of_b.n_shingles", "of_a.parity", "of_b.parity")).select("a", "b")


def _shingle_rows(sets: DataFrame) -> DataFrame:
    """One row (node, shingle) for every shingle of ``sets``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                piece = batch.slice(at, 256)
                values = [np.frombuffer(x.as_py(), np.int64) for x in piece.column(1)]
                node = np.repeat(piece.column(0).to_numpy(), [len(v) for v in values])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.concatenate(values))], ["node", "shingle"])

    return sets.select("node", "shingles").mapInArrow(spread, "node long, shingle long")


def _leader_pairs(state: DataFrame, turn: int) -> DataFrame:
    """For each member outside its leaders' groups, the leader with the most similar sketch."""
    order = F.struct(F.xxhash64("node", F.col("bucket") if turn else F.lit(0), F.lit(turn)).alias("by"), "node", "root", "sketch")
    leaders = state.groupBy("bucket").agg(F.min(order).alias("leader"))
    apart = state.join(leaders, "bucket").where(F.col("root") != F.col("leader.root"))
    near = apart.withColumn("differing", _differing(F.col("sketch"), F.col("leader.sketch"))).where(F.col("differing") <= SKETCH_LIMIT)
    best = near.groupBy("node", "root").agg(F.min(F.struct("differing", "leader.node", "leader.root")).alias("best"))
    return best.select(F.col("node").alias("a"), F.col("best.node").alias("b"), F.col("root").alias("root_a"), F.col("best.root").alias("root_b"))


def _rare_pairs(state: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of different groups that may be linked, found by the rarest shingles of one side.

    In each bucket, members outside the largest group look for partners; this covers every pair of groups.
    A set that is similar enough to another lacks few of its shingles, so at least one of its rarest ones
    is shared. Text that many documents have in common is not rare and brings no pairs about: copies
    that were edited too much are told apart by their edits, not by comparing them with all others.

    If the shingle at place i of that order (from 0) is the first that both have, they share n - i at most.
    """
    enough = lambda common, n, m: common * (100 + percent) >= (n + m) * percent
    sizes = nodes.select("node", "n_shingles", "fold")
    per_bucket = state.join(sizes, "node").groupBy("bucket", "root").agg(F.count("*").alias("n"), F.min("n_shingles").alias("least")).groupBy("bucket").agg(
        F.max_by("root", "n").alias("largest"), F.min("least").alias("least")
    )
    looking = F.bool_or(F.col("root") != F.col("largest")).alias("looking")
    open_nodes = stored(state.join(per_bucket, "bucket").groupBy("node", "root").agg(F.min("least").alias("least"), looking).join(sizes, "node"), "open-nodes")

    shingles = stored(_shingle_rows(sets.join(open_nodes.select("node"), "node", "left_semi")), "open-shingles")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("owners")).where("owners > 1")
    by_rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("owners", F.lit(1)).alias("owners"), "shingle")))
    ranked = shingles.join(shared, "shingle", "left").groupBy("node").agg(by_rarity.alias("rare")).join(open_nodes, "node")
    rare = stored(ranked.select("node", "root", "looking", "least", "fold", F.col("n_shingles").alias("n"), F.posexplode("rare").alias("i", "r")).where(
        enough(F.col("n") - F.col("i"), F.col("n"), F.col("least")) & (F.col("r.owners") > 1)
    ).select("node", "root", "looking", "fold", "n", "i", "r.shingle"), "rare-shingles")

    # Both sides have their shingles in one order, so the first that they share is among the rare ones of both.
    one, two = rare.where("looking").alias("one"), rare.alias("two")
    n, m = F.col("one.n"), F.col("two.n")
    fits = enough(F.least(n - F.col("one.i"), m - F.col("two.i")), n, m) & (_differing(F.col("one.fold"), F.col("two.fold")) * (100 + percent) <= (n + m) * (100 - percent))
    met = one.join(two, (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.root") != F.col("two.root")) & fits)
    pairs = met.select(F.least("one.node", "two.node").alias("a"), F.greatest("one.node", "two.node").alias("b")).distinct()
    of = lambda name: open_nodes.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    return _possible(pairs, nodes, percent).join(of("a"), "a").join(of("b"), "b").select("a", "b", "root_a", "root_b")


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after ``links``: each group takes the smallest root that is at most two links away.

    Longer chains may stay apart for now, which costs comparisons but loses nothing.
    """
    ends = links.select("root_a", "root_b").union(links.select("root_b", "root_a")).distinct()
    near = ends.groupBy("root_a").agg(F.min("root_b").alias("least")).select(F.col("root_a").alias("root_b"), F.least("root_a", "least").alias("least"))
    joined = ends.join(near, "root_b").groupBy(F.col("root_a").alias("root")).agg(F.min("least").alias("least"))
    return groups.join(joined, "root", "left").select("node", F.least("root", "least").alias("root"))


def _whole_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` joined along all ``links``, however long their chains are."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
    apart = links.select("a", "b").join(of("a"), "a").join(of("b"), "b").where("root_a != root_b")
    apart = stored(apart.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "groups-apart")
    if apart.isEmpty():
        return groups
    joined = connected_groups(apart).select(F.col("node").alias("root"), F.col("root").alias("whole"))
    return groups.join(joined, "root", "left").select("node", F.coalesce("whole", "root").alias("root"))


def class_groups(docs: DataFrame, signatures: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Node and root of all classes that share a bucket with another, or None if there are none."""
    found = signatures.where("node is not null")
    classes = found.groupBy("node").agg(F.min(F.struct("row", "buckets", "sketch", "n_shingles", "parity", "fold")).alias("c")).select("node", "c.*")
    members = stored(classes.select("node", F.posexplode("buckets").alias("band", "bucket")), "buckets")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "shared-buckets")
    nodes = stored(classes.join(members.select("node").distinct(), "node", "left_semi"), "candidates")
    if nodes.isEmpty():
        return None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["node", "shingles"])

    texts = docs.select(row_key().alias("row"), "text").join(nodes.select("row", "node"), "row").select("node", "text")
    sets = stored(texts.mapInArrow(pack, "node long, shingles binary").dropDuplicates(["node"]), "shingle-sets")
    members = members.join(nodes.select("node", "sketch"), "node")

    groups, links, found = nodes.select("node", F.col("node").alias("root")), None, 0
    worthwhile = LEADER_YIELD * nodes.count()
    for turn in range(LEADER_ROUNDS + 1):
        state, every = members.join(groups, "node"), False
        if turn:
            parts = state.groupBy("bucket", "root").agg(F.count("*").alias("n"))
            several = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same")).where("n * n > same")
            several = stored(several, "open-buckets")
            left = several.agg(F.sum("n"), F.sum(F.col("n") * F.col("n") - F.col("same")) / 2).first()
            if not left[0]:
                break
            state = stored(state.join(several.select("bucket"), "bucket"), "open-members")
            every = left[1] <= PAIRS_PER_MEMBER * left[0] or found < worthwhile or turn == LEADER_ROUNDS
        pairs = _rare_pairs(state, nodes, sets, percent) if every else _leader_pairs(state, turn)
        confirmed = stored(_confirmed(pairs, sets, percent), "links")
        links = confirmed if links is None else links.union(confirmed)
        found = confirmed.count()
        if found:
            groups = stored(_joined_groups(groups, confirmed), "groups")
        if every:
            break
    return _whole_groups(groups, links)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, row (key), n_shingles, component_id, kept.

    Documents are linked if their sets of ``size``-word shingles share ``percent`` of their union.
    """
    signatures = document_signatures(docs, size)
    groups = class_groups(docs, signatures, size, percent)
    own = signatures.select("doc_id", "row", "n_shingles", "node")
    root = F.col("node") if groups is None else F.coalesce("root", "node")
    placed = (own if groups is None else own.join(groups, "node", "left")).withColumn("root", root)
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return placed.join(least, "root", "left").select("doc_id", "row", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of smallest id of each group; repeats of its id stay with it."""
    gone = stored(near_duplicates(docs.select("doc_id", "text"), size, percent).where("not kept").select("row").distinct(), "dropped")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), row_key().alias("row"))
    return whole.join(gone, "row", "left_anti").select("doc.*")
