"""Documents joined by the Jaccard similarity of their word shingles, exactly.

Jaccard distance is a metric, so pivots divide it: a member belongs to the region
of its nearest pivot, and by the triangle inequality only members whose distances
to two pivots differ by at most twice the allowed distance can have a partner
across the border.  Those are copied into both regions, and each region is joined
in the same way until it is small.

Unrelated documents are all at distance 1 from each other, where no pivot tells
them apart.  The first division therefore takes single shingles as pivots: linked
sets always share one of their first few shingles in a common order, rare ones
first.  Documents that meet there are compared by their distances to a fixed
partition of all shingles, which bound their own distance from below.  What
remains is a set of closed regions, whose whole sets are then joined by pivots.
Equal sets are one member throughout, and members already known to be connected
are not compared, so groups of copies cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.components import component_roots
from restock.llm.storage import written
from restock.llm.token_shards import mixed
from restock.llm.words import spaced_words

SHINGLE_WORDS = 4
PERCENT = 85
# Counters for the frequency of shingles, and how many go in one row.
COUNTERS, COUNTER_ROW = 1 << 20, 1 << 12
# A counter this many times above the mean marks frequent shingles.
FREQUENT = 4
# Members of a group or region that one task compares; larger ones are split into pairs of blocks.
BLOCK = 4096
# Regions up to this size are compared directly; larger ones are divided by so many pivots.
LEAF, PIVOTS = 48, 8
HASHED_WORDS = 1_000_000
SIGNATURES = "key long, n_shingles long, set_key long, classes binary, first array<long>"


class Shingles(dict):
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes; as a mapping it holds word hashes."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        self[word] = found = xxh64_intdigest(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        words = spaced_words(text)
        if len(self) > HASHED_WORDS:
            self.clear()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE_WORDS, len(words))
        if not width:
            return hashes
        joined = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - width + 1 + i]
        return np.unique(mixed(joined, width))


def set_key(shingles: np.ndarray) -> int:
    from xxhash import xxh64_intdigest

    return int(np.uint64(xxh64_intdigest(shingles.tobytes())).astype(np.int64))


def frequent_counters(docs: DataFrame) -> np.ndarray:
    """For each counter whether its shingles are frequent, counted over all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, total = Shingles(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            held = [shingles.of(text.as_py()) >> np.uint64(44) for text in batch.column("text")]
            total += np.bincount(np.concatenate([np.empty(0, np.uint64), *held]).astype(np.int64), minlength=COUNTERS)
        rows = total.astype(np.int32).reshape(-1, COUNTER_ROW)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array([r.tobytes() for r in rows], pa.binary())], ["row", "counts"])

    def added(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r, np.int32).astype(np.int64) for r in rows.column("counts").to_pylist())
        return pa.table({"row": rows.column("row")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    sums = docs.select("text").mapInArrow(counted, "row long, counts binary").groupBy("row").applyInArrow(added, "row long, counts binary")
    total = np.zeros((COUNTERS // COUNTER_ROW, COUNTER_ROW), np.int64)
    for row, counts in sums.toLocalIterator():
        total[row] = np.frombuffer(counts, np.int64)
    return total.ravel() > FREQUENT * (total.mean() + FREQUENT)


def class_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each class of a fixed partition; longer sets have finer classes."""
    classes = 1 << min(12, max(3, (len(shingles) // 5).bit_length()))
    counts = np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.minimum(counts, 255).astype(np.uint8)


def with_signatures(docs: DataFrame) -> DataFrame:
    """Per document the size and key of its set, its class counts and its first shingles, rare ones first."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent_counters(docs))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, shingles = sent.value, Shingles()
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text in batch.column("text"):
                own = shingles.of(text.as_py())
                late = frequent[own >> np.uint64(44)]
                # Sets this similar share this many shingles, so one of the others' number plus one is common.
                shared = -(-PERCENT * len(own) // 100)
                first = np.concatenate([own[~late], own[late]])[: len(own) - shared + 1] if len(own) else own
                for column, value in zip(columns, (len(own), set_key(own), class_counts(own).tobytes(), first.view(np.int64)), strict=True):
                    column.append(value)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *arrays], ["key", "n_shingles", "set_key", "classes", "first"])

    return docs.select(F.col("doc_id").cast("long").alias("key"), "text").mapInArrow(signed, SIGNATURES)


class Members:
    """The members of one group, with the links found between them; links form no cycles."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.part = np.arange(len(keys))  # members with equal numbers are connected
        self.links: list[tuple[int, int]] = []

    def link(self, one: int, others: np.ndarray) -> None:
        for other in others.tolist():
            if self.part[other] != self.part[one]:
                self.links.append((int(self.keys[one]), int(self.keys[other])))
                self.part[self.part == self.part[other]] = self.part[one]

    def stars(self) -> np.ndarray:
        """The connected members as pairs of the smallest key of their part and each other one.

        Groups with the same members give the same pairs, and components are found in few rounds.
        """
        parts, at = np.unique(self.part, return_inverse=True)
        smallest = np.full(len(parts), np.iinfo(np.int64).max)
        np.minimum.at(smallest, at, self.keys)
        others = smallest[at] != self.keys
        return np.stack([smallest[at][others], self.keys[others]], axis=1)

    def apart(self, one: int, others: np.ndarray) -> np.ndarray:
        return others[self.part[others] != self.part[one]]


def possible_links(keys: np.ndarray, sizes: np.ndarray, classes: list[bytes]) -> np.ndarray:
    """Pairs that connect all members whose class counts allow the similarity."""
    order = np.argsort(sizes, kind="stable")
    members, sizes = Members(keys[order]), sizes[order]
    counts = [np.frombuffer(classes[i], np.uint8) for i in order]
    reach = np.searchsorted(sizes, sizes * 100 // PERCENT, side="right")
    begin, width = 0, 0
    for i in range(len(keys) - 1):
        if len(counts[i]) != width:  # later members are at least as large: finer classes are added up to those of this one
            begin, width = i, len(counts[i])
            table = np.stack([np.minimum(c.reshape(-1, width).sum(axis=0, dtype=np.int32), 255) for c in counts[i:]])
        others = members.apart(i, np.arange(i + 1, reach[i]))
        if len(others):
            differing = np.abs(table[others - begin] - table[i - begin]).sum(axis=1)
            members.link(i, others[(100 + PERCENT) * differing <= (100 - PERCENT) * (sizes[i] + sizes[others])])
    return members.stars()


class Region(Members):
    """Whole shingle sets, joined by pivots."""

    def __init__(self, keys: np.ndarray, sets: list[np.ndarray]):
        super().__init__(keys)
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self._join(np.arange(len(keys)))

    def _shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """The number of shingles that each of ``others`` shares with ``one``."""
        own = self.sets[one]
        joined = np.concatenate([self.sets[i] for i in others])
        at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
        return np.add.reduceat((own[at] == joined).astype(np.int64), np.r_[0, np.cumsum(self.sizes[others])[:-1]])

    def _compare(self, one: int, others: np.ndarray) -> np.ndarray:
        """Link ``one`` with all similar ``others``; returns the similarities."""
        shared = self._shared(one, others)
        union = self.sizes[one] + self.sizes[others] - shared
        self.link(one, others[100 * shared >= PERCENT * union])
        return shared / union

    def _join(self, at: np.ndarray) -> None:
        if len(at) > LEAF:
            pivots = at[np.linspace(0, len(at) - 1, PIVOTS).astype(np.int64)]
            distances = np.stack([1 - self._compare(p, at) for p in pivots])
            if (self.part[at] == self.part[at[0]]).all():
                return
            # Partners are at most ``reach`` apart, so across a border both are within twice that of being nearest.
            reach = 1 - PERCENT / 100 + 1e-9
            near = distances <= distances.min(axis=0) + 2 * reach
            if near.sum(axis=1).max() <= 0.8 * len(at):
                for region in near:
                    self._join(at[region])
                return
        for k, one in enumerate(at[:-1].tolist()):
            others = self.apart(one, at[k + 1 :])
            if len(others):
                self._compare(one, others)


def _grouped(rows: DataFrame, size: str, joined, fields: str) -> DataFrame:
    """Links found by ``joined`` within each group of ``rows`` (group, node, ``size`` of the group, other fields).

    A group of up to ``BLOCK`` members goes to one task.  A larger one is cut into
    blocks, and each pair of blocks is a group of its own, so that all members
    still meet and no task holds more than two blocks.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))
    dealt = rows.withColumn("pair", F.explode(pairs)).drop(size)

    def link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            # Groups arrive one after the other; the last of a batch may go on in the next.
            waiting.append(batch)
            table = pa.Table.from_batches(waiting).combine_chunks()
            ends = _ends(table)
            if len(ends) > 1:
                yield _links(table.slice(0, ends[-2]), ends[:-1], joined)
                waiting = table.slice(ends[-2]).to_batches()
        if waiting:
            table = pa.Table.from_batches(waiting).combine_chunks()
            yield _links(table, _ends(table), joined)

    keys = ["group", "low", "high"]
    flat = dealt.select("group", "pair.low", "pair.high", "node", *fields.split())
    return flat.repartition(*keys).sortWithinPartitions(*keys, "node").mapInArrow(link_groups, "a long, b long").distinct()


def _ends(table: pa.Table) -> list[int]:
    """Where each group of consecutive rows ends."""
    keys = np.stack([table.column(c).to_numpy() for c in ("group", "low", "high")])
    return [*(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), keys.shape[1]]


def _links(table: pa.Table, ends: list[int], joined) -> pa.RecordBatch:
    nodes = table.column("node").to_numpy()
    values = [table.column(c) for c in table.column_names[4:]]
    links, start = [], 0
    for end in ends:
        keys, first = np.unique(nodes[start:end], return_index=True)
        if len(keys) > 1:
            links.append(joined(keys, *[v.take(pa.array(first + start)) for v in values]))
        start = end
    a, b = np.concatenate([np.empty((0, 2), np.int64), *links]).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _possible(keys: np.ndarray, sizes: pa.ChunkedArray, classes: pa.ChunkedArray) -> np.ndarray:
    return possible_links(keys, sizes.to_numpy(), classes.to_pylist())


def _similar(keys: np.ndarray, sets: pa.ChunkedArray) -> np.ndarray:
    return Region(keys, [np.frombuffer(s, np.uint64) for s in sets.to_pylist()]).stars()


def similar_sets(docs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs (a, b) of set keys that connect all sets which similar ones lead to."""
    distinct = written(
        signatures.filter("n_shingles > 0").groupBy("set_key").agg(F.min("key").alias("key"), F.first(F.struct("n_shingles", "classes", "first")).alias("s")).select("set_key", "key", "s.*"), "distinct-sets"
    )
    met = distinct.select(F.explode("first").alias("group"), F.col("set_key").alias("node"))
    # Copies meet under many shingles; groups of the same members are one.
    groups = met.groupBy("group").agg(F.sort_array(F.collect_list("node")).alias("nodes")).filter(F.size("nodes") > 1).select("nodes").distinct()
    # Number and size are taken before the members are spread, once for each group.
    numbered = groups.select(F.xxhash64("nodes").alias("group"), F.size("nodes").alias("n"), "nodes")
    shared = numbered.select("group", "n", F.explode("nodes").alias("node"))
    described = shared.join(distinct.select(F.col("set_key").alias("node"), "n_shingles", "classes"), "node")
    roots = written(component_roots(_grouped(described, "n", _possible, "n_shingles classes")), "regions")
    regions = roots.union(roots.select("root", "root").distinct()).toDF("node", "group")
    sizes = regions.groupBy("group").agg(F.count("*").alias("n"))
    wanted = regions.join(sizes, "group").join(distinct.select(F.col("set_key").alias("node"), "key"), "node")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in batches:
            own = [shingles.of(t.as_py()) for t in batch.column("text")]
            same = pa.array([set_key(s) == n for s, n in zip(own, batch.column("node").to_pylist(), strict=True)], pa.bool_())
            arrays = [batch.column("group"), batch.column("n"), batch.column("node"), pa.array([s.tobytes() for s in own], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["group", "n", "node", "shingles"]).filter(same)

    texts = docs.select(F.col("doc_id").cast("long").alias("key"), "text").join(wanted, "key").select("group", "n", "node", "text")
    return _grouped(texts.mapInArrow(sets, "group long, n long, node long, shingles binary"), "n", _similar, "shingles")


def similarity_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles (distinct word shingles) and component_id of every document.

    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  A text of fewer words than a shingle counts as one shingle; null
    texts and texts without words have none and link with nothing.  Repeated rows
    each keep their row.  A document without a doc_id is in the group of its equal
    texts only, if those have ids, and else has a null ``component_id``.
    """
    signatures = written(with_signatures(docs), "shingle-sets")
    roots = component_roots(similar_sets(docs, signatures))
    sets = signatures.filter("n_shingles > 0").groupBy("set_key").agg(F.min("key").alias("lowest"))
    rooted = sets.join(roots, sets["set_key"] == roots["node"], "left").select("set_key", "lowest", F.coalesce("root", "set_key").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = written(rooted.join(groups, "root").select(F.col("set_key").alias("of"), "component_id"), "similarity-groups")
    found = signatures.join(named, (signatures["set_key"] == named["of"]) & (F.col("n_shingles") > 0), "left")
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
