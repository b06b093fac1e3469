"""Find documents whose word shingles are nearly the same.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold, and components of links are the groups of near copies. No two
documents are compared unless they can link:

1. Documents with equal sets are one from here on.
2. A set that shares too few shingles with any other cannot link. A fixed part
   of all shingles is enough to tell this for nearly all documents, if it is
   clearly larger than the part in which sets that link may differ.
3. Among the rest, two sets that link share one of their rarest shingles
   (prefix filter). Documents that do so form blocks.
4. In each block a prefix tree of the sets, in one global order, is traversed
   with each set in turn. Overlaps along shared prefixes are counted once, and
   subtrees are left out when too few shingles remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.common import table
from payrisk.llm.shingles import shingle_sets
from payrisk.plans.components import connected_components
from payrisk.plans.materialize import materialize

#: Shingles looked up to find sets that share too little, for each one in which linked sets may differ.
LOOKED_UP = 5 / 3

#: Sets that one task joins; larger blocks are cut into parts, and every two parts joined.
BLOCK_SETS = 4096


def _batch(names: str, *columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names.split())


def _signature(tokens: np.ndarray) -> tuple[int, int]:
    """A hash of the set in two numbers: with billions of sets, one would repeat by chance."""
    return unpack("qq", blake2b(tokens.tobytes(), digest_size=16).digest())


def _sizes(words: int):
    """(doc_id, text) rows to (doc_id, n, sig, sig_more): the size of each set and a hash of it."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(tokens), *_signature(tokens))
                     for tokens in shingle_sets(batch.column(1).to_pylist(), words)]
            if found:
                yield _batch("doc_id n sig sig_more", batch.column(0), *zip(*found))
    return sizes


def _sampled(words: int, percent: int):
    """(text) rows to (token, sig): the looked-up part of each set."""
    share = round(LOOKED_UP * (100 - percent) * 10)    # in thousandths

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sigs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for whole in shingle_sets(batch.column(0).to_pylist(), words):
                part = whole[whole % np.uint64(1000) < share]
                tokens.append(part)
                sigs.append(np.full(len(part), _signature(whole)[0]))
            yield _batch("token sig", np.concatenate(tokens).view(np.int64), np.concatenate(sigs))
    return sampled


def _sets(words: int):
    """(doc_id, text) rows to (doc_id, n, tokens): the whole sets, packed."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(tokens), tokens.tobytes())
                     for tokens in shingle_sets(batch.column(1).to_pylist(), words)]
            if found:
                yield _batch("doc_id n tokens", batch.column(0), *zip(*found))
    return sets


def _single_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
        yield _batch("doc_id n token", np.repeat(batch.column(0).to_numpy(), sizes),
                     np.repeat(sizes, sizes), tokens)


class _Node:
    __slots__ = ("label", "children", "shortest", "longest", "sets", "member")

    def __init__(self, label: np.ndarray, size: int, member: int) -> None:
        self.label, self.children, self.sets = label, {}, []
        self.shortest = self.longest = size    # of the whole sets below
        self.member = member                   # one of them, if all are known to be connected


class PrefixTree:
    """Joins sets of ordered tokens one by one and keeps their components.

    Sets link when ``100 * overlap >= percent * union``. A subtree whose sets
    are already connected with the traversing one has nothing to add and is
    left out.
    """

    def __init__(self, percent: int, tokens: int) -> None:
        self.percent = percent
        self.root = _Node(np.zeros(0, np.int64), 1 << 60, -1)
        self.parent: list[int] = []
        self.has = np.zeros(tokens, dtype=bool)

    def find(self, a: int) -> int:
        while self.parent[a] != a:
            self.parent[a] = a = self.parent[self.parent[a]]
        return a

    def _links(self, overlap: int, sizes: int) -> bool:
        return (100 + self.percent) * overlap >= self.percent * sizes

    def add(self, ranks: np.ndarray) -> None:
        """Link a set, as its sorted token ranks, with all before it and put it into the tree."""
        own = len(self.parent)
        self.parent.append(own)
        self.has[ranks] = True
        stack = [(child, 0, 0) for child in self.root.children.values()]
        while stack:
            node, depth, overlap = stack.pop()
            if node.member >= 0 and self.find(node.member) == self.find(own):
                continue
            depth += len(node.label)
            overlap += int(np.count_nonzero(self.has[node.label]))
            left = min(len(ranks) - int(np.searchsorted(ranks, node.label[-1], "right")),
                       node.longest - depth)
            if not self._links(overlap + left, len(ranks) + node.shortest):
                continue
            if node.sets and self._links(overlap, len(ranks) + depth):
                for other in node.sets:
                    self.parent[self.find(other)] = self.find(own)
            stack.extend((child, depth, overlap) for child in node.children.values())
        self.has[ranks] = False
        self._insert(ranks, own)

    def _insert(self, ranks: np.ndarray, own: int) -> None:
        node, at, size = self.root, 0, len(ranks)
        while at < size:
            child = node.children.get(int(ranks[at]))
            if child is None:
                child = node.children[int(ranks[at])] = _Node(ranks[at:], size, own)
            else:
                label = child.label
                width = min(len(label), size - at)
                apart = np.flatnonzero(label[:width] != ranks[at:at + width])
                same = int(apart[0]) if len(apart) else width
                if same < len(label):
                    fork = _Node(label[:same], size, child.member)
                    fork.shortest, fork.longest = child.shortest, child.longest
                    fork.children[int(label[same])] = child
                    child.label = label[same:]
                    node.children[int(label[0])] = child = fork
                child.shortest, child.longest = min(child.shortest, size), max(child.longest, size)
                if child.member >= 0 and self.find(child.member) != self.find(own):
                    child.member = -1
            node, at = child, at + len(child.label)
        node.sets.append(own)


def link_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the position of another in its component, one position for all of them."""
    tokens, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common tokens first, so that similar sets share long paths.
    order = np.empty(len(tokens), dtype=np.int64)
    order[np.lexsort((tokens, -counts))] = np.arange(len(tokens))
    ranks = np.split(order[ranks], np.cumsum([len(s) for s in sets])[:-1])
    tree = PrefixTree(percent, len(tokens))
    for one in ranks:
        tree.add(np.sort(one))
    return [tree.find(i) for i in range(len(sets))]


def _join_blocks(percent: int):
    """(block, part, other, doc_id, tokens) rows, sorted by the first three, to links (a, b)."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, a, b = None, [], [], [], []

        def close() -> None:
            smallest: dict[int, int] = {}
            roots = link_sets(sets, percent) if len(sets) > 1 else []
            for doc_id, root in zip(ids, roots):
                smallest[root] = min(doc_id, smallest.get(root, doc_id))
            for doc_id, root in zip(ids, roots):
                if smallest[root] != doc_id:
                    a.append(doc_id)
                    b.append(smallest[root])

        for batch in batches:
            for *now, doc_id, tokens in zip(*(column.to_pylist() for column in batch.columns)):
                if now != key:
                    close()
                    key, ids, sets = now, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(tokens, np.uint64))
            if a:
                yield _batch("a b", a, b)
                a.clear(), b.clear()
        close()
        if a:
            yield _batch("a b", a, b)
    return join


def _prefix(n: Column, percent: int) -> Column:
    """Of a set's ``n`` shingles, how many it takes to meet each set that it links with."""
    return n - F.ceil(n * F.lit(percent) / 100) + 1


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) edges whose components hold all sets that can link. ``sets``: doc_id, n, tokens."""
    tokens = sets.mapInArrow(_single_tokens, "doc_id long, n long, token long")
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    document = Window.partitionBy("doc_id")
    rare = (tokens.join(shared, "token")
                  .withColumn("at", F.row_number().over(document.orderBy("df", "token")))
                  .withColumn("unshared", F.col("n") - F.count(F.lit(1)).over(document))
                  .where(F.col("at") + F.col("unshared") <= _prefix(F.col("n"), percent))
                  .select("token", "doc_id"))
    rare = materialize(rare, "rare-shingles")
    first = rare.groupBy("token").agg(F.min("doc_id").alias("b"))
    return rare.join(first, "token").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link when ``100 * shared shingles >= percent * all shingles of
    both``; ``component_id`` is the smallest doc_id that links lead to, or the
    document's own. A text of fewer than ``words`` words is one shingle; a null,
    empty or blank one has none and links with nothing. Repeated rows stay, and
    an empty table gives none. A null doc_id takes no part in links unless
    another document has the same shingles. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sizes = materialize(texts.mapInArrow(_sizes(words), "doc_id long, n long, sig long, sig_more long"),
                        "shingle-sizes")
    signature = ["sig", "sig_more"]
    distinct = (sizes.where("n > 0").groupBy(*signature)
                     .agg(F.min("doc_id").alias("first"), F.first("n").alias("n")))
    lone = (texts.select("text").mapInArrow(_sampled(words, percent), "token long, sig long")
                 .groupBy("token").agg(F.min("sig").alias("sig"), F.max("sig").alias("other"))
                 .where("sig = other").groupBy("sig").agg(F.count(F.lit(1)).alias("lone")))
    linkable = (distinct.join(lone, "sig", "left")
                        .where(F.coalesce("lone", F.lit(0)) < _prefix(F.col("n"), percent))
                        .select(F.col("first").alias("doc_id")))
    sets = materialize(texts.join(linkable, "doc_id", "left_semi")
                            .mapInArrow(_sets(words), "doc_id long, n long, tokens binary"), "shingle-sets")

    blocks = connected_components(_candidates(sets, percent))
    parts = blocks.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    dealt = (sets.join(blocks, F.col("doc_id") == F.col("node")).join(parts, "component")
                 .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                 .where((F.col("parts") == 1) | (F.col("with") != part))
                 .select(F.col("component").alias("block"), F.least(part, "with").alias("part"),
                         F.greatest(part, "with").alias("other"), "doc_id", "tokens"))
    key = ["block", "part", "other"]
    links = (dealt.repartition(*key).sortWithinPartitions(*key)
                  .mapInArrow(_join_blocks(percent), "a long, b long"))
    groups = connected_components(links)
    found = (distinct.join(groups, F.col("first") == F.col("node"), "left")
                     .select(*signature, F.coalesce("component", "first").alias("component_id")))
    return (sizes.join(found, signature, "left")
                 .select("doc_id", F.col("n").alias("n_shingles"),
                         F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                          .alias("component_id")))


def keep_one_of_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, but one only of each group of near copies."""
    groups = similar_documents(docs, words, percent)
    # The dropped ones are few, so the documents themselves need not be shuffled.
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose four-word shingles agree to 85 %."""
    return similar_documents(table(spark, sf_dir, "documents"))
