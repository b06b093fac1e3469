"""The tree of all conversations' beginnings, with what sharing them saves.

Conversations are sorted by their turns, so those that begin alike lie together.
Every task packs its stretch of them into double-array tries and follows each
conversation through its trie to count nodes. A node can lie in two tries only if
it is on the first or the last path of each: these paths alone are passed on with
what hangs below them, and merged the same way in ever fewer tasks. So a beginning
that a third of all conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.double_array import nodes_of
from payrisk.plans.materialize import materialize

#: Bytes of a turn's code: a hash of role and text, then the text's length in bytes.
CODE = 20

#: Characters of a text that decide between turns of one number and role.
TIE_CHARS = 64

#: Turns after which a task closes a trie, and paths that are merged in one task.
TRIE_TURNS, MERGED_PATHS = 1 << 18, 512

NONE = hashlib.sha256(b"").hexdigest()
_LAST = np.iinfo(np.int64).max

#: What is known of each node on a passed-on path: members, smallest member, and the
#: children, childless nodes and savings of what hangs below it off the path.
_SUMS = ["members", "smallest", "children", "leaves", "saved"]
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_SCHEMA = pa.schema(
    [("kind", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends_sha256", pa.string()),
     ("turns", pa.binary()), ("ids", pa.string())]
    + [(name, pa.int64()) for name in _NODE] + [(name, pa.list_(pa.int64())) for name in _SUMS])
_COLUMNS = ("kind string, key binary, parent_key binary, ends_sha256 string, turns binary, ids string, "
            + ", ".join(f"{name} long" for name in _NODE) + ", "
            + ", ".join(f"{name} array<long>" for name in _SUMS))


def code_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, ``CODE`` bytes each.

    ``turns`` has conv_id, turn, role and text. A null turn comes first; a null role
    or text is empty. Turns of one number go by role, then text (its first
    ``TIE_CHARS`` characters, then its hash); repeated rows are turns of their own.
    Rows without a conv_id are left out. One conversation's codes must fit a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    code = F.concat(F.substring(F.sha2(told, 256), 1, 2 * (CODE - 4)),
                    F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"),
                    F.substring(text, 1, TIE_CHARS).alias("begin"), code.alias("code"))
    in_order = F.array_sort(F.collect_list(turn))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
                 .agg(F.unhex(F.array_join(F.transform(in_order, lambda t: t["code"]), "")).alias("turns")))


def _path_keys(turns: bytes) -> list[bytes]:
    """A key for each node on a path: the hash of the turns that lead to it."""
    running = hashlib.sha256()
    keys = [running.digest()[:16]]
    for at in range(0, len(turns), CODE):
        running.update(turns[at:at + CODE])
        keys.append(running.copy().digest()[:16])
    return keys


def _rows(**columns: object) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA],
        schema=_SCHEMA)


def _trie(turns: list[bytes], sums: list[np.ndarray], conv_ids: list[int] | None, top: bool
          ) -> Iterator[pa.RecordBatch]:
    """Sorted paths to their finished nodes and, unless ``top``, the first and last path.

    ``sums`` has an array for each of ``_SUMS``, a value for every node of every path.
    ``conv_ids`` are the conversations that end with each path, if they are not yet counted.
    """
    lengths = np.array([len(t) // CODE for t in turns])
    raw = np.frombuffer(b"".join(turns), f"S{CODE}")
    codes = np.unique(raw, return_inverse=True)[1].reshape(-1)
    starts = np.cumsum(lengths) - lengths
    first = starts + np.arange(len(turns))
    node = nodes_of(codes, starts, lengths)

    met = np.unique(node, return_index=True)[1]  # nodes are numbered as they are met
    path = np.repeat(np.arange(len(turns)), lengths + 1)
    depth = np.arange(len(node)) - first[path]
    n_nodes, below = len(met), depth[met] > 0
    parent = np.where(below, node[met - 1], -1)
    size = np.zeros(n_nodes, np.int64)
    lengths_of_texts = np.frombuffer(raw.tobytes(), np.uint8).reshape(-1, CODE)[:, -4:].astype(np.int64)
    size[below] = (lengths_of_texts @ (256 ** np.arange(3, -1, -1)))[met[below] - path[met[below]] - 1]

    members, children, leaves, saved = (np.zeros(n_nodes, np.int64) for _ in range(4))
    for total, part in zip((members, children, leaves, saved), (sums[0], *sums[2:])):
        np.add.at(total, node, part)
    smallest = np.full(n_nodes, _LAST)
    np.minimum.at(smallest, node, sums[1])
    last = np.zeros(n_nodes, np.int64)
    np.maximum.at(last, node, path)
    children += np.bincount(parent[below], minlength=n_nodes)

    # A node's subtree ends where the first path that does not pass it begins anew.
    begins = np.searchsorted(met, np.append(first, len(node)))
    end = begins[last + 1]
    def subtree(own: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(own)])
        return running[end] - running[np.arange(n_nodes)]
    all_leaves = subtree(leaves + (children == 0))
    all_saved = subtree(saved + (members - 1) * size)

    keys: dict[int, bytes] = {}
    open_paths = [] if top else [0] if turns[0] == turns[-1] else [0, len(turns) - 1]
    for i in open_paths:
        keys.update(zip(node[first[i]:first[i] + lengths[i] + 1].tolist(), _path_keys(turns[i])))
    is_open = np.zeros(n_nodes, bool)
    is_open[list(keys)] = True

    sha = [NONE] * n_nodes
    if conv_ids is not None:
        ends = node[first + lengths]
        groups = np.flatnonzero(np.concatenate([[True], ends[1:] != ends[:-1], [True]])).tolist()
        for a, b in zip(groups, groups[1:]):
            ids = ",".join(map(str, conv_ids[a:b]))
            if is_open[ends[a]]:
                yield _rows(kind=["end"], key=[keys[int(ends[a])]], conv_id=[conv_ids[a]], ids=[ids])
            else:
                sha[ends[a]] = hashlib.sha256(ids.encode()).hexdigest()

    done = np.flatnonzero(~is_open)
    up = parent[done]
    known = (up >= 0) & ~is_open[up]
    own_keys: dict[int, bytes] = {}
    if conv_ids is None:  # nodes that were passed on are referred to by their keys
        for i in range(len(turns)):
            own_keys.update(zip(node[first[i]:first[i] + lengths[i] + 1].tolist(), _path_keys(turns[i])))
    if len(done):
        yield _rows(kind=["node"] * len(done), key=[own_keys.get(v) for v in done.tolist()],
                    parent_key=[keys.get(v) for v in up.tolist()],
                    ends_sha256=[sha[v] for v in done.tolist()] if conv_ids is not None else [None] * len(done),
                    conv_id=smallest[done], depth=depth[met[done]],
                    parent_conv_id=pa.array(smallest[up], mask=~known), n_convs=members[done],
                    n_children=children[done], n_leaves=all_leaves[done], saved_tokens=all_saved[done])

    if open_paths:
        # What hangs below the open nodes without being open itself is settled here.
        off = np.flatnonzero(~is_open & (parent >= 0))
        off = off[is_open[parent[off]]]
        lone = (np.bincount(parent[below & is_open], minlength=n_nodes))
        children -= lone
        for of, values in ((leaves, all_leaves), (saved, all_saved)):
            np.add.at(of, parent[off], values[off])
        told = np.zeros(n_nodes, bool)
        for i in open_paths:
            on = node[first[i]:first[i] + lengths[i] + 1]
            fresh = ~told[on]
            told[on] = True
            yield _rows(kind=["path"], turns=[turns[i]], members=[np.where(fresh, members[on], 0)],
                        smallest=[np.where(fresh, smallest[on], _LAST)],
                        **{name: [np.where(fresh, values[on], 0)] for name, values in
                           zip(_SUMS[2:], (children, leaves, saved))})


def _tries(top: bool, merged: bool, trie_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's sorted conversations, or ``merged`` paths, to the rows of one trie after another."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: list[bytes] = []
        sums: list[list] = []
        conv_ids: list[int] = []
        size = 0

        def close() -> Iterator[pa.RecordBatch]:
            if merged:
                return _trie(turns, [np.concatenate(part) for part in zip(*sums)], None, top)
            members = np.repeat(np.array(conv_ids), [len(t) // CODE + 1 for t in turns])
            nothing = np.zeros(len(members), np.int64)
            return _trie(turns, [nothing + 1, members, nothing, nothing, nothing], conv_ids, top)

        for batch in batches:
            for row in batch.to_pylist():
                # Merging must leave fewer paths than it began with.
                if size >= trie_turns and len(turns) >= 8 and not top:
                    yield from close()
                    turns, sums, conv_ids, size = [], [], [], 0
                turns.append(row["turns"])
                size += len(row["turns"]) // CODE + 1
                if merged:
                    sums.append([np.array(row[name], np.int64) for name in _SUMS])
                else:
                    conv_ids.append(row["conv_id"])
        if turns:
            yield from close()
    return build


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces (key, ids) to one hash a key; no key's ids are held together."""
    key, running = None, hashlib.sha256()
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], "sha": [running.hexdigest()]})
                key, running = row["key"], hashlib.sha256(row["ids"].encode())
            else:
                running.update(b"," + row["ids"].encode())
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "sha": [running.hexdigest()]})


def beginnings(coded: DataFrame, trie_turns: int = TRIE_TURNS, merged_paths: int = MERGED_PATHS) -> DataFrame:
    """One row for each distinct beginning of the conversations of ``code_conversations``.

    conv_id is the smallest conversation that begins so, depth the number of turns and
    parent_conv_id that of the beginning one turn shorter (null for the root, with no
    turns). n_convs counts the conversations that begin so, n_children the beginnings
    one turn longer, n_leaves those in the subtree that none continues. saved_tokens
    is what coding each shared turn of the subtree once saves, in UTF-8 bytes.
    ends_sha256 hashes the ids of the conversations that end there, in numeric order.
    A conversation without turns ends at the root; no conversations give no rows.
    """
    tries = materialize(
        coded.select("turns", "conv_id").repartitionByRange("turns", "conv_id")
             .sortWithinPartitions("turns", "conv_id").mapInArrow(_tries(False, False, trie_turns), _COLUMNS), "tries")
    nodes = lower = tries.where("kind = 'node'")
    paths = tries.where("kind = 'path'")
    uppers = []
    while (left := paths.count()):
        top = left <= merged_paths
        dealt = paths.repartition(1) if top else paths.repartitionByRange(-(-2 * left // merged_paths), "turns")
        merged = materialize(dealt.select("turns", *_SUMS).sortWithinPartitions("turns")
                                  .mapInArrow(_tries(top, True, trie_turns), _COLUMNS), "merged-tries")
        uppers.append(merged.where("kind = 'node'"))
        paths = merged.where("kind = 'path'")
    if not uppers:
        return lower.select(*_columns())
    upper = uppers[0]
    for more in uppers[1:]:
        upper = upper.unionByName(more)
    ends = (tries.where("kind = 'end'").select("key", "conv_id", "ids").repartition("key")
                 .sortWithinPartitions("key", "conv_id").mapInArrow(_hash_ends, "key binary, sha string"))
    upper = materialize(upper.join(ends, "key", "left")
                             .withColumn("ends_sha256", F.coalesce("sha", F.lit(NONE))).drop("sha"), "upper-nodes")
    nodes = lower.unionByName(upper)
    of_key = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("__parent"))
    linked = (nodes.where("parent_key is not null").join(of_key, "parent_key")
                   .withColumn("parent_conv_id", F.col("__parent")))
    return nodes.where("parent_key is null").select(*_columns()).unionByName(linked.select(*_columns()))


def _columns() -> list[str]:
    return [*_NODE, "ends_sha256"]
