"""Remove long passages that the corpus has already had.

Every string of ``length`` bytes (a window) that also starts earlier, in order
of doc_id and position, is a repeat. Windows are the prefixes of suffixes, and
repeats stand next to each other once the suffixes are sorted. Sorting all of
them is not needed: as in external induced sorting, a sample is sorted and the
rest is induced from it.

1. The sample. Of the strings of ``GRAM`` bytes in a window, the one with the
   smallest hash is its mark. Equal windows have equal marks at equal places,
   and neighbouring windows mostly share theirs, so there are few. Windows whose
   mark occurs once in the corpus cannot repeat and are done.
2. The order. The others are dealt out by their mark, with the bytes around it,
   and sorted by Spark, whose external sort spills to disk as it needs. Each
   task sorts the suffixes that begin at its marks, and the strings that lead up
   to them, and takes down how far neighbours agree.
3. The induction. A window begins some bytes before its mark. Whether two
   windows are equal follows from how far the strings on either side of their
   marks agree, so no window is sorted or compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import table
from payrisk.llm.shingles import BASE, INVERSE, mixed, powers

#: Bytes of the strings that can be marks.
GRAM = 20

#: Bytes handled together; a place in them takes 20 bits.
CHUNK = 1 << 20

#: Windows of a mark that is more frequent than this are dealt out one by one.
FREQUENT = 20_000

#: Strings around marks that a task sorts together, and that it remembers to merge copies.
SORTED, REMEMBERED = 1 << 14, 1 << 17


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:len(x) - (width - done)], x[width - done:]) if width > done else x


def _runs_of_chunk(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one mark: first and last start, mark's place, mark's hash."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1))
                                                     * powers(BASE, len(data)))])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(data))[:len(sums) - GRAM])
    place = np.uint64(CHUNK - 1)
    low = _smallest((grams & ~place) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
    marks = (low & place).astype(np.int64)
    # Windows must end in the text that they begin in.
    inside = np.ones(len(marks), dtype=bool)
    for end in ends.tolist():
        inside[max(end - length + 1, 0):end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return (starts,) * 3 + (np.zeros(0, np.uint64),)
    new = np.flatnonzero((np.diff(marks[starts]) != 0) | (np.diff(starts) != 1)) + 1
    first, last = starts[np.concatenate([[0], new])], starts[np.concatenate([new - 1, [len(starts) - 1]])]
    return first, last, marks[first], grams[marks[first]]


def marked_runs(texts: Sequence[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (text, first start, last start, mark's place, mark's hash) over many texts."""
    pieces: list[tuple[int, int, bytes]] = []  # (text, its first byte, bytes)
    size = 0

    def runs() -> tuple[np.ndarray, ...]:
        ends = np.cumsum([len(piece) for _, _, piece in pieces])
        first, last, mark, grams = _runs_of_chunk(
            np.frombuffer(b"".join(piece for *_, piece in pieces), np.uint8), ends, length)
        at = np.searchsorted(ends, first, "right")
        text = np.array([text for text, *_ in pieces])[at]
        shift = np.array([begin for _, begin, _ in pieces])[at] - np.concatenate([[0], ends])[at]
        return text, first + shift, last + shift, mark + shift, grams

    for i, text in enumerate(texts):
        # Pieces of a long text overlap, so that each of its windows is in one of them.
        for begin in range(0, max(len(text) - length + 1, 0), CHUNK // 2):
            piece = text[begin:begin + CHUNK // 2 + length - 1]
            if size + len(piece) > CHUNK:
                yield runs()
                pieces.clear()
                size = 0
            pieces.append((i, begin, piece))
            size += len(piece)
    if pieces:
        yield runs()


def _rows(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names.split())


def _hashes(length: int):
    """(text) rows to (mark), the hash of every mark."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, grams in marked_runs(batch.column(0).to_pylist(), length):
                yield _rows("mark", grams.view(np.int64))
    return hashes


def _places(length: int):
    """(doc_id, text) rows to (mark, doc_id, place) of every mark."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for text, _, _, mark, grams in marked_runs(batch.column(1).to_pylist(), length):
                yield _rows("mark doc_id place", grams.view(np.int64), ids[text], mark)
    return places


def _contexts(length: int):
    """(doc_id, text, places) rows to the strings around the marks at ``places``.

    A place is doubled, and odd if its mark is frequent. Result rows (mark,
    doc_id, start, before, data) hold the bytes of a run's windows, ``before`` of
    them ahead of the mark. A string that this task has met earlier in the
    corpus is a repeat in whole: it gets no data, but in ``before`` the bytes
    that its windows cover, and is not dealt out by its mark.
    """
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[tuple[int, bytes], tuple[int, int]] = {}
        for batch in batches:
            ids, texts, places = (column.to_pylist() for column in batch.columns)
            wanted = [i for i, found in enumerate(places) if found]
            ids, texts, places = ([column[i] for i in wanted] for column in (ids, texts, places))
            frequent = [{place // 2: place % 2 for place in found} for found in places]
            out: list[tuple] = []
            for run in marked_runs(texts, length):
                for i, first, last, place, mark in zip(*(x.tolist() for x in (*run[:4], run[4].view(np.int64)))):
                    if (often := frequent[i].get(place)) is None:
                        continue
                    for start, end in ([(s, s) for s in range(first, last + 1)] if often else [(first, last)]):
                        data = texts[i][start:end + length]
                        key = (place - start, data)
                        here = (ids[i], start)
                        if (earlier := met.get(key)) and earlier < here:
                            if out and out[-1][4] is None and out[-1][1] == ids[i] \
                                    and out[-1][2] + out[-1][3] >= start:
                                out[-1] = (*out[-1][:3], end + length - out[-1][2], None)
                            else:
                                out.append((start * 31 + ids[i], ids[i], start, len(data), None))
                            continue
                        if len(met) >= REMEMBERED:
                            met.clear()
                        met[key] = here
                        if often:
                            mark = int.from_bytes(blake2b(data, digest_size=8).digest(), "big", signed=True)
                        out.append((mark, ids[i], start, place - start, data))
            if out:
                *numbers, data = zip(*out)
                yield _rows("mark doc_id start before data", *numbers, pa.array(data, pa.binary()))
    return contexts


def _agreement(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of equally long byte rows, and how far each agrees with the one before."""
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(), kind="stable")
    apart = strings[order[1:]] != strings[order[:-1]]
    agree = np.where(apart.any(axis=1), apart.argmax(axis=1), strings.shape[1])
    return order, np.concatenate([[0], agree])


def repeated_windows(group: np.ndarray, before: np.ndarray, data: list[bytes], length: int) -> np.ndarray:
    """Which windows of strings around marks are repeats: [string, bytes from its first start].

    Strings come in the order of the corpus; those of one ``group`` share their
    mark, which begins ``before`` bytes into them.
    """
    n, widest = len(data), length - GRAM
    sizes = np.array([len(d) for d in data])
    flat = np.frombuffer(b"".join(data), np.uint8)
    at = np.cumsum(sizes) - sizes
    tag = np.ascontiguousarray(group.astype(">u4")).view(np.uint8).reshape(n, 4)

    def bytes_at(offsets: np.ndarray) -> np.ndarray:
        """Of each string the bytes at ``offsets`` from its mark; 0 outside it."""
        place = before[:, None] + offsets
        return np.where((place >= 0) & (place < sizes[:, None]),
                        flat[np.clip(at[:, None] + place, 0, len(flat) - 1)], 0).astype(np.uint8)

    # Suffixes from the mark on, and what leads up to the mark read backwards.
    right, right_agree = _agreement(np.hstack([tag, bytes_at(np.arange(length))]))
    left, left_agree = _agreement(np.hstack([tag, bytes_at(-1 - np.arange(widest))]))
    repeats = np.zeros((n, widest + 1), dtype=bool)
    right_class, left_class = np.empty(n, np.int64), np.empty(n, np.int64)
    for lead in range(widest + 1):  # the windows that begin so many bytes before their marks
        has = np.flatnonzero((before >= lead) & (before - lead + length <= sizes))
        if not len(has):
            continue
        right_class[right] = np.cumsum(right_agree < 4 + length - lead)
        left_class[left] = np.cumsum(left_agree < 4 + lead)
        _, first, of = np.unique(right_class[has] * (n + 1) + left_class[has],
                                 return_index=True, return_inverse=True)
        again = has[first[of] != np.arange(len(has))]
        repeats[again, before[again] - lead] = True
    return repeats


def _spans(length: int):
    """Rows of ``_contexts``, sorted by mark, doc_id and start, to repeated (doc_id, start, end)."""
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def judged(rows: list[tuple]) -> pa.RecordBatch | None:
            marks, ids, starts, before, data = zip(*rows)
            group = np.unique(np.array(marks), return_inverse=True)[1]
            repeats = repeated_windows(group, np.array(before), list(data), length)
            edges = np.diff(np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, first = np.nonzero(edges == 1)
            last = np.nonzero(edges == -1)[1] - 1
            ids, starts = np.array(ids), np.array(starts)
            return _rows("doc_id start end", ids[row], starts[row] + first,
                         starts[row] + last + length) if len(row) else None

        for batch in batches:
            known = batch.filter(batch.column(4).is_null())
            if len(known):
                start, covered = known.column(2).to_numpy(), known.column(3).to_numpy()
                yield _rows("doc_id start end", known.column(1), start, start + covered)
            rows.extend(zip(*(column.to_pylist() for column in
                              batch.filter(batch.column(4).is_valid()).columns)))
            if len(rows) >= SORTED:
                # The last mark's strings may go on in the next batch.
                cut = next((i for i in range(len(rows) - 1, 0, -1) if rows[i - 1][0] != rows[-1][0]), 0)
                if cut:
                    if (found := judged(rows[:cut])) is not None:
                        yield found
                    rows = rows[cut:]
        if rows and (found := judged(rows)) is not None:
            yield found
    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, starts, ends) rows to (doc_id, n_bytes, n_removed, n_spans, kept)."""
    for batch in batches:
        out = []
        for doc_id, text, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
            kept, at, spans = [], 0, 0
            reached = -1
            for start, end in sorted(zip(starts or (), ends or ())):
                spans += start > reached
                if start > at:
                    kept.append(text[at:start])
                at, reached = max(at, end), max(reached, end)
            kept.append(text[at:])
            kept = b"".join(kept)
            out.append((doc_id, len(text), len(text) - len(kept), spans, kept))
        if out:
            *columns, kept = zip(*out)
            yield _rows("doc_id n_bytes n_removed n_spans kept", pa.array(columns[0], pa.int64()),
                        *columns[1:], pa.array(kept, pa.binary()))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept.

    Each byte of a text's UTF-8 form that lies in a string of ``length`` bytes
    which also starts earlier (in a document of smaller doc_id, or earlier in
    the same one) is removed; ``kept`` holds the others and ``n_spans`` counts
    the removed stretches. Matches stay within a document. A null text counts as
    empty. doc_id is taken to be unique; a document without one is left whole.
    An empty table gives no rows. Other columns are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} at least")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    named = texts.where("doc_id is not null")
    often = (named.select("text").mapInArrow(_hashes(length), "mark long")
                  .groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    places = (named.mapInArrow(_places(length), "mark long, doc_id long, place long")
                   .join(often, "mark")
                   .select("doc_id", (2 * F.col("place") + (F.col("n") > FREQUENT).cast("long")).alias("place"))
                   .groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    # Both joins below have the same left side, so its texts are shuffled once.
    contexts = (texts.join(places, "doc_id", "left")
                     .select("doc_id", "text", "places")
                     .mapInArrow(_contexts(length),
                                 "mark long, doc_id long, start long, before long, data binary"))
    spans = (contexts.repartition("mark").sortWithinPartitions("mark", "doc_id", "start")
                     .mapInArrow(_spans(length), "doc_id long, start long, end long")
                     .groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                            F.collect_list("end").alias("ends")))
    return (texts.join(spans, "doc_id", "left")
                 .select("doc_id", "text", "starts", "ends")
                 .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of 100 bytes from all documents; kept bytes as their SHA-256."""
    cut = remove_repeats(table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
