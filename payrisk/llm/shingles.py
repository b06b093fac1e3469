"""Sets of hashed word shingles, many texts at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text hashed at a time; what a worker keeps between texts follows from it.
CHUNK = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ANY_SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: An odd base, its inverse modulo 2**64 and odd factors that tell apart a shingle's words.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_FACTORS = [pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(16)]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(n, CHUNK + 2), base, np.uint64))])
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word in lower-cased ``data``, which white space begins and ends, and where each ends."""
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.concatenate([[np.uint64(0)],
                           np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)))])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts]
                 + (ends - starts).astype(np.uint64)), ends


def _lowered(text: bytes) -> np.ndarray:
    return _LOWER[np.frombuffer(text, np.uint8)]


def _long_word(text: bytes, start: int, end: int) -> np.ndarray:
    """The hash that ``_words`` would give to a word longer than a chunk."""
    value = 0
    for at in range(start, end, CHUNK):
        part = _lowered(text[at:min(at + CHUNK, end)]).astype(np.uint64) + np.uint64(1)
        value += int((part * powers(BASE, len(part))).sum()) * pow(BASE, at - start, 1 << 64)
    return mixed(np.array([(value + end - start) % (1 << 64)], dtype=np.uint64))


def _long_text_words(text: bytes) -> np.ndarray:
    """The word hashes of a text of any length, chunk by chunk, each cut at white space."""
    found, at = [], 0
    while at < len(text):
        end = min(at + CHUNK, len(text))
        if end < len(text):
            spaces = np.flatnonzero(_SPACE[np.frombuffer(text, np.uint8, end - at, at)])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
            else:
                after = _ANY_SPACE.search(text, end)
                end = after.start() if after else len(text)
                found.append(_long_word(text, at, end))
                at = end
                continue
        found.append(_words(_lowered(b" " + text[at:end] + b" "))[0])
        at = end
    return np.concatenate(found)


def _shingles(word: np.ndarray, words: int) -> np.ndarray:
    """The hash of each run of ``words`` words."""
    shingle = np.zeros(max(len(word) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        shingle += word[k:len(word) - words + 1 + k] * np.uint64(_FACTORS[k])
    return mixed(shingle)


def _short_text(word: np.ndarray) -> np.ndarray:
    """The set of a text with few words: one shingle, told apart by its number of words, or none."""
    if not len(word):
        return np.zeros(0, dtype=np.uint64)
    whole = sum(int(w) * f for w, f in zip(word, _FACTORS)) + len(word)
    return mixed(np.array([whole % (1 << 64)], dtype=np.uint64))


def _chunk_sets(texts: Sequence[bytes], words: int) -> Iterator[np.ndarray]:
    word, ends = _words(_lowered(b" ".join([b"", *texts, b""])))
    last = np.searchsorted(ends, np.cumsum([len(text) + 1 for text in texts]), "right")
    shingle, first = _shingles(word, words), 0
    for end in last.tolist():
        if end - first >= words:
            yield np.unique(shingle[first:end - words + 1])
        else:
            yield _short_text(word[first:end])
        first = end


def shingle_sets(texts: Sequence[bytes | None], words: int) -> Iterator[np.ndarray]:
    """For each UTF-8 text its distinct hashed shingles of ``words`` words, sorted.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    words is one shingle; without words, or null, it has none.
    """
    chunk, size = [], 0
    for text in texts:
        text = text or b""
        if chunk and size + len(text) > CHUNK:
            yield from _chunk_sets(chunk, words)
            chunk, size = [], 0
        if len(text) > CHUNK:
            word = _long_text_words(text)
            yield np.unique(_shingles(word, words)) if len(word) >= words else _short_text(word)
            continue
        chunk.append(text)
        size += len(text) + 1
    if chunk:
        yield from _chunk_sets(chunk, words)
