"""Array kernels over UTF-8 text batches: word boundaries, word hashes and
window hashes for many documents at once.

They run inside Spark tasks on Arrow batches. Work is done per word, not per
character, and callers hand over bounded slices of a batch (``slices``), so the
memory of a task follows the slice size and the longest single text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes that end a word under the two word rules of this package.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``max_bytes`` of text each."""
    offsets = string_offsets(column)
    start, n = 0, len(column)
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


def string_offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    raw = np.frombuffer(column.buffers()[1], kind) if column.buffers()[1] else np.zeros(1, kind)
    return raw[column.offset:column.offset + len(column) + 1].astype(np.int64)


def utf8_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and each text's start offset plus the total length.

    With ``lower`` the letters A-Z are lower-cased and nothing else changes. A
    null text has no bytes.
    """
    offsets = string_offsets(column)
    data = column.buffers()[2]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    text = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return (_LOWER[text] if lower else text), offsets - offsets[0]


def word_spans(text: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = WHITESPACE):
    """Start and end byte of every word, and the first word of every text.

    Words never cross from one text into the next. ``first`` has one more entry
    than there are texts, so text ``i`` has the words ``first[i]:first[i + 1]``.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~ends_word[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < n]
    begins[cuts] = inside[cuts]
    finishes = inside
    finishes[:-1] &= ~inside[1:] | begins[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, read eight bytes at a time."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    keep = np.uint64(8) * (np.uint64(8) - np.minimum(length, 8).astype(np.uint64))
    out = mix(((eights[starts] << keep) ^ (length.astype(np.uint64) * _GOLD)))
    rows, at = np.flatnonzero(length > 8), 8
    while len(rows):
        left = length[rows] - at
        keep = np.uint64(8) * (np.uint64(8) - np.minimum(left, 8).astype(np.uint64))
        out[rows] = mix((out[rows] * _GOLD) ^ (eights[starts[rows] + at] << keep))
        at += 8
        rows = rows[left > 8]
    return out


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, by the position it starts at.

    Runs are taken over the whole array; callers drop those that cross from one
    text into the next. Doubling keeps the work at about log2(width) passes.
    """
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, done, out, rest = words, 0, None, width
    size = 1
    while rest:
        if rest & 1:
            part = power[done:done + n]
            out = part.copy() if out is None else mix(out * _GOLD + part)
            done += size
        rest >>= 1
        if rest:
            power = mix(power[:-size] * _GOLD + power[size:])
            size *= 2
    return mix(out + np.uint64(width))


def unique_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` lower-cased words.

    A text with fewer words has one run, all of it; one without words has none.
    """
    for start, end in slices(column):
        text, offsets = utf8_bytes(column.slice(start, end - start), lower=True)
        begins, finishes, first = word_spans(text, offsets)
        words = word_hashes(text, begins, finishes)
        runs = window_hashes(words, width)
        for a, z in zip(first[:-1], first[1:]):
            if z - a >= width:
                yield unique_sorted(runs[a:z - width + 1])
            else:
                yield window_hashes(words[a:z], z - a) if z > a else np.zeros(0, np.uint64)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches of a stream sorted by ``key``, cut so that no group is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and last == 0 and held[0].column(key)[0].as_py() == keys[0]:
            held.append(batch)
            continue
        ready = pa.Table.from_batches([*held, batch.slice(0, last)])
        if ready.num_rows:
            yield ready
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def join_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``size`` items linked by pairs, the smallest index of each one's component."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
