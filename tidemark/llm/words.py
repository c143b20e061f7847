"""Word and word-window hashes of Arrow text columns, computed with NumPy for whole batches.

A word's 64-bit hash depends on its bytes alone, so tasks agree on it without a shared vocabulary.
Null texts have no words. Work goes in slices of a few megabytes of text, which bounds a task's
memory by the slice or, where that is larger, by one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 1024 * 1024
# The same where words are hashed: NumPy then needs some 50 bytes for each byte of text.
HASHED_BYTES = 1024 * 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass(frozen=True)
class WordRule:
    """Which UTF-8 bytes belong to words, and the code each byte counts as."""

    member: np.ndarray
    code: np.ndarray


def _rule(breaks: bytes, fold_case: bool) -> WordRule:
    member = np.ones(256, dtype=bool)
    member[list(breaks)] = False
    as_byte = np.arange(256, dtype=np.uint64)
    if fold_case:
        as_byte[65:91] += np.uint64(32)
    return WordRule(member, mix((as_byte + np.uint64(1)) * _STEP))


_SPACES = b" \t\n\v\f\r"
# Words between ASCII white space, as written.
EXACT = _rule(_SPACES, fold_case=False)
# The same words with A-Z lower-cased.
FOLDED = _rule(_SPACES, fold_case=True)
# Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
ALPHANUMERIC = _rule(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of at most ``size`` bytes of text, or one longer row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets at which each starts (and the last ends)."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def locate_words(column: pa.Array, rule: WordRule) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words in order, the number of words of each text, and the bytes at which
    each word begins and ends, counted over all texts."""
    raw, offsets = text_bytes(column)
    inside = np.flatnonzero(rule.member[raw])
    if not len(inside):
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint64), np.zeros(len(column), np.int64), none, none
    text_start = np.zeros(len(raw) + 1, dtype=bool)
    text_start[offsets[:-1]] = True
    is_start = text_start[inside]
    is_start[0] = True
    is_start[1:] |= np.diff(inside) != 1
    starts = np.flatnonzero(is_start)
    lengths = np.diff(np.append(starts, len(inside)))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    weight = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    hashes = mix(np.add.reduceat(rule.code[raw[inside]] * weight[place], starts))
    owner = np.searchsorted(offsets[1:], inside[starts], side="right")
    begins = inside[starts]
    return hashes, np.bincount(owner, minlength=len(column)).astype(np.int64), begins, begins + lengths


def word_hashes(column: pa.Array, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words of each text."""
    return locate_words(column, rule)[:2]


def window_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``size`` words within one text, and how many each text has."""
    n_windows = np.maximum(counts - size + 1, 0)
    if not n_windows.sum():
        return np.empty(0, np.uint64), n_windows
    total = len(words) - size + 1
    combined = np.zeros(total, dtype=np.uint64)
    for j, weight in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64) * _STEP) | np.uint64(1)):
        combined += words[j:j + total] * weight
    ends = np.repeat(np.cumsum(counts), counts)[:total]
    return mix(combined[np.arange(total) + size <= ends]), n_windows


def cut_words(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> str:
    """One text (its bytes and words' places) without the runs of words marked in ``gone``."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    data, at, rest = raw.tobytes(), 0, []
    for first, after in zip(edges[::2], edges[1::2], strict=True):
        rest.append(data[at:begins[first]])
        at = ends[after - 1]
    return b"".join([*rest, data[at:]]).decode()
