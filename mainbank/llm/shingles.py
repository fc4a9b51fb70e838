"""Word 5-gram sets of whole texts as hashed columns of a document-by-n-gram incidence matrix.

All work is done on the UTF-8 bytes that Arrow hands over, a slice of documents at a time, so
that no Python object is made per word. A word is a run of bytes other than ASCII white space,
with A-Z lower-cased. A text with fewer than five words has its whole word sequence as its only
n-gram; one without words has none.

A column is a 48-bit hash, so two given n-grams share one by chance once in 10^14 times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
COLUMN_BITS = 48
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""

    def run(base: int) -> np.ndarray:
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def _word_hashes(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the document of every word; bounds are the documents' ends in text."""
    length = len(text)
    inside = ~((text == 32) | ((text >= 9) & (text <= 13)))
    lower = text + np.uint8(32) * ((text >= 65) & (text <= 90))
    first = np.zeros(length + 1, bool)
    first[bounds] = True
    first[0] = True
    starts = np.flatnonzero(inside & (first[:-1] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (first[1:] | np.concatenate((~inside[1:], [True])))) + 1
    up, down = _powers(max(SLICE_BYTES, 1 << (length - 1).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((lower + np.uint64(1)) * up[:length], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(bounds, starts, side="right")


def _columns(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of each document, in order, one after the other; and their number."""
    documents = len(bounds)
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(documents, np.int64)
    words, owner = _word_hashes(text, bounds)
    factors = mix(np.arange(1, WORDS_PER_SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
    last = WORDS_PER_SHINGLE - 1
    runs = max(len(words) - last, 0)
    grams = np.zeros(runs, np.uint64)
    for k, factor in enumerate(factors):
        grams += words[k : k + runs] * factor
    whole = owner[:runs] == owner[last:] if runs else np.zeros(0, bool)
    grams, of = grams[whole], owner[:runs][whole]
    counts = np.bincount(owner, minlength=documents)
    short = np.flatnonzero((counts > 0) & (counts < WORDS_PER_SHINGLE))
    if len(short):
        begins = np.cumsum(counts)[short] - counts[short]
        alone = np.zeros(len(short), np.uint64)
        for k in range(last):
            has = counts[short] > k
            alone[has] += words[begins[has] + k] * factors[k]
        grams, of = np.concatenate((grams, alone)), np.concatenate((of, short))
    keys = np.sort((of.astype(np.uint64) << np.uint64(COLUMN_BITS)) | (mix(grams) >> np.uint64(64 - COLUMN_BITS)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    sizes = np.bincount((keys >> np.uint64(COLUMN_BITS)).astype(np.int64), minlength=documents)
    return keys & np.uint64((1 << COLUMN_BITS) - 1), sizes


def incidence(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of consecutive texts: the first one's position, all their columns, their set sizes.

    A slice holds about SLICE_BYTES of text, or one longer text alone. Null texts have no columns.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        to = min(to, len(texts), at + (1 << (63 - COLUMN_BITS)))
        yield at, *_columns(data[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at])
        at = to
