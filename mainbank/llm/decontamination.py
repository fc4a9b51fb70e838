"""Benchmark decontamination: passages of benchmark items in documents, small edits included.

Both sides are compared as letters and digits in lower case, with one space for whatever lies
between. Items are cut into overlapping pieces of `PIECE` characters, so a document that quotes a
part of a long item is found too. A piece of m characters within k edits of a passage shares at
least m + 1 - q (k + 1) of its q-grams with it (the q-gram lemma), all on diagonals at most k apart.
So the shared q-grams are counted in overlapping bands of diagonals, bands that reach the bound are
kept, and a banded alignment decides.

Items often share text, such as an instruction that heads them all. Such pieces are searched once and
tell no leak by themselves: an item counts as quoted if a piece of its own is, or if it has none and all
of its pieces are. Items that are too short to tell apart from common talk have to stand alone between
spaces, and those without a q-gram have to be the whole document.

The benchmark is the query set. It goes to the tasks in blocks of at most `BLOCK_CHARS` characters,
each of which passes once over all documents; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.llm.tables import map_batches

Q = 12
#: A quote of PIECE + STEP - 1 characters holds a whole piece, wherever it starts.
PIECE = 80
STEP = 20
#: Edits allowed per character of a piece.
EDITS = 0.06
#: Items with fewer characters count only as whole words, without edits.
SHORT = 40
#: Places of shared q-grams that are counted at a time.
PLACES = 1 << 20
BLOCK_CHARS = 4_000_000
SLICE_CHARS = 1 << 19
_FILTER_BITS = 22
_SPACE, _BREAK = 32, 0
_BREAK_CHAR = "￿"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower case, or a space if it is no letter or digit."""
    chars = [chr(point) for point in range(1 << 16)]
    table = np.array([ord(c.lower()[0]) if c.isalnum() else _SPACE for c in chars], np.uint32)
    table[ord(_BREAK_CHAR)] = _BREAK
    return table


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters with runs of spaces made one, and the position of each in text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = _folded()
    folded = np.where(points < len(table), table[np.minimum(points, len(table) - 1)], points)
    space = folded == _SPACE
    stays = np.ones(len(folded), bool)
    stays[1:] = ~(space[1:] & space[:-1])
    at = np.flatnonzero(stays)
    return folded[at], at


def _grams(chars: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each position, joined from runs of 2, 4 and 8."""
    two = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:]
    four = two[:-2] * np.uint32(0x85EBCA77) + two[2:]
    eight = four[:-4] * np.uint32(0xC2B2AE3D) + four[4:]
    return (eight[:-4] * np.uint32(0x165667B1) + four[8:]) * np.uint32(0x27D4EB2F)


@dataclass(frozen=True)
class Pieces:
    """A block of benchmark pieces, equal ones once, with an index of their q-grams."""

    items: list[list[int]]  # the items of each distinct text
    shortest: dict[bytes, int]  # texts without a q-gram
    owner: np.ndarray  # the text that alone has the piece, or -1
    needed_by: dict[int, list[int]]  # for shared pieces, the texts that have no piece of their own
    needs: dict[int, set[int]]  # the pieces of those texts
    chars: np.ndarray  # characters by piece, padded with breaks
    lengths: np.ndarray
    budget: np.ndarray  # edits allowed in each piece
    needed: np.ndarray  # q-grams that a passage within them shares with it
    grams: np.ndarray  # distinct q-grams, sorted
    first: np.ndarray  # where the places of each q-gram start in piece and offset
    piece: np.ndarray
    offset: np.ndarray
    seen: np.ndarray  # by the top bits of a q-gram, whether any such exists

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Pieces:
        texts: dict[bytes, list[int]] = {}
        for item, text in items:
            chars = _stripped(text)
            if len(chars):
                texts.setdefault(chars.tobytes(), []).append(item)
        numbers: dict[bytes, int] = {}
        shortest, contained = {}, []
        for number, text in enumerate(texts):
            chars = np.frombuffer(text, np.uint32)
            last = max(len(chars) - PIECE, 0)
            if len(chars) < Q:
                shortest[text] = number
                contained.append([])
                continue
            starts = sorted({*range(0, last, STEP), last})
            contained.append([numbers.setdefault(chars[k : k + PIECE].tobytes(), len(numbers)) for k in starts])
        parts = [np.frombuffer(part, np.uint32) for part in numbers]
        lengths = np.array([len(part) for part in parts], np.int64)
        padded = np.zeros((len(parts), PIECE), np.uint32)
        for row, part in zip(padded, parts):
            row[: len(part)] = part
        found = [_grams(part) for part in parts]
        budget = np.where(lengths < SHORT, 0, (EDITS * lengths).astype(np.int64))
        needed = lengths + 1 - Q * (budget + 1)
        owner = _owners(contained, found, needed)
        needs = {text: set(own) for text, own in enumerate(contained) if own and not any(owner[p] == text for p in own)}
        needed_by: dict[int, list[int]] = {}
        for text, own in needs.items():
            for number in own:
                needed_by.setdefault(number, []).append(text)

        # Other pieces decide nothing, so they are not searched.
        searched = [number for number in range(len(parts)) if owner[number] >= 0 or number in needed_by]
        grams = np.concatenate([*(found[number] for number in searched), np.zeros(0, np.uint32)])
        piece = np.repeat(np.array(searched, np.int64), [len(found[number]) for number in searched])
        offset = np.concatenate([*(np.arange(len(found[number])) for number in searched), np.zeros(0, int)]).astype(np.int64)
        order = np.argsort(grams, kind="stable")
        distinct, first = np.unique(grams[order], return_index=True)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[distinct >> np.uint32(32 - _FILTER_BITS)] = True
        return cls(
            list(texts.values()), shortest, owner, needed_by, needs, padded, lengths, budget, needed,
            distinct, np.append(first, len(grams)), piece[order], offset[order], seen,
        )


def _stripped(text: str) -> np.ndarray:
    chars, _ = normalised(text.replace(_BREAK_CHAR, " "))
    filled = np.flatnonzero(chars != _SPACE)
    return chars[filled[0] : filled[-1] + 1] if len(filled) else chars[:0]


def _owners(contained: list[list[int]], grams: list[np.ndarray], needed: np.ndarray) -> np.ndarray:
    """For each piece the only text it is from, if it shares too few q-grams with all others for any of them to match it, else -1."""
    texts = np.repeat(np.arange(len(contained)), [len(own) for own in contained])
    pieces = np.array([number for own in contained for number in own], np.int64)
    sizes = np.array([len(g) for g in grams], np.int64)
    joined = np.concatenate([*grams, np.zeros(0, np.uint32)])
    distinct, place = np.unique(joined, return_inverse=True)
    # The lowest and the highest text of a q-gram are the same if it is in one text only.
    lowest, highest = np.full(len(distinct), len(contained)), np.full(len(distinct), -1)
    low, high = np.full(len(grams), len(contained)), np.full(len(grams), -1)
    np.minimum.at(low, pieces, texts)
    np.maximum.at(high, pieces, texts)
    np.minimum.at(lowest, place, np.repeat(low, sizes))
    np.maximum.at(highest, place, np.repeat(high, sizes))
    single = np.bincount(np.repeat(np.arange(len(grams)), sizes), weights=lowest[place] == highest[place], minlength=len(grams))
    return np.where((low == high) & (sizes - single < needed), low, -1)


def _candidates(chars: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(piece, first diagonal) of the bands with as many shared q-grams as the lemma asks for."""
    none = np.zeros(0, np.int64)
    if len(chars) < Q or not len(pieces.grams):
        return none, none
    grams = _grams(chars)
    at = np.flatnonzero(pieces.seen[grams >> np.uint32(32 - _FILTER_BITS)])
    found = np.minimum(np.searchsorted(pieces.grams, grams[at]), len(pieces.grams) - 1)
    real = pieces.grams[found] == grams[at]
    at, found = at[real], found[real]
    if not len(at):
        return none, none
    times = pieces.first[found + 1] - pieces.first[found]
    width = int(pieces.budget.max()) + 1
    # A passage's diagonals lie in two neighbouring half bands, so each half counts for two bands.
    span = (len(chars) + 2 * PIECE) // width + 2
    total, portions = np.cumsum(times), []
    for start in range(0, int(total[-1]), PLACES):
        low, high = np.searchsorted(total, (start, start + PLACES), side="right")
        some, ends = times[low:high], np.cumsum(times[low:high])
        place = np.repeat(pieces.first[found[low:high]] - (ends - some), some) + np.arange(int(some.sum()))
        half = (np.repeat(at[low:high], some) - pieces.offset[place] + PIECE) // width
        portions.append(np.unique(pieces.piece[place] * span + half, return_counts=True))
    keys, where = np.unique(np.concatenate([k for k, _ in portions]), return_inverse=True)
    counts = np.bincount(where, weights=np.concatenate([c for _, c in portions])).astype(np.int64)
    after = np.minimum(np.searchsorted(keys, keys + 1), len(keys) - 1)
    next_counts = np.where(keys[after] == keys + 1, counts[after], 0)
    enough = counts + next_counts >= pieces.needed[keys // span]
    return keys[enough] // span, (keys[enough] % span) * width - PIECE


def _aligned(chars: np.ndarray, pieces: Pieces, piece: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each piece into a passage on the diagonals of its band."""
    budget = int(pieces.budget.max()) + 1
    band = np.arange(4 * budget)
    padded = np.concatenate((np.zeros(PIECE + budget, np.uint32), chars, np.zeros(PIECE + 5 * budget, np.uint32)))
    start = diagonal + PIECE
    cost = np.zeros((len(piece), len(band)), np.int64)
    result = np.zeros(len(piece), np.int64)
    for i in range(PIECE):
        wrong = padded[start[:, None] + i + band] != pieces.chars[piece, i][:, None]
        dropped = np.concatenate((cost[:, 1:] + 1, np.full((len(piece), 1), PIECE)), axis=1)
        cost = np.minimum(cost + wrong, dropped)
        cost = np.minimum.accumulate(cost - band, axis=1) + band
        ends = pieces.lengths[piece] == i + 1
        result[ends] = cost[ends].min(1)
    return result


def _stands_alone(chars: np.ndarray, piece: np.ndarray, start: int, width: int) -> bool:
    """Whether the piece is between spaces or text ends somewhere from start on, within width."""
    padded = np.concatenate(([_SPACE], chars, [_SPACE]))[max(start, 0) : start + width + len(piece) + 2]
    around = np.where(padded == _BREAK, _SPACE, padded)
    words = lambda points: "".join(map(chr, points))
    return f" {words(piece)} " in words(around)


def _whole_documents(chars: np.ndarray, pieces: Pieces) -> list[tuple[int, int, int, int, int]]:
    """Leaks by texts that are one of the shortest items and nothing else."""
    if not pieces.shortest:
        return []
    ends = np.append(np.flatnonzero(chars == _BREAK), len(chars))
    starts = np.append(0, ends[:-1] + 1)
    found = []
    for text in np.flatnonzero((ends > starts) & (ends - starts < Q + 2)):
        own = chars[starts[text] : ends[text]]
        number = pieces.shortest.get(own[int(own[0] == _SPACE) : len(own) - int(own[-1] == _SPACE)].tobytes())
        found += [(int(text), item, 0, 1, 0) for item in pieces.items[number]] if number is not None else []
    return found


def leaks(texts: list[str], pieces: Pieces) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, pieces found, fewest edits) for each text and item that it quotes."""
    chars, at = normalised(_BREAK_CHAR.join(texts))
    result = _whole_documents(chars, pieces)
    piece, diagonal = _candidates(chars, pieces)
    if not len(piece):
        return result
    edits = _aligned(chars, pieces, piece, diagonal)
    near = edits <= pieces.budget[piece]
    for k in np.flatnonzero(near & (pieces.lengths[piece] < SHORT)):
        near[k] = _stands_alone(chars, pieces.chars[piece[k], : pieces.lengths[piece[k]]], int(diagonal[k]), 2 * int(pieces.budget.max()) + 2)
    piece, diagonal, edits = piece[near], diagonal[near], edits[near]
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    middle = np.clip(diagonal + pieces.lengths[piece] // 2, 0, len(chars) - 1)
    owner = np.searchsorted(begins, at[middle], side="right") - 1
    found: dict[int, dict[int, tuple[int, int]]] = {}  # by text and piece, the first place and fewest edits
    for text, own, where, cost in zip(owner.tolist(), piece.tolist(), at[np.clip(diagonal, 0, len(chars) - 1)].tolist(), edits.tolist()):
        start, least = found.setdefault(text, {}).get(own, (where, cost))
        found[text][own] = min(start, where), min(least, cost)
    for text, places in found.items():
        quoted: dict[int, list[int]] = {}
        for number in places:
            if pieces.owner[number] >= 0:
                quoted.setdefault(int(pieces.owner[number]), []).append(number)
            for whole in pieces.needed_by.get(number, ()):
                if whole not in quoted and pieces.needs[whole] <= places.keys():
                    quoted[whole] = list(pieces.needs[whole])
        for whole, numbers in quoted.items():
            start, least = min(places[n][0] for n in numbers), min(places[n][1] for n in numbers)
            result += [(text, item, max(start - int(begins[text]), 0), len(numbers), least) for item in pieces.items[whole]]
    return sorted(result)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about SLICE_CHARS characters, or one longer text alone."""
    start, held, size = 0, [], 0
    for text in texts.to_pylist():
        text = (text or "").replace(_BREAK_CHAR, " ")
        if held and size + len(text) > SLICE_CHARS:
            yield start, held
            start, held, size = start + len(held), [], 0
        held.append(text)
        size += len(text)
    if held:
        yield start, held


def _blocks(benchmark: DataFrame) -> Iterator[Pieces]:
    """The benchmark's items, read one partition after the other, in blocks of bounded size."""
    held, size = [], 0
    rows = benchmark.filter("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    for item, text in rows.toLocalIterator():
        if held and size + len(text) > BLOCK_CHARS:
            yield Pieces.of(held)
            held, size = [], 0
        held.append((item, text))
        size += len(text)
    if held:
        yield Pieces.of(held)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, pieces, edits) for each document and benchmark item that it quotes.

    start is the character of the document near which the first quoted piece begins, pieces their
    number, edits the fewest in any of them. Null texts and items without letters and digits match
    nothing; repeated items and documents give repeated rows. Other columns are not read.
    """
    schema = "doc_id long, item_id long, start long, pieces int, edits int"
    read = docs.select(F.col("doc_id").cast("long"), "text")
    result = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                for first, texts in _slices(batch.column(1)):
                    found = [(ids[first + text], *rest) for text, *rest in leaks(texts, shared.value)]
                    if found:
                        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(column, kind) for column, kind in zip(zip(*found), types)], ["doc_id", "item_id", "start", "pieces", "edits"]
                        )

        result = result.unionAll(map_batches(read, rows, schema))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item, with all their columns."""
    place = docs.columns.index("text")
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, texts in _slices(batch.column(place)):
                    clean[[first + text for text, *_ in leaks(texts, shared.value)]] = False
                yield batch.filter(pa.array(clean))

        docs = map_batches(docs, rows, docs.schema)
    return docs
