"""Quality rules whose statistics an isolation forest weighs together.

Fixed rules reject texts that are too short or mostly repeat themselves. What passes them is judged
by an isolation forest over the rule statistics: each tree splits a small sample of good documents
at random values of random statistics, and a document that ends up alone after few splits has
unusual statistics. The score above which a document is rejected comes from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.llm.tables import map_batches

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Labelled documents that the forest and its threshold are fitted on, at most: those with the
#: smallest hashes of their ids.
FIT_ROWS = 10_000
#: Share of good labelled documents that the threshold may reject.
GOOD_LOSS = 0.002
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def statistics(text: str) -> tuple[list[int], list[float]]:
    """Counts over a whole text, and the shares that the forest uses.

    The shares are symbols per word (at most 1), words in repeated windows, repeated lines, and the
    mean length of a word, so they don't depend on the text's length.
    """
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    chars = sum(map(len, words))
    symbols = sum(map(text.count, _SYMBOLS))
    repeated_lines, repeated_words = len(lines) - len(set(lines)), _repeated_words(words)
    n = max(len(words), 1)
    shares = [min(symbols / n, 1.0), repeated_words / n, repeated_lines / max(len(lines), 1), chars / n]
    return [len(words), chars, symbols, repeated_lines, repeated_words], shares


def _average_depth(rows: np.ndarray | int) -> np.ndarray:
    """Mean depth at which an unsuccessful search ends in a binary search tree of so many rows."""
    n = np.maximum(np.asarray(rows, float), 2)
    depth = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(np.asarray(rows) < 2, 0.0, np.where(np.asarray(rows) == 2, 1.0, depth))


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays by node: statistic to test (-1 in a leaf), split, left child, path length.

    A right child follows its left sibling. Scores lie between 0 and 1; unusual rows score high.
    """

    statistic: np.ndarray
    split: np.ndarray
    left: np.ndarray
    length: np.ndarray
    sample: int

    @classmethod
    def fit(cls, rows: np.ndarray, reach: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 7) -> IsolationForest:
        """reach: how far from the rows each statistic may be split, so that values beyond all rows,
        or other than the only value in them, end alone early."""
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        limit = int(np.ceil(np.log2(max(sample, 2)))) + 1
        nodes = 2 ** (limit + 1)
        statistic, left = np.full((trees, nodes), -1), np.zeros((trees, nodes), int)
        split, length = np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            waiting, used = [(0, 0, rows[random.choice(len(rows), sample, replace=False)])], 1
            while waiting:
                node, depth, here = waiting.pop()
                low, high = here.min(0) - reach / 2, here.max(0) + reach / 2
                choices = np.flatnonzero(high > low)
                if depth == limit or len(here) == 1 or not len(choices):
                    length[tree, node] = depth + _average_depth(len(here))
                    continue
                chosen = random.choice(choices)
                at = random.uniform(low[chosen], high[chosen])
                statistic[tree, node], split[tree, node], left[tree, node] = chosen, at, used
                below = here[:, chosen] < at
                for child, part in ((used, here[below]), (used + 1, here[~below])):
                    if len(part):
                        waiting.append((child, depth + 1, part))
                    else:
                        length[tree, child] = depth + 1
                used += 2
        return cls(statistic, split, left, length, sample)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for statistic, split, left, length in zip(self.statistic, self.split, self.left, self.length):
            node = np.zeros(len(rows), int)
            while (inner := statistic[node] >= 0).any():
                at = node[inner]
                node[inner] = left[at] + (rows[inner, statistic[at]] >= split[at])
            total += length[node]
        return 2.0 ** (-total / len(self.length) / float(_average_depth(self.sample)))


@dataclass(frozen=True)
class QualityModel:
    """A forest with its threshold; without a forest only the fixed rules count."""

    forest: IsolationForest | None
    threshold: float

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return self.forest.score(shares) if self.forest and len(shares) else np.zeros(len(shares))


def base_failed(counts: np.ndarray) -> np.ndarray:
    words, repeated = counts[:, 0], counts[:, 4]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def calibrated(shares: np.ndarray, good: np.ndarray, seed: int = 7) -> QualityModel:
    """Fits the forest on half of the good rows and the threshold on the other rows.

    The threshold is the score that best tells good from bad, but rejects GOOD_LOSS of the good
    rows at most. With fewer than 20 good rows there is no forest; without bad rows only scores
    above all good ones are rejected.
    """
    if good.sum() < 20:
        return QualityModel(None, 1.0)
    fitted = np.flatnonzero(good)[::2]
    forest = IsolationForest.fit(shares[fitted], np.ptp(shares, axis=0), seed=seed)
    held = np.setdiff1d(np.arange(len(good)), fitted)
    scores, good = forest.score(shares[held]), good[held]
    least = np.quantile(scores[good], 1 - GOOD_LOSS, method="higher")
    bad = np.sort(scores[~good & (scores > least)])
    return QualityModel(forest, float((least + bad[0]) / 2 if len(bad) else least))


def fit(docs: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel:
    """Learns from the documents that labels (doc_id, quality 0 or 1) covers; FIT_ROWS at most."""
    chosen = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(FIT_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text or "") for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1).cast(pa.int32()), pa.array([c for c, _ in found], pa.list_(pa.int64())), pa.array([s for _, s in found], pa.list_(pa.float64()))],
                ["doc_id", "quality", "counts", "shares"],
            )

    sample = map_batches(texts, rows, "doc_id long, quality int, counts array<long>, shares array<double>").toPandas()
    if not len(sample):
        return QualityModel(None, 1.0)
    sample = sample.sort_values(["doc_id", "quality"], kind="stable")
    passed = ~base_failed(np.stack(sample["counts"]))
    return calibrated(np.stack(sample["shares"])[passed], sample["quality"].to_numpy()[passed] == 1, seed)


def judged(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, score).

    One row per document, repeated rows included. A null text counts as empty and fails the fixed
    rules. Statistics cover the whole text. Other columns of docs are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [statistics(text or "") for text in batch.column(1).to_pylist()]
            counts, scores = np.array([c for c, _ in found], np.int64), model.scores(np.array([s for _, s in found]))
            failed = base_failed(counts)
            columns = [batch.column(0), *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(~failed & (scores <= model.threshold)), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_COUNTS, "base_failed", "kept", "score"])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in _COUNTS) + ", base_failed boolean, kept boolean, score double"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), rows, schema)


def kept_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that are kept, with all their columns."""
    place = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [statistics(text or "") for text in batch.column(place).to_pylist()]
                good = model.scores(np.array([s for _, s in found])) <= model.threshold
                yield batch.filter(pa.array(good & ~base_failed(np.array([c for c, _ in found], np.int64))))

    return map_batches(docs, rows, docs.schema)
