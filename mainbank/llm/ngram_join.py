"""N-gram Jaccard join: which documents share at least 80% of their word 5-grams.

The documents are the rows of a sparse incidence matrix whose columns are n-grams; its product
with its own transpose holds the overlap of every pair. Only the blocks of that product that can
hold a link are computed:

1. Each text is a row: its sorted columns, their number, and a fingerprint (`set_id`) that is equal
   for equal rows. Equal rows take part once. The rows take more room than the texts, so they are
   not stored: each step that needs them reads the texts again.
2. Rows of sizes a and b that link differ so little that they share a column among the first
   a - ceil(0.8 a) + 1 of each, whatever the common order of columns (`_leading_columns`). The
   order puts rare columns first, so that boilerplate in many documents brings few together.
3. Each such column names its smallest row as hub. Every pair that shares the column is then
   found among the rows of that hub, so the number of rows grows with the columns, not the pairs.
4. `_product` multiplies the rows of a hub, a block of columns at a time. It adds up overlaps and
   discards a pair once its sizes rule out a link. Only rows that have a pair left after the first
   block are sent with all their columns. Hubs with many rows or columns are cut into square tiles.

The result is exact up to hash collisions: no pair, column or hub is skipped or capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainbank.llm import shingles
from mainbank.llm.components import connected
from mainbank.llm.tables import kept, map_batches, runs_of
from mainbank.operators.joins import join_salted

SIMILARITY = (80, 100)
#: Columns in several rows that tasks are told of, at most (75 MB); the most frequent ones go first.
#: This only orders the columns, so it changes the cost and never the result.
KNOWN_COMMON = 1 << 23
#: Columns whose frequency is counted: those with hashes in the lower two fifths. Rows have twice
#: the columns there that step 2 needs; others come after them and before the common ones.
COUNTED = int(0.4 * (1 << shingles.COLUMN_BITS))
#: Columns of the block that is multiplied first, a quarter of all. Two rows that link miss at most
#: a fifth of each other's columns, so this block alone rules out most rows that share a passage.
FIRST_BLOCK = 1 << (shingles.COLUMN_BITS - 2)
#: Rows and columns of a part of a hub, about, unless a single row has more columns. A tile holds two parts.
TILE_ROWS = 1024
TILE_COLUMNS = 1 << 20
#: Rows of a list that every task gets whole, so that the texts need no shuffle (about 230 MB as a hash table).
#: Longer lists are joined by a shuffle.
LISTED = 1 << 21
_BLOCK_COLUMNS = 4096
_LEADING = pa.schema({"set_id": pa.int64(), "column": pa.int64(), "size": pa.int64(), "first": pa.binary(), "rest": pa.binary()})


def _set_ids(columns: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A fingerprint of each row's set of columns."""
    filled = sizes > 0
    sums = np.zeros(len(sizes), np.uint64)
    if filled.any():
        sums[filled] = np.add.reduceat(shingles.mix(columns + np.uint64(1)), (np.cumsum(sizes) - sizes)[filled])
    return shingles.mix(sums + sizes.astype(np.uint64)).view(np.int64)


def incidence_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, set_id, text_id) per document, written to the shared folder.

    Texts without words have no set_id.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, columns, sizes in shingles.incidence(batch.column(1)):
                ids = pa.array(_set_ids(columns, sizes), mask=sizes == 0)
                doc_ids = batch.column(0).slice(at, len(sizes)).cast(pa.int64())
                text_ids = batch.column(2).slice(at, len(sizes))
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(sizes), ids, text_ids], ["doc_id", "n_shingles", "set_id", "text_id"])

    read = docs.select(F.col(id_col).cast("long"), F.col(text_col), F.xxhash64(text_col).alias("text_id"))
    return kept(map_batches(read, rows, "doc_id long, n_shingles long, set_id long, text_id long"), "incidence")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The set_id, columns and sizes of texts, a slice at a time; sets that the task has met are left out."""
    seen: set[int] = set()
    for batch in batches:
        for _, columns, sizes in shingles.incidence(batch.column(0)):
            ids = _set_ids(columns, sizes)
            new = np.zeros(len(ids), bool)
            for at in np.flatnonzero(sizes):
                new[at] = (known := int(ids[at])) not in seen
                seen.add(known)
            if new.any():
                yield ids[new], columns[np.repeat(new, sizes)], sizes[new]


def _packed(columns: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Columns as one binary value per row, six bytes each."""
    data = columns.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
    ends = np.concatenate(([0], np.cumsum(6 * sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _unpacked(stored: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All columns of the given rows, one row after the other, and the number in each row."""
    parts = stored.to_pylist()
    six = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(six), 8), np.uint8)
    wide[:, :6] = six
    return wide.view("<u8").ravel(), np.array([len(p) // 6 for p in parts], np.int64)


@dataclass(frozen=True)
class _Common:
    """Columns in several rows, sorted, with the binary logarithm of the number of their rows."""

    columns: np.ndarray
    levels: np.ndarray
    complete: bool  # whether a counted column that is not listed is in one row only


def _common_columns(texts: DataFrame) -> _Common:
    """The most frequent columns of those in two rows or more; KNOWN_COMMON at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, columns, _ in _sets(batches):
            yield pa.RecordBatch.from_arrays([pa.array(columns[columns < COUNTED].astype(np.int64))], ["column"])

    counts = map_batches(texts, counted, "column long").groupBy("column").count().filter("count > 1")
    counts = kept(counts.select("column", F.floor(F.log2("count")).cast("tinyint").alias("level")), "column-counts")
    levels = {r.level: r.n for r in counts.groupBy("level").agg(F.count("*").alias("n")).collect()}
    least, total = 64, 0
    for level in sorted(levels, reverse=True):
        total += levels[level]
        if total > KNOWN_COMMON:
            break
        least = level
    known = counts.filter(F.col("level") >= least).toArrow().sort_by("column")
    return _Common(known["column"].to_numpy().astype(np.uint64), known["level"].to_numpy(), total <= KNOWN_COMMON)


def _leading_columns(texts: DataFrame, common: _Common) -> DataFrame:
    """The columns of each row, rare ones first, among which it must meet a link.

    Rows (set_id, column, size), and for each set with any of those one row (set_id, size, first, rest)
    besides, with the columns below FIRST_BLOCK and the others.
    Columns that are known to be in one row only are left out, since they meet nothing.
    """
    share, of = SIMILARITY
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for ids, columns, sizes in _sets(batches):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            # Ranks: 0 in one row, 1 not counted, from 2 by frequency.
            rank = np.where(columns < COUNTED, 0, 1).astype(np.uint64)
            if len(known.columns):
                counted = np.flatnonzero(rank == 0)
                found = np.minimum(np.searchsorted(known.columns, columns[counted]), len(known.columns) - 1)
                same = known.columns[found] == columns[counted]
                rank[counted[same]] = 1 + known.levels[found[same]].astype(np.uint64)
            # Columns are in order within their row, and a stable sort by rank keeps that.
            order = np.argsort((owner.astype(np.uint64) << np.uint64(6)) | rank, kind="stable")
            place = np.arange(len(columns)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = order[place < np.repeat(sizes + (-share * sizes) // of + 1, sizes)]
            if known.complete:
                chosen = chosen[rank[chosen] > 0]
            own = np.bincount(owner[chosen], minlength=len(sizes)) > 0
            low, high = own[owner] & (columns < FIRST_BLOCK), own[owner] & (columns >= FIRST_BLOCK)
            in_first = np.bincount(owner[low], minlength=len(sizes))[own]
            met = {"set_id": ids[owner[chosen]], "column": columns[chosen].astype(np.int64), "size": sizes[owner[chosen]]}
            sets = {
                "set_id": ids[own],
                "size": sizes[own],
                "first": _packed(columns[low], in_first),
                "rest": _packed(columns[high], sizes[own] - in_first),
            }
            for part in (met, sets):
                yield from pa.table([part.get(f.name, pa.nulls(len(part["set_id"]), f.type)) for f in _LEADING], _LEADING).to_batches()

    return kept(map_batches(texts, rows, "set_id long, column long, size long, first binary, rest binary"), "leading-columns")


def _linked(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    share, of = SIMILARITY
    return of * overlap >= share * (a + b - overlap)


def _product(columns: np.ndarray, given: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which rows may link by the given columns: a symmetric matrix, the diagonal left out.

    sizes counts all columns of a row. If all are given, the rows do link.
    """
    rows, unseen = len(sizes), np.minimum.outer(sizes - given, sizes - given)
    open_pairs = _linked(np.minimum.outer(sizes, sizes), sizes[:, None], sizes[None, :])
    np.fill_diagonal(open_pairs, False)
    if not open_pairs.any():
        return open_pairs
    owner = np.repeat(np.arange(rows), given)
    _, column, times = np.unique(columns, return_inverse=True, return_counts=True)
    shared = times > 1
    dense = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], dense[column[shared[column]]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    overlap = np.zeros((rows, rows), np.int64)
    left = np.bincount(owner, minlength=rows)
    width = int(shared.sum())
    for start in range(0, width, _BLOCK_COLUMNS):
        live = np.flatnonzero(open_pairs.any(0))
        if not len(live):
            break
        low, high = np.searchsorted(column, (start, start + _BLOCK_COLUMNS))
        block = np.zeros((rows, min(_BLOCK_COLUMNS, width - start)), np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        overlap[np.ix_(live, live)] += (block[live] @ block[live].T).astype(np.int64)
        left -= np.bincount(owner[low:high], minlength=rows)
        open_pairs &= _linked(overlap + unseen + np.minimum.outer(left, left), sizes[:, None], sizes[None, :])
    return open_pairs & _linked(overlap + unseen, sizes[:, None], sizes[None, :])


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row that links reach from it."""
    root = np.arange(len(linked))
    while True:
        near = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(1))
        near = near[near]
        if (near == root).all():
            return root
        root = near


def _open_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each tile that may still link with another one after the first block of columns."""
    for tile in runs_of(batches, "tile"):
        may_link = _product(*_unpacked(tile["columns"]), tile["size"].to_numpy()).any(0)
        yield from tile.select(["tile", "set_id"]).filter(pa.array(may_link)).to_batches()


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link for each row of a tile that reaches an earlier row, however many links there are."""
    for tile in runs_of(batches, "tile"):
        root = _first_reached(_product(*_unpacked(tile["columns"]), tile["size"].to_numpy()))
        moved = np.flatnonzero(root != np.arange(len(root)))
        if len(moved):
            ids = tile["set_id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[root[moved]]), pa.array(ids[moved])], ["a", "b"])


def _placed(tiles: DataFrame, leading: DataFrame, columns: Column) -> DataFrame:
    """The rows of every tile with their columns, tile by tile."""
    sets = leading.filter("first is not null").select("set_id", "size", columns.alias("columns"))
    sets = sets.join(tiles.select("set_id").distinct(), "set_id", "left_semi")
    sets = sets.groupBy("set_id").agg(F.first("size").alias("size"), F.first("columns").alias("columns"))
    placed = tiles.join(sets, "set_id").repartition("tile").sortWithinPartitions("tile")
    return placed.select("tile", "set_id", "size", "columns")


def _with_root(members: DataFrame, links: DataFrame) -> DataFrame:
    """Adds `root`, the smallest row that links reach from each row."""
    roots = connected(links)
    return members.join(roots, members.set_id == roots.node, "left").withColumn("root", F.coalesce("root", "set_id")).drop("node")


def _tiles(members: DataFrame) -> DataFrame:
    """(tile, set_id): every two rows (hub, set_id, size) of a hub, and the hub itself, meet in a tile."""
    parts = F.ceil(F.greatest((F.count("*") + 1) / TILE_ROWS, F.sum("size") / TILE_COLUMNS)).cast("long").alias("parts")
    hubs = members.groupBy("hub").agg(parts)
    rows = members.select("hub", "set_id").unionAll(hubs.select("hub", F.col("hub").alias("set_id")))
    # Only few hubs have several parts. The rows of a large one are dealt over several tasks.
    rows = join_salted(rows, hubs.filter("parts > 1"), "hub", "set_id", how="left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).withColumn("other", other)
    return rows.select(F.xxhash64("hub", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "set_id")


def linked_sets(texts: DataFrame) -> DataFrame:
    """(a, b): links between different sets, enough of them to reach all that any link joins.

    texts has one column, the text.
    """
    leading = _leading_columns(texts, _common_columns(texts))
    met = leading.filter("column is not null").withColumn("hub", F.min("set_id").over(Window.partitionBy("column")))
    members = kept(met.filter("hub != set_id").select("hub", "set_id", "size").distinct(), "hub-members")
    still_open = kept(map_batches(_placed(_tiles(members), leading, F.col("first")), _open_rows, "tile long, set_id long"), "open-rows")
    return map_batches(_placed(still_open, leading, F.concat("first", "rest")), _links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when they share at least 80% of their distinct word 5-grams. component_id is
    the smallest doc_id that links reach, the document itself included. A null or wordless text has
    no n-grams and links with nothing; repeated rows stay repeated and get equal results; an empty
    table gives an empty result. Other columns of docs are not read. A row without an id takes part
    in links but never names a component. The texts are read several times, so write docs to a table
    first if they are costly to compute.
    """
    incidence = incidence_table(docs, id_col, text_col)
    roots = connected(linked_sets(docs.select(text_col)))
    least = incidence.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    least = least.join(roots, least.set_id == roots.node, "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = least.groupBy("root").agg(F.min("least").alias("component"), F.sum("copies").alias("members")).filter("members > 1")
    groups = least.select("set_id", "root").join(groups, "root").select("set_id", "component")
    return incidence.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns: that with the smallest id.

    Rows are told apart by id and text, so a document stays although a near copy of another has its id.
    Of equal ids in a group the one with the smallest hash of its text stays, and of repeated rows one;
    a row without an id stays only if its group has no other. Documents without words are kept, each
    being its own group.
    """
    texts = incidence_table(docs).filter("set_id is not null").groupBy("set_id", "doc_id", "text_id").agg(F.count("*").alias("copies"))
    texts = kept(_with_root(texts, linked_sets(docs.select("text"))), "texts-by-group")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_id")
    groups = texts.groupBy("root").agg(F.min(row).alias("stays"), F.sum("copies").alias("members")).filter("members > 1").select("root", "stays")
    several = kept(join_salted(texts, groups, "root", "text_id").select("doc_id", "text_id", "copies", (row == F.col("stays")).alias("stays")), "copies")
    short = several.count() <= LISTED

    def listed(condition: Column) -> DataFrame:
        # Names that docs have not, since they may have any other.
        rows = several.filter(condition).select(F.col("doc_id").alias("~doc_id"), F.col("text_id").alias("~text_id"))
        return F.broadcast(rows) if short else rows

    same = F.col("doc_id").cast("long").eqNullSafe(F.col("~doc_id")) & (F.xxhash64("text") == F.col("~text_id"))
    docs = docs.join(listed(~F.col("stays")), same, "left_anti")
    repeated = listed(F.col("stays") & (F.col("copies") > 1))
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, same, "left_anti").unionAll(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
