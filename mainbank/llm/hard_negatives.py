"""Hard negatives: for an anchor and a similar row of its label, the closest rows of other labels.

Scores are exact inner products of vectors of whole numbers, by the method of the Four Russians. A
vector is stored as bit planes: bit k of eight neighbouring components makes one byte. For each anchor
and each eight components there is a table with the sums of all 256 subsets, so one lookup per byte
gives the plane's part of the score, and shifts put the planes together.

Anchors are a query set that meets all rows. Both are dealt into parts of bounded size, and each task
scores one part of the anchors with one part of the rows: first with those of the same label, for the
positives, then with all others, for the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainbank.llm.tables import kept, map_batches, share_code

ANCHORS_PER_TASK = 4096
ROWS_PER_TASK = 8192
#: Anchors and rows that are scored at a time, so that sums stay in the processor's cache.
_ANCHORS, _ROWS = 64, 2048
#: Components must stay below this magnitude, so that scores of up to 1024 components, times ROWS_PER_TASK, fit 63 bits.
LIMIT = 1 << 20


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component, in double precision; null if one is null, not finite or beyond LIMIT."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False))
    return F.when(F.forall(vector, fits), scaled)


def _packed(batches: Iterator[pa.RecordBatch], planes: int) -> Iterator[pa.RecordBatch]:
    """Replaces vectors of whole numbers by their bit planes, the lowest first; the highest holds the sign."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
            bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
            codes = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").reshape(batch.num_rows, -1)
            packed = pa.array([code.tobytes() for code in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed, batch.column(3)], ["id", "label", "codes", "is_anchor"])


def _codes(column: pa.ChunkedArray, planes: int) -> np.ndarray:
    """Packed bit planes as bytes by row, plane and group of eight components."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), planes, -1)


def _subset_sums(codes: np.ndarray) -> np.ndarray:
    """For each group of eight components and each of the 256 subsets, the sum of its components in each anchor."""
    planes = codes.shape[1]
    weights = np.append(1 << np.arange(planes - 1), -(1 << (planes - 1)))
    values = np.einsum("apd,p->da", np.unpackbits(codes, axis=2, bitorder="little"), weights, dtype=np.int64)
    values = values.reshape(-1, 8, len(codes))
    sums = np.zeros((len(values), 1, len(codes)), np.int64)
    for place in range(8):
        sums = np.concatenate((sums, sums + values[:, place : place + 1]), axis=1)
    return sums


def scores(rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The inner product of each row, given as codes, with each anchor, given as subset sums."""
    _, planes, groups = rows.shape
    # Half the range of a product's partial sums must hold the largest possible score.
    largest = int(np.abs(sums).max(initial=0)) * groups << planes
    sums = sums.astype(np.int32 if largest < 1 << 31 else np.int64)
    total = np.empty((len(rows), sums.shape[2]), sums.dtype)
    part, found = np.empty((min(_ROWS, len(rows)), sums.shape[2]), sums.dtype), None
    for start in range(0, len(rows), _ROWS):
        block = rows[start : start + _ROWS]
        result, found = total[start : start + _ROWS], part[: len(block)]
        result[:] = 0
        for plane in range(planes - 1, -1, -1):
            result <<= 1
            for group in range(groups):
                np.take(sums[group], block[:, plane, group], axis=0, out=found, mode="clip")
                if plane == planes - 1:
                    result -= found
                else:
                    result += found
    return total


def _best(anchors: pa.Table, rows: pa.Table, planes: int, count: int, same_label: bool) -> pa.Table:
    """For each anchor and each of its limits, the first rows whose score is no higher, of its own label or of the others."""
    rows = rows.sort_by([("id", "descending")])
    ids, labels, codes = rows["id"].to_numpy(), rows["label"].to_numpy(), _codes(rows["codes"], planes)
    # The lower of two ids has the higher place, which breaks ties between equal scores.
    places = np.arange(len(ids))
    chosen = [(np.zeros(0, np.int64),) * 4]
    for start in range(0, len(anchors) if len(ids) else 0, _ANCHORS):
        block = anchors.slice(start, _ANCHORS)
        found = scores(codes, _subset_sums(_codes(block["codes"], planes))).T
        for anchor, label, limits, row in zip(*(block[name].to_pylist() for name in ("id", "label", "limits")), found):
            fits = ((labels == label) == same_label) & (ids != anchor)
            keys = np.sort(row[fits].astype(np.int64) * len(ids) + places[fits])
            for limit in limits:
                end = int(np.searchsorted(keys, (limit + 1) * len(ids)))
                top = keys[max(end - count, 0) : end]
                chosen.append((np.full(len(top), anchor), np.full(len(top), limit), ids[top % len(ids)], top // len(ids)))
    return pa.table([np.concatenate(column) for column in zip(*chosen)], ["anchor_id", "limit", "id", "score"])


def _closest(anchors: DataFrame, rows: DataFrame, parts: tuple[int, int], planes: int, count: int, same_label: bool) -> DataFrame:
    """(anchor_id, limit, id, score, rank) of the first rows for each anchor and limit."""
    share_code(anchors.sparkSession.sparkContext)
    all_of = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    keys = ["anchor_part", "row_part", *(["label"] if same_label else [])]
    met = anchors.withColumn("row_part", all_of(parts[1])).groupBy(*keys).cogroup(rows.withColumn("anchor_part", all_of(parts[0])).groupBy(*keys))
    found = met.applyInArrow(lambda a, r: _best(a, r, planes, count, same_label), "anchor_id long, limit long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def mined(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor.

    Components count as floor(scale * x). An anchor's positives are the other rows of its label with the
    highest scores. A positive's negatives are the best rows of other labels whose score is within band,
    in percent of the positive's score; ties go to the smaller id.

    Rows without an id or a label take no part, nor do those with a null vector or one with a component
    that is null, not finite or beyond LIMIT. Shorter vectors count as filled up with zeros. Of rows with
    one id, the one with the smallest label and vector takes part. Other columns are not read, but for
    those that is_anchor names.
    """
    given = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole_numbers(F.col(vector_col), scale).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).dropna()
    given = kept(given.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")
    sizes = given.agg(
        F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("longest"),
        F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("largest"),
    ).first()
    planes, width = (sizes.largest or 0).bit_length() + 1, max(-(-(sizes.longest or 0) // 8), 1) * 8
    parts = max(-(-sizes.anchors // ANCHORS_PER_TASK), 1), max(-(-sizes.rows // ROWS_PER_TASK), 1)

    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector")))
    schema = f"id long, label {given.schema['label'].dataType.simpleString()}, codes binary, is_anchor boolean"
    rows = kept(map_batches(given.select("id", "label", filled, "is_anchor"), lambda batches: _packed(batches, planes), schema), "bit-planes")
    number = F.monotonically_increasing_id()
    anchors = rows.filter("is_anchor").select("id", "label", "codes", F.pmod(number, F.lit(parts[0])).cast("int").alias("anchor_part"))
    anchors = kept(anchors, "anchors")
    rows = rows.select("id", "label", "codes", F.pmod(number, F.lit(parts[1])).cast("int").alias("row_part"))

    no_limit = F.array(F.lit(LIMIT * LIMIT << 9))
    near = _closest(anchors.withColumn("limits", no_limit), rows, parts, planes, positives, same_label=True)
    # A negative score has no band below it.
    near = near.filter("score >= 0").withColumn("limit", F.expr(f"score * {band[1]} div 100"))
    near = kept(near.select("anchor_id", "limit", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("limit").alias("limits"))
    hard = _closest(anchors.join(limits, "id"), rows, parts, planes, negatives, same_label=False).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    hard = hard.join(near, ["anchor_id", "limit"]).filter(F.col("negative_score") * 100 >= F.col("positive_score") * band[0])
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
