"""The exact k best matches of many query vectors, by histograms of the scores.

Scores are integer inner products. None is stored: each pass scores every query
against every candidate anew, block by block, and only counts. A query's scores
are counted in bins between the least and the greatest value that they can have.
The counts of all blocks together tell in which bin the k-th best score lies. The
next pass divides that bin, until bins are one value wide. The last pass returns
the scores from the k-th value up; equal scores are told apart by the smaller id.

Vectors are packed into blocks of a fixed size, and each pair of blocks is a piece
of work of its own, so memory per task doesn't depend on the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterstat.session import new_run_dir

BLOCK_ROWS = 4096
BLOCK_BYTES = 4 << 20
BIN_BITS = 8
#: Queries scored at once in a task; their scores take 8 bytes for each candidate of a block.
_SLICE = 256
#: Whole numbers up to this are exact in a four-byte float.
_SHORT = 1 << 24


def _packed(width: int):
    """Rows ``id, vector`` as blocks: ids and a matrix of ``width`` columns, in bytes."""
    limit = max(1, min(BLOCK_ROWS, BLOCK_BYTES // (8 * max(width, 1))))

    def block(ids: list[np.ndarray], rows: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.concatenate(rows)
        longest = float(np.sqrt((matrix ** 2).sum(axis=1).max()))
        return pa.RecordBatch.from_arrays(
            [pa.array([np.concatenate(ids).tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary()),
             pa.array([longest])], ["ids", "matrix", "longest"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, held = [], [], 0
        for batch in batches:
            vectors = batch.column("vector")
            ends = vectors.offsets.to_numpy()
            sizes = np.diff(ends)
            matrix = np.zeros((len(batch), width))
            # Shorter vectors are filled up with zeros.
            matrix[np.arange(width) < sizes[:, None]] = vectors.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]]
            found, start = batch.column("id").to_numpy(), 0
            while start < len(batch):
                end = min(len(batch), start + limit - held)
                ids.append(found[start:end])
                rows.append(matrix[start:end])
                held, start = held + end - start, end
                if held == limit:
                    yield block(ids, rows)
                    ids, rows, held = [], [], 0
        if held:
            yield block(ids, rows)

    return pack


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``block, ids, matrix, longest``, written once so that every pass sees the same blocks."""
    spark = vectors.sparkSession
    parts = -(-vectors.count() * max(8 * width, BLOCK_BYTES // BLOCK_ROWS) // BLOCK_BYTES)
    folder = new_run_dir(spark, "exact_matches")
    vectors.repartition(max(1, parts)).mapInArrow(_packed(width), "ids binary, matrix binary, longest double").withColumn(
        "block", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _scores(pair: dict, dtype: type) -> Iterator[tuple[slice, np.ndarray]]:
    """The scores of a pair of blocks for some queries at a time; a vector's own are the least possible number."""
    ids, own = (np.frombuffer(pair[name], np.int64) for name in ("ids", "query_ids"))
    matrix, queries = (np.frombuffer(pair[name]).reshape(len(rows), -1).astype(dtype)
                       for name, rows in (("matrix", ids), ("queries", own)))
    shared = bool(np.isin(own, ids).any())
    for start in range(0, len(own), _SLICE):
        part = slice(start, start + _SLICE)
        scores = (queries[part] @ matrix.T).astype(np.int64)
        if shared:
            scores[own[part, None] == ids] = np.iinfo(np.int64).min
        yield part, scores


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _counted(k: int, dtype: type):
    """Per query, how many scores lie in each bin, from the highest down to the k-th score of the block."""
    bins = 1 << BIN_BITS

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in _pairs(batches):
            low, shift = (np.frombuffer(pair[name], np.int64)[:, None] for name in ("low", "shift"))
            for part, scores in _scores(pair, dtype):
                # Bin 0 takes what lies below the range, the last one what lies above.
                place = np.clip((np.maximum(scores, low[part] - 1) - low[part]) >> shift[part], -1, bins) + 1
                rows = len(scores)
                found = np.bincount((place + np.arange(rows)[:, None] * (bins + 2)).ravel(),
                                    minlength=rows * (bins + 2)).reshape(rows, -1)[:, :0:-1]
                needed = np.cumsum(found, axis=1) - found < k
                query, back = np.nonzero((found > 0) & needed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query), pair["query_block"])), pa.array(query + part.start),
                     pa.array(bins - back), pa.array(found[query, back])], ["query_block", "query", "bin", "n"])

    return counts


def _best(k: int, dtype: type):
    """Scores from each query's k-th value up; of those equal to it, the k with the smallest ids in the block."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in _pairs(batches):
            ids, own = (np.frombuffer(pair[name], np.int64) for name in ("ids", "query_ids"))
            order = np.argsort(ids, kind="stable")
            low = np.frombuffer(pair["low"], np.int64)[:, None]
            for part, scores in _scores(pair, dtype):
                scores = scores[:, order]
                ties = scores == low[part]
                query, at = np.nonzero((scores > low[part]) | ties & (np.cumsum(ties, axis=1) <= k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query), pair["query_block"])), pa.array(query + part.start),
                     pa.array(own[part][query]), pa.array(ids[order][at]), pa.array(scores[query, at])],
                    ["query_block", "query", "query_id", "match_id", "score"])

    return best


def _narrowed(limit: int, shift_bits: int):
    """Each query's range of scores: all possible ones at first, then the bin found."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _pairs(batches):
            queries = len(row["query_ids"]) // 8
            if row["low"] is None:
                low = np.full(queries, -limit)
                shift = np.full(queries, shift_bits)
            else:
                low, shift = (np.frombuffer(row[name], np.int64).copy() for name in ("low", "shift"))
                found = np.array([[place["query"], place["bin"]] for place in row["places"] or []], np.int64).reshape(-1, 2)
                low[found[:, 0]] += found[:, 1] << shift[found[:, 0]]
                # A query with fewer than k candidates keeps them all.
                shift = np.maximum(shift - BIN_BITS, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["query_block"]]), pa.array([low.astype(np.int64).tobytes()], pa.binary()),
                 pa.array([shift.astype(np.int64).tobytes()], pa.binary())], ["query_block", "low", "shift"])

    return ranges


def _each(groups: int) -> Column:
    """A row for each group."""
    return F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1)).cast("array<bigint>"))


def best_matches(queries: DataFrame, candidates: DataFrame, k: int, id_col: str, vector_col: str) -> DataFrame:
    """``query_id, rank`` (from 1), ``match_id, score``: the ``k`` candidates with
    the highest inner product for each query, or all if there are fewer.

    Vectors are arrays of whole numbers. Equal scores are ranked by the smaller id.
    A candidate with the query's own id is no match. Rows without an id, and
    vectors that are null or have a null or infinite component or NaN, take no
    part; shorter vectors are filled up with zeros. Repeated candidates are ranked
    one by one, repeated queries answered one by one, and other columns ignored.
    An empty table on either side gives an empty result. Scores are exact up to
    2**53.
    """
    def usable(rows: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return rows.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & whole)

    spark = queries.sparkSession
    candidates, queries = usable(candidates), usable(queries)
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0 for rows in (candidates, queries))
    blocks, asked = _blocks(candidates, width), _blocks(queries, width).select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), "longest")
    sizes = [rows.agg(F.count("*"), F.max("longest")).first() for rows in (blocks, asked)]
    (n_blocks, longest), (n_asked, longest_asked) = sizes
    # No inner product is greater than the product of the lengths.
    limit = int((longest or 0) * (longest_asked or 0)) + 1
    shift_bits = max(0, (2 * limit + 1).bit_length() - BIN_BITS)
    dtype = np.float32 if limit < _SHORT else np.float64
    row_of, column_of = F.pmod(F.xxhash64("block"), F.lit(max(n_blocks, 1))), F.pmod(
        F.xxhash64("query_block"), F.lit(max(n_asked, 1)))

    def pairs(ranges: DataFrame) -> DataFrame:
        """Every block beside every block of queries: they meet in one cell of a grid."""
        down = blocks.select("ids", "matrix", row_of.alias("row"), _each(n_asked).alias("column"))
        across = asked.join(ranges, "query_block").select(
            "query_block", "query_ids", "queries", "low", "shift", column_of.alias("column"), _each(n_blocks).alias("row"))
        return down.join(across, ["row", "column"]).drop("row", "column")

    def stored(ranges: DataFrame) -> DataFrame:
        folder = new_run_dir(spark, "exact_matches")
        ranges.mapInArrow(_narrowed(limit, shift_bits), "query_block long, low binary, shift binary").write.parquet(folder)
        return spark.read.parquet(folder)

    ranges = stored(asked.select("query_block", "query_ids", F.lit(None).cast("binary").alias("low")))
    query = Window.partitionBy("query_block", "query")
    for _ in range(-(-shift_bits // BIN_BITS) + 1):
        counts = pairs(ranges).mapInArrow(_counted(k, dtype), "query_block long, query long, bin long, n long").groupBy(
            "query_block", "query", "bin").agg(F.sum("n").alias("n"))
        reached = counts.withColumn("above", F.sum("n").over(query.orderBy(F.desc("bin")))).where(F.col("above") >= k)
        places = reached.groupBy("query_block", "query").agg(F.max("bin").alias("bin")).groupBy("query_block").agg(
            F.collect_list(F.struct("query", "bin")).alias("places"))
        ranges = stored(asked.select("query_block", "query_ids").join(ranges, "query_block").join(
            places, "query_block", "left"))
    found = pairs(ranges).mapInArrow(
        _best(k, dtype), "query_block long, query long, query_id long, match_id long, score long")
    return found.withColumn("rank", F.row_number().over(query.orderBy(F.desc("score"), "match_id"))).where(
        F.col("rank") <= k).select("query_id", "rank", "match_id", "score")
