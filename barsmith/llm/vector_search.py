"""Exact top-k search by inner product, for many queries at once.

Queries go out in blocks of bounded size. For each block every task multiplies its candidates
with all of the block's queries, one tile of candidates after another, and keeps only the best
of each query. The short lists of all tasks are then merged in two levels. Vectors are never
shuffled, and no list grows with the number of candidates.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.vectors import usable_vectors, whole_components, whole_product
from barsmith.session import new_run_dir
from barsmith.sources.tables import read_table

BLOCK_BYTES = 8_000_000
"""Size of the queries sent to the tasks at once, as doubles."""

TILE_SCORES = 2_000_000
"""Scores computed at once in a task."""

MERGED_LISTS = 128
"""Lists of one query that the first level merges."""

LEAST, MOST = -2**63, 2**63 - 1
TOP_LISTS = "query_id long, vec_id long, score long"


def top_of_task(batches, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Each query's best candidates among one task's ``batches`` of ``id, vector``.

    Scores beyond a long take its nearest value.
    """
    count = len(query_ids)
    query, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
    worst = np.full(count, LEAST)  # the last of a full list; a lower score can't enter
    for batch in batches:
        rows = max(k, TILE_SCORES // count)
        for start in range(0, batch.num_rows, rows):
            tile = batch.slice(start, rows)
            tile_ids, vectors = tile.column(0).to_numpy(), whole_components(tile.column(1))
            width = min(vectors.shape[1], queries.shape[1])  # what a vector lacks counts as 0
            found = whole_product(queries[:, :width], vectors[:, :width].T)
            found = (np.clip(found, LEAST + 1, MOST) if found.dtype == object else found).astype(np.int64)
            found[query_ids[:, None] == tile_ids] = LEAST
            least = worst
            if tile.num_rows > k and worst.min() == LEAST:
                least = np.maximum(worst, np.partition(found, -k, axis=1)[:, -k])
            of, at = np.nonzero((found >= least[:, None]) & (found > LEAST))
            query, ids, scores = np.append(query, of), np.append(ids, tile_ids[at]), np.append(scores, found[of, at])
            order = np.lexsort((ids, ~scores, query))
            query = query[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            kept = order[place < k]
            query, ids, scores = query[place < k], ids[kept], scores[kept]
            full = place[place < k] == k - 1
            worst[query[full]] = scores[full]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[query], ids, scores)], ["query_id", "vec_id", "score"])


def highest(lists: DataFrame, k: int, *keys: str | Column) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(candidates: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
           vector_column: str = "embedding", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates nearest to each query.

    ``is_query`` picks the queries among the candidates by ``id``; none is its own candidate.
    The score is the inner product of the components as whole numbers of 1/1024. Equal scores
    rank by the smaller id. Rows without an id, null vectors and vectors with a null or
    non-finite component take no part; components that a shorter vector lacks count as 0.
    Several rows of one id are candidates of their own, and the least of their vectors asks.
    No queries give an empty result.
    """
    spark = candidates.sparkSession
    usable = usable_vectors(candidates, id_column, vector_column).where("id is not null")
    asked = usable.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    size = asked.agg(F.sum(F.lit(8) * F.size("vector") + 8)).first()[0] or 0
    blocks = ceil(size / block_bytes)
    folder = new_run_dir(spark, "top-lists")
    for block in range(blocks):
        mine = asked if blocks == 1 else asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        rows = mine.toArrow().combine_chunks()
        if rows.num_rows == 0:
            continue
        queries = spark.sparkContext.broadcast((rows["id"].to_numpy(), whole_components(rows["vector"].combine_chunks())))
        lists = usable.mapInArrow(lambda batches, queries=queries: top_of_task(batches, *queries.value, k), TOP_LISTS)
        group = F.floor(F.spark_partition_id() / MERGED_LISTS)
        merged = highest(lists.withColumn("group", group), k, "query_id", "group")
        (highest(merged.drop("rank"), k, "query_id").select("query_id", "rank", "vec_id", "score")
         .write.mode("append").parquet(folder))
    schema = "query_id long, rank int, vec_id long, score long"
    return spark.read.schema(schema).parquet(folder) if size else spark.createDataFrame([], schema)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, among all."""
    return search(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("id") % 100 == 0)
