"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key, scaled by its quality weight (Efraimidis and
Spirakis): sorted by key, any prefix of a source is a weighted random sample. A source
whose target is above its size gives whole epochs first; what remains is the prefix of
its documents whose words add up to the rest of the budget.

The prefix sum is distributed: words are summed per key range, the range holding the cut
is found from those sums, and only that range is ranked row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.joins import broadcast_if_small
from barsmith.llm.common import documents, staged, word_count

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
KEY_RANGES = 65_536
"""Ranges of the sampling key per source; the one with the cut is ranked by one task."""


def text_quality(text: Column) -> Column:
    """Sampling weight of a text, 0.05 to 1: lower the more of it is neither letter nor space."""
    other = F.regexp_count(text, F.lit(r"[^\p{L}\s]")) / F.greatest(F.char_length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(1.0) - 2 * other, F.lit(0.05)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget of each source, from one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn. The budgets add up to
    all words; none exceeds ``max_epochs`` times its source, the excess going to the others
    by weight. With the sources sorted by (cap / weight) the capped ones come first, so one
    pass of running sums finds the common level of the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("place", F.row_number().over(order) - 1)
              .withColumn("weight", F.get(turn, F.col("place") % len(weights)))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    by_ratio = Window.orderBy("ratio", "place")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leveled = (ranked.withColumn("total", F.sum("source_size").over(everything).cast("double"))
               .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                           / F.sum("weight").over(onward))
               .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level")))
                           .over(everything)["level"]))
    return leveled.select("source", "source_size",
                          F.least("cap", F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS,
                quality: Column | None = None, seed: int = 17, carry: Sequence[str] = ()) -> DataFrame:
    """How often the mix repeats each document.

    Returns ``doc_id, source, size, source_size, target, repeats, taken`` and the columns
    named in ``carry``: ``size`` is the text's words, ``taken`` is ``size * repeats``. The
    sampling key is a hash of ``doc_id`` and ``seed``, so reruns agree; rows that repeat a
    ``doc_id`` and text are taken or left together. Null and empty texts have size 0. A
    source's taken words differ from its target by half a document at most (of its rows
    with one key, if ids repeat). An empty table gives an empty result.
    """
    quality = text_quality(F.col("text")) if quality is None else quality
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + F.lit(0.5)) / F.lit(float(2**53))
    key = F.lit(1.0) - F.pow(uniform, F.lit(1.0) / F.greatest(quality, F.lit(1e-3)))  # 1 - exp(-exponential key)
    keyed = staged(docs.select("doc_id", "source", *carry, word_count(F.col("text")).alias("size"),
                               key.alias("sample_key"))
                   .withColumn("key_range", F.least(F.floor(F.col("sample_key") * KEY_RANGES),
                                                    F.lit(KEY_RANGES - 1)).cast("int")), "mix")
    ranges = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = staged(source_targets(sizes, weights, max_epochs)
                     .withColumn("epochs", F.when(F.col("source_size") > 0,
                                                  F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
                     .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))),
                     "mix-targets")

    per_source = Window.partitionBy("source").orderBy("key_range")
    cut = staged(ranges.withColumn("upto", F.sum("range_size").over(per_source))
           .join(targets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
           .where(F.col("upto") > F.col("rest")).groupBy("of", "rest")
           .agg(F.min(F.struct("key_range", (F.col("upto") - F.col("range_size")).alias("base"))).alias("cut"))
           .select("of", "rest", F.col("cut.key_range").alias("cut_range"), F.col("cut.base").alias("base")), "mix-cuts")
    running = Window.partitionBy("of").orderBy("sample_key", "doc_id")
    last = (keyed.join(broadcast_if_small(cut), F.col("source").eqNullSafe(F.col("of")) & (F.col("key_range") == F.col("cut_range")))
            .withColumn("upto", F.col("base") + F.sum("size").over(running))
            .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("of").agg(F.max(F.struct("sample_key", "doc_id")).alias("last")))
    plan = staged(targets.withColumnRenamed("source", "for")
            .join(cut.select(F.col("of").alias("c"), "cut_range"), F.col("for").eqNullSafe(F.col("c")), "left")
            .join(last, F.col("for").eqNullSafe(F.col("of")), "left").drop("c", "of"), "mix-plan")
    inside = ((F.col("key_range") < F.col("cut_range"))
              | ((F.col("key_range") == F.col("cut_range")) & (F.struct("sample_key", "doc_id") <= F.col("last"))))
    return (keyed.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("for")))
            .withColumn("repeats", F.col("epochs") + F.when(inside, 1).otherwise(0))
            .select("doc_id", "source", *carry, "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all documents takes from each."""
    return mix_sources(documents(spark, data_dir, "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats")
