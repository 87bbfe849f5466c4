"""Exact Jaccard join on word shingles by vertical partitioning, and the groups it links.

All shingles share one global order: rare ones first, those of repeated passages last.

1. Texts with equal shingle sets form a class; only classes are compared.
2. Two similar sets must share a shingle among the first few of either, in the global
   order. Classes meet under those shingles. Under each, every class is first compared
   with one hub; only classes that are still in different groups are then compared with
   each other, so a large group of copies costs about one comparison per member.
3. Each set is sketched in about one bit per shingle. Two sketches differ in no more bits
   than their sets differ in shingles, so pairs whose sketches differ too much are out.
4. A remaining pair's overlap is counted by cutting the global order into fragments, counting each
   fragment's partial overlap separately and summing per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.joins import broadcast_if_small
from barsmith.llm.common import documents, give_back_memory, hand_over_few_texts, staged
from barsmith.llm.components import connected_components
from barsmith.llm.hashing import mix, shingle_hashes, text_chunks, word_hashes

COUNTED_AT_ONCE = 1_500_000
LOCALLY_FREQUENT = 3
FREQUENT_SHINGLES = 500_000
"""Most shingles whose frequency refines the global order. Any order gives the same links;
this one keeps repeated passages from bringing unrelated texts together."""

FRAGMENT_BITS = 3


@dataclass(frozen=True)
class Measure:
    """Shingles of ``words`` words are similar if ``100 * overlap >= percent * union``."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        """How many first shingles of a set must hold one that a similar set shares."""
        return size - -(-size * self.percent // 100) + 1

    def similar(self, overlap: Column, size: Column, other: Column) -> Column:
        return overlap * (100 + self.percent) >= (size + other) * self.percent


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and distinct shingle hashes of every text in the batch's last column."""
    for row, data, offsets in text_chunks(batch.column(batch.num_columns - 1)):
        grams, begins = shingle_hashes(*word_hashes(data, offsets), words)
        for k in range(len(offsets) - 1):
            yield row + k, np.unique(grams[begins[k]:begins[k + 1]])


def frequent_shingles(docs: DataFrame, words: int) -> dict[str, np.ndarray]:
    """Shingles of the most repeated passages, sorted by hash, with a frequency rank 1 to 255.

    Every text is counted; a count leaves its task only if the task has met it repeatedly.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            often = n >= LOCALLY_FREQUENT
            return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(n[often])],
                                              ["gram", "n"])

        for batch in batches:
            for _, grams in _sets(batch, words):
                held.append(grams)
                size += len(grams)
                if size >= COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        yield counted()
        held.clear()
        give_back_memory()

    top = (docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "gram").limit(FREQUENT_SHINGLES).toArrow())
    grams = top.column("gram").to_numpy().view(np.uint64)
    ranks = np.minimum(255, 1 + 8 * np.log2(np.maximum(top.column("n").to_numpy(), 1))).astype(np.uint64)
    order = np.argsort(grams)
    return {"grams": grams[order], "ranks": ranks[order]}


def _ordered(grams: np.ndarray, frequent: dict[str, np.ndarray]) -> np.ndarray:
    """Shingles as sorted places in the global order: frequency rank, then hash."""
    rank = np.zeros(len(grams), np.uint64)
    if len(frequent["grams"]):
        at = np.minimum(np.searchsorted(frequent["grams"], grams), len(frequent["grams"]) - 1)
        rank = np.where(frequent["grams"][at] == grams, frequent["ranks"][at], rank)
    return np.sort((rank << np.uint64(56)) | (grams >> np.uint64(8)))


def shingle_sets(docs: DataFrame, measure: Measure, frequent: dict[str, np.ndarray]) -> DataFrame:
    """Per document its set's size, a 128-bit name of the set, and its first shingles in the global order."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, first = [], [], [], []
            for _, grams in _sets(batch, measure.words):
                sizes.append(len(grams))
                one.append(mix(grams).sum(dtype=np.uint64))
                two.append(mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64))
                first.append(_ordered(grams, frequent)[:measure.prefix(len(grams)) if len(grams) else 0])
            ends = np.cumsum([0, *map(len, first)]).astype(np.int32)
            places = np.concatenate(first or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), pa.ListArray.from_arrays(ends, places)],
                ["doc_id", "size", "name1", "name2", "first"])
        give_back_memory()

    return docs.select("doc_id", "text").mapInArrow(
        described, "doc_id long, size long, name1 long, name2 long, first array<long>")


def fragments(docs: DataFrame, words: int, frequent: dict[str, np.ndarray]) -> DataFrame:
    """Each document's shingles cut into fragments of the global order: ``doc_id, fragment, grams``.

    The last fragment holds the frequent shingles, the others equal ranges of the rest.
    """
    last = 1 << FRAGMENT_BITS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces, grams = [], [], []
            for row, found in _sets(batch, words):
                places = _ordered(found, frequent)
                piece = np.minimum(places >> np.uint64(56 - FRAGMENT_BITS), last).astype(np.int32)
                bounds = np.flatnonzero(np.diff(piece, prepend=-1))
                for a, b in zip(bounds, [*bounds[1:], len(piece)]):
                    ids.append(batch.column(0)[row].as_py())
                    pieces.append(piece[a])
                    grams.append(places[a:b].astype(np.uint32).view(np.int32))
            ends = np.cumsum([0, *map(len, grams)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(pieces, pa.int32()),
                 pa.ListArray.from_arrays(ends, np.concatenate(grams or [np.zeros(0, np.int32)]))],
                ["doc_id", "fragment", "grams"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, fragment int, grams array<int>")


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, bits``: for each bit, whether an odd number of the document's shingles falls on it.

    There are as many bits as the least power of two that is not below the number of shingles, 64 at least.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for _, grams in _sets(batch, words):
                width = max(64, 1 << (len(grams) - 1).bit_length())
                odd = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
                bits.append(np.packbits(odd.astype(bool), bitorder="little").view(np.int64))
            ends = np.cumsum([0, *map(len, bits)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(bits or [np.zeros(0, np.int64)]))],
                ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(sketched, "doc_id long, bits array<long>")


def differing_bits(left: str, right: str) -> Column:
    """In how many bits two sketches differ; one of twice the other's length is folded in half first."""
    def folded(bits: str, other: str) -> Column:
        half = F.size(other)
        halves = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > half, halves).otherwise(F.col(bits))

    differ = F.zip_with(folded(left, right), folded(right, left), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, n: total + n)


def _documents_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    wanted = staged(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "compared")
    return docs.join(broadcast_if_small(wanted), "doc_id", "left_semi")


def similar_pairs(docs: DataFrame, pairs: DataFrame, measure: Measure, frequent: dict[str, np.ndarray]) -> DataFrame:
    """The pairs (``a, b, size_a, size_b``) whose overlap, summed over all fragments, is large enough.

    The smaller set of a pair has at least half as many shingles as the larger.
    """
    bits = staged(sketches(_documents_of(pairs, docs), measure.words), "sketches")
    most = (F.col("size_a") + F.col("size_b") - differing_bits("left", "right")) / 2
    pairs = staged(pairs.join(bits.select(F.col("doc_id").alias("a"), F.col("bits").alias("left")), "a")
                   .join(bits.select(F.col("doc_id").alias("b"), F.col("bits").alias("right")), "b")
                   .where(measure.similar(most, F.col("size_a"), F.col("size_b")))
                   .select("a", "b", "size_a", "size_b").distinct(), "likely-pairs")
    cut = staged(fragments(_documents_of(pairs, docs), measure.words, frequent), "fragments")
    left = cut.select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("left"))
    right = cut.select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("right"))
    return (pairs.join(left, "a").join(right, ["b", "fragment"])
            .withColumn("partial", F.size(F.array_intersect("left", "right")))
            .groupBy("a", "b", "size_a", "size_b").agg(F.sum("partial").alias("overlap"))
            .where(measure.similar(F.col("overlap"), F.col("size_a"), F.col("size_b"))).select("a", "b"))


def link_groups(docs: DataFrame, measure: Measure = Measure()) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the group of documents that links connect, named by its least id.

    Documents link when their shingle sets are similar by ``measure``. Words are runs of
    characters other than ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle is one shingle. Null texts and texts without words have size 0, link with
    nothing and keep their own id. Rows that repeat a ``doc_id`` stay, in one group. Other
    columns are ignored; an empty table gives an empty result.
    """
    hand_over_few_texts(docs.sparkSession)
    frequent = frequent_shingles(docs, measure.words)
    sets = staged(shingle_sets(docs, measure, frequent), "shingle-sets")
    classes = staged(sets.where("size > 0").groupBy("name1", "name2")
                     .agg(F.min(F.struct("doc_id", "size", "first")).alias("least"), F.count("*").alias("members"))
                     .select("name1", "name2", "members", "least.*"), "shingle-classes")

    entries = classes.select("doc_id", "size", F.posexplode("first").alias("place", "gram"))
    hubs = (entries.groupBy("gram").agg(F.min(F.struct("place", "doc_id", "size")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    meetings = staged(entries.join(hubs, "gram"), "meetings")

    def possible(a: str, place_a: str, size_a: str, b: str, place_b: str, size_b: str) -> Column:
        """Could two sets that first share a shingle at these places still be similar?"""
        left = F.least(F.expr(f"{size_a} - {place_a}"), F.expr(f"{size_b} - {place_b}"))
        return (F.col(a) != F.col(b)) & measure.similar(left, F.col(size_a), F.col(size_b))

    with_hub = staged(meetings.where(possible("doc_id", "place", "size", "hub.doc_id", "hub.place", "hub.size"))
                      .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"),
                              F.when(F.col("doc_id") < F.col("hub.doc_id"), F.col("size"))
                              .otherwise(F.col("hub.size")).alias("size_a"),
                              F.when(F.col("doc_id") < F.col("hub.doc_id"), F.col("hub.size"))
                              .otherwise(F.col("size")).alias("size_b")).distinct(), "hub-pairs")
    links = staged(similar_pairs(docs, with_hub, measure, frequent), "hub-links")
    groups = connected_components(links)

    grouped = staged(meetings.select("gram", "doc_id", "place", "size").join(groups, F.col("doc_id") == F.col("node"), "left")
                     .select("gram", "doc_id", "place", "size", F.coalesce("component", "doc_id").alias("grp")), "grouped")
    mixed = grouped.groupBy("gram").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
    apart = grouped.join(mixed.select("gram"), "gram")
    other = apart.select("gram", *[F.col(c).alias("other_" + c) for c in ("doc_id", "place", "size", "grp")])
    across = (apart.join(other, "gram")
              .where((F.col("doc_id") < F.col("other_doc_id")) & (F.col("grp") != F.col("other_grp"))
                     & possible("doc_id", "place", "size", "other_doc_id", "other_place", "other_size"))
              .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b"), F.col("size").alias("size_a"),
                      F.col("other_size").alias("size_b")).distinct())
    across = staged(across.join(with_hub.select("a", "b"), ["a", "b"], "left_anti"), "cross-pairs")
    more = similar_pairs(docs, across, measure, frequent)
    groups = connected_components(links.union(more))

    named = (classes.join(groups, F.col("doc_id") == F.col("node"), "left").where("members > 1 or component is not null")
             .select("name1", "name2", F.coalesce("component", "doc_id").alias("component")))
    return (sets.drop("first").join(named, ["name1", "name2"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return link_groups(documents(spark, data_dir, "doc_id", "text"), Measure(words=3, percent=90))
