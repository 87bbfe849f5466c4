"""Find benchmark items in documents by latent semantic retrieval and an order check.

Passages of all documents and the items themselves form a TF-IDF matrix over the items'
words. A distributed randomised SVD of it gives a latent space. A passage near an item
there is a candidate, and so is one that repeats some of the item's word runs; it leaks the
item if their longest common subsequence holds nearly all of the item's words, or most of
them and its answer.

Every step reads the documents where they lie; only sums of fixed size are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import documents, give_back_memory, hand_over_few_texts
from barsmith.llm.hashing import mix, text_chunks, word_hashes
from barsmith.sources.tables import read_table

STEP = 16
"""Passages start every ``STEP`` words and are twice as long, so each word stands in two."""
COLUMNS = 1 << 14
"""Columns of the matrix; the items' words are hashed to them, so its width is bounded."""
RANK = 128
COMMONEST = 0.02
"""Words in a greater share of passages carry no meaning of their own and weigh nothing."""
NEAR = 0.3
LONGEST_RUN = 32
SPLITS_PER_TASK = 64
HANDED_OVER = 1000
"""Rows of a task's sums passed on at once."""
COMPARED_AT_ONCE = 2_000_000
"""Pairs of a document's passage and an item's compared at once, which bounds a task's memory however large the benchmark."""
TELLING = 0.25
"""Share of the uncommon words of an item's passage that a document's passage must hold before their order is compared."""
RUN = 3
REPEATED = 0.1
"""Share of an item's runs of ``RUN`` words that makes a passage a candidate, however common the words are."""
COPIED = 0.9
PARAPHRASED = 0.65
ANSWER_WORDS = 5
ANSWERED = 0.8


@dataclass
class Item:
    """An item's words as a bit mask per word hash, for its longest common subsequence with other texts."""

    key: int
    words: np.ndarray

    def __post_init__(self):
        self.places: dict[int, int] = {}
        for bit, word in enumerate(self.words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << bit

    def common(self, words: list[int], last: int | None = None) -> float:
        """Share of the item's words (or of its ``last`` ones) that ``words`` holds in the same order."""
        size = len(self.words)
        skip = size - min(last or size, size)
        full = (1 << size - skip) - 1
        row = full
        for word in words:
            if mask := self.places.get(word, 0) >> skip:
                row = (row + (row & mask) | row & ~mask) & full
        return (size - skip - row.bit_count()) / max(1, size - skip)


@dataclass
class Passages:
    """Sparse rows of the term matrix for a run of texts: one entry per passage and column.

    ``hit`` has the places of the words that were counted, ``text`` the text of each.
    """

    row: np.ndarray
    column: np.ndarray
    count: np.ndarray
    first: np.ndarray
    total: int
    hit: np.ndarray
    text: np.ndarray


class ItemRuns:
    """Every run of ``RUN`` words in the items, and which items hold it. Shorter items have none."""

    def __init__(self, items: list[Item]):
        held = [np.unique(self._hashes(item.words, np.arange(max(0, len(item.words) - RUN + 1)))) for item in items]
        counts = np.array([len(runs) for runs in held])
        self.needed = REPEATED * np.minimum(counts, 2 * STEP)
        hashes = np.concatenate(held)
        order = np.argsort(hashes, kind="stable")
        self.owners = np.repeat(np.arange(len(items)), counts)[order]
        self.hashes, self.begins = np.unique(hashes[order], return_index=True)
        self.holders = np.diff([*self.begins, len(order)])

    @staticmethod
    def _hashes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.zeros(len(at), np.uint64)
        for k in range(RUN):
            total = mix(total + words[at + k])
        return total

    def find(self, words: np.ndarray, hit: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``hit`` a run of the items starts, and which run it is."""
        size = max(0, len(hit) - RUN + 1)
        start = np.flatnonzero((hit[RUN - 1:] - hit[:size] == RUN - 1) & (text[RUN - 1:] == text[:size]))
        if not len(self.hashes):
            return start[:0], start[:0]
        hashes = self._hashes(words, hit[start])
        which = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[which] == hashes
        return start[known], which[known]

    def candidates(self, words: np.ndarray, begins: np.ndarray, found: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Passages that repeat enough runs of an item, and that item."""
        start, which = self.find(words, found.hit, found.text)
        holders = self.holders[which]
        nth = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders, holders)
        owner = self.owners[np.repeat(self.begins[which], holders) + nth]
        text = found.text[start]
        step = np.repeat((found.hit[start] - begins[text]) // STEP, holders)
        pair = (np.repeat(found.first[text], holders) + step) * len(self.needed) + owner
        pairs, count = np.unique(np.concatenate([pair, pair[step > 0] - len(self.needed)]), return_counts=True)
        row, owner = np.divmod(pairs, len(self.needed))
        enough = count >= self.needed[owner]
        return row[enough], owner[enough]


def passages(words: np.ndarray, begins: np.ndarray, terms: np.ndarray, but_for: ItemRuns | None = None) -> Passages:
    """Count the items' ``terms`` (sorted hashes) in each passage; text i has the rows from ``first[i]``.

    Words that stand in a run of ``but_for`` are not counted.
    """
    sizes = np.diff(begins)
    first = np.concatenate([[0], np.cumsum(sizes // STEP + 1)])
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == words)
    text = np.searchsorted(begins, hit, side="right") - 1
    if but_for:
        start, _ = but_for.find(words, hit, text)
        own = np.ones(len(hit), bool)
        own[(start[:, None] + np.arange(RUN)).ravel()] = False
        hit, text = hit[own], text[own]
    step = (hit - begins[text]) // STEP
    column = (words[hit] % np.uint64(COLUMNS)).astype(np.int64)
    before = step > 0
    rows = np.concatenate([first[text] + step, (first[text] + step - 1)[before]])
    entries, count = np.unique(rows * COLUMNS + np.concatenate([column, column[before]]), return_counts=True)
    return Passages(entries // COLUMNS, entries % COLUMNS, count, first, int(first[-1]), hit, text)


def run_sums(matrix: np.ndarray, pick: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``value`` times the picked rows of ``matrix`` over each run of entries.

    All runs advance together, longest first, so the work is done on whole arrays.
    """
    sizes = np.diff([*starts, len(pick)])
    order = np.argsort(-sizes, kind="stable")
    first, ascending = starts[order], np.sort(sizes)
    total = np.zeros((len(starts), matrix.shape[1]), np.float32)
    for step in range(int(sizes.max(initial=0))):
        live = len(sizes) - int(np.searchsorted(ascending, step, side="right"))
        at = first[:live] + step
        total[:live] += matrix[pick[at]] * value[at, None]
    result = np.empty_like(total)
    result[order] = total
    return result


@dataclass
class LatentSpace:
    """The leading right singular vectors of the term matrix (rows: columns of that matrix)."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    values: np.ndarray

    def place(self, found: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Passages with any weight, where each one's columns start, those columns, and its direction in the latent space."""
        rows, starts, column, value = _weighted(found, self.weights)
        spots = run_sums(self.vectors, column, value, starts)
        return rows, starts, column, spots / np.maximum(np.linalg.norm(spots, axis=1, keepdims=True), 1e-9)


def _weighted(found: Passages, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    value = found.count * weights[found.column]
    keep = value > 0
    row, column, value = found.row[keep], found.column[keep], value[keep]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    if len(starts):
        norms = np.sqrt(np.add.reduceat(value * value, starts))
        value = value / np.repeat(norms, np.diff([*starts, len(row)]))
    return row[starts], starts, column, value.astype(np.float32)


def _summed(texts: DataFrame, add, width: int) -> np.ndarray:
    """Sum of ``add(passages)`` matrices (``COLUMNS`` rows, ``width`` columns) over all texts.

    A task adds up several input splits, so that little is shuffled, but never so many that losing one is costly.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COLUMNS, width))
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                add(total, *word_hashes(data, offsets))
        used = np.flatnonzero(total.any(axis=1))
        for some in np.split(used, range(HANDED_OVER, len(used), HANDED_OVER)):
            values = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * width, total[some].ravel())
            yield pa.RecordBatch.from_arrays([pa.array(some), values], ["place", "sums"])
        del total
        give_back_memory()

    tasks = max(3 * texts.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // SPLITS_PER_TASK)
    rows = (texts.coalesce(tasks).mapInArrow(partial, "place long, sums array<double>").groupBy("place")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect())
    result = np.zeros((COLUMNS, width))
    for row in rows:
        result[row["place"]] = row["sums"]
    return result


def latent_space(texts: DataFrame, terms: np.ndarray, runs: ItemRuns, rank: int = RANK, seed: int = 3) -> LatentSpace:
    """Randomised SVD of the TF-IDF matrix of every passage in ``texts`` (one column of text).

    One pass counts in how many passages each column occurs, one multiplies a random matrix
    by the Gram matrix; the singular vectors follow from that product on the driver. The
    items' own ``runs`` are left out of the count, so that an item's words don't become
    common by its copies.
    """
    def count(total: np.ndarray, words: np.ndarray, begins: np.ndarray) -> None:
        found = passages(words, begins, terms, but_for=runs)
        total[:, 0] += np.bincount(found.column, minlength=COLUMNS)
        total[0, 1] += found.total

    counts = _summed(texts, count, 2)
    held = np.bincount((terms % np.uint64(COLUMNS)).astype(np.int64), minlength=COLUMNS) > 0
    seen, everything = np.maximum(counts[:, 0], held), max(1.0, counts[0, 1])
    weights = np.where((seen > 0) & (seen <= max(COMMONEST * everything, 50)), np.log((1 + everything) / (1 + seen)), 0.0)
    probe = np.random.default_rng(seed).standard_normal((COLUMNS, rank + 16)).astype(np.float32)
    probe[weights == 0] = 0

    def multiply(total: np.ndarray, words: np.ndarray, begins: np.ndarray) -> None:
        rows, starts, column, value = _weighted(passages(words, begins, terms), weights)
        if len(rows):
            owner = np.repeat(np.arange(len(rows)), np.diff([*starts, len(column)]))
            order = np.argsort(column, kind="stable")
            run = np.arange(len(order)) - np.searchsorted(column[order], column[order])
            cuts = np.flatnonzero(run % LONGEST_RUN == 0)
            sums = run_sums(run_sums(probe, column, value, starts), owner[order], value[order], cuts)
            np.add.at(total, column[order][cuts], sums)

    product = _summed(texts, multiply, probe.shape[1])
    values, turn = np.linalg.eigh(probe.T.astype(float) @ product)
    sound = values > 1e-9 * max(values.max(initial=0), 1e-9)
    vectors, singular, _ = np.linalg.svd(product @ (turn[:, sound] / np.sqrt(values[sound])), full_matrices=False)
    return LatentSpace(terms, weights, vectors[:, :rank].astype(np.float32), singular[:rank])


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = RANK) -> DataFrame:
    """Items of ``benchmark`` (``item_id, text``) that documents (``doc_id, text``) hold, copied or paraphrased.

    One row per document and item: ``doc_id, item_id, near`` (cosine in the latent space, 0 if
    only word runs led to the passage),
    ``common`` (share of the item's words found in order), ``answered`` (that share of its
    last words) and ``at_word`` (where the passage starts). The benchmark is a stated query
    set and is held by every task; its size bounds the memory. Null and empty texts on
    either side match nothing, and neither does an item of one or two words that are common
    in the documents. Repeated rows give repeated results; an empty table gives an empty result.
    """
    schema = "doc_id long, item_id long, near double, common double, answered double, at_word long"
    hand_over_few_texts(docs.sparkSession)
    stated = benchmark.select("item_id", "text").where("text is not null and item_id is not null").orderBy("item_id", "text").toArrow()
    texts = stated.column("text").combine_chunks()
    items, keys = [], stated.column("item_id").to_pylist()
    for first, data, offsets in text_chunks(texts):
        words, begins = word_hashes(data, offsets)
        items += [Item(keys[first + k], words[a:b]) for k, (a, b) in enumerate(zip(begins, begins[1:])) if b > a]
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    terms = np.unique(np.concatenate([item.words for item in items]))
    runs = ItemRuns(items)
    space = latent_space(docs.select("text").unionByName(benchmark.select("text")), terms, runs, rank)
    spots, owners, telling, needed = [], [], [], []
    for k, item in enumerate(items):  # an item has the latent places of its own passages
        rows, starts, column, found = space.place(passages(item.words, np.array([0, len(item.words)]), terms))
        whole = (rows == 0) | ((rows + 1) * STEP < len(item.words))  # not a tail that another one holds
        held = np.zeros((len(rows), COLUMNS), bool)
        held[np.repeat(np.arange(len(rows)), np.diff([*starts, len(column)])), column] = True
        telling.append(np.packbits(held[whole], axis=1))
        needed.append(TELLING * held[whole].sum(axis=1))
        spots.append(found[whole])
        owners += [k] * int(whole.sum())
    spots, owners = np.concatenate(spots), np.array(owners, np.int64)
    telling, needed = np.concatenate(telling), np.concatenate(needed)
    at_once = max(1, COMPARED_AT_ONCE // max(1, len(spots)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = []
            for start, data, offsets in text_chunks(batch.column(1)):
                words, begins = word_hashes(data, offsets)
                found = passages(words, begins, terms)
                rows, starts, column, places = space.place(found)
                sizes = np.diff([*starts, len(column)])
                repeating, repeated = runs.candidates(words, begins, found)
                likely = [(repeating, repeated, np.zeros(len(repeating)))]
                for block in range(0, len(rows), at_once):
                    near = places[block:block + at_once] @ spots.T
                    row, spot = np.nonzero(near >= NEAR)
                    enough = _shared(telling, spot, column, starts[block + row], sizes[block + row]) >= needed[spot]
                    row, spot = row[enough], spot[enough]
                    likely.append((rows[block + row], owners[spot], near[row, spot]))
                row, owner, cosine = map(np.concatenate, zip(*likely))
                order = np.lexsort((-cosine, owner, row))
                _, nearest = np.unique(row[order] * len(items) + owner[order], return_index=True)
                once = order[nearest]
                leaks += _verified(row[once], owner[once], cosine[once], found, words, begins, items, batch.column(0), start)
            yield pa.RecordBatch.from_pylist(leaks, pa.schema([
                ("doc_id", pa.int64()), ("item_id", pa.int64()), ("near", pa.float64()), ("common", pa.float64()),
                ("answered", pa.float64()), ("at_word", pa.int64())]))

    best = F.max(F.struct("common", "answered", "near", "at_word"))
    return (docs.select("doc_id", "text").mapInArrow(search, schema).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.near", "best.common", "best.answered", "best.at_word"))


def _shared(telling: np.ndarray, spot: np.ndarray, column: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many telling columns of the item's passage each candidate passage holds."""
    shared = np.zeros(len(spot), np.int32)
    left = np.arange(len(spot))
    for step in range(int(sizes.max(initial=0))):
        left = left[sizes[left] > step]
        at = column[starts[left] + step]
        shared[left] += telling[spot[left], at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
    return shared


def _verified(rows, owners, near, found: Passages, words, begins, items: list[Item], ids, start: int) -> list[dict]:
    """Candidates whose words stand in the document in the item's order."""
    leaks = []
    texts = np.searchsorted(found.first, rows, side="right") - 1
    for row, text, owner, cosine in zip(rows.tolist(), texts.tolist(), owners.tolist(), near.tolist()):
        item = items[owner]
        at = begins[text] + (row - found.first[text]) * STEP
        around = words[max(begins[text], at - len(item.words)):min(begins[text + 1], at + 2 * STEP + len(item.words))].tolist()
        common = item.common(around)
        if common < PARAPHRASED:
            continue
        answered = item.common(around, ANSWER_WORDS)
        if common >= COPIED or answered >= ANSWERED:
            leaks.append({"doc_id": ids[start + text].as_py(), "item_id": item.key, "near": cosine, "common": common,
                          "answered": answered, "at_word": int(at - begins[text])})
    return leaks


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
