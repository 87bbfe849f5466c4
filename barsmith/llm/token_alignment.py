"""Align the tokens of two tokenizers over the bytes that they spell.

A text's tokens and its bytes form a sparse incidence matrix for each tokenizer. The product of
one with the other's transpose links every two tokens that share bytes, and says how many. Tokens
between two places where both tokenizers cut form a group; products of the tokens' and groups'
incidence link all tokens of a group. The products work row by row on compressed sparse rows.
"""

from __future__ import annotations

import json
import os
from itertools import chain
from math import ceil
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import documents, staged

CHUNK_CHARACTERS = 500_000
"""Texts are aligned together up to this size; a longer text is aligned alone."""

PAIRS_AT_ONCE = 4_000_000
"""Linked token pairs whose counts are sent to the tasks at once."""

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level vocabularies cut a text before merging."""

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, "
           "a_ids array<int>, b_ids array<int>, times array<int>")


class Tokenizer(Protocol):
    """``spelling`` holds the bytes of each token, ``sizes`` their number; ``encode`` gives the token ids of texts."""
    spelling: list[bytes]
    sizes: np.ndarray

    def encode(self, texts: list[str]) -> list[list[int]]: ...


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary in the ``tokenizers`` JSON format. Special tokens are plain text."""

    def __init__(self, definition: bytes):
        import tiktoken
        model = json.loads(definition)["model"]
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        spell = lambda token: bytes(byte_of[c] for c in token)
        self.spelling = [b""] * (1 + max(model["vocab"].values()))
        for token, i in model["vocab"].items():
            self.spelling[i] = spell(token)
        self.sizes = np.array(list(map(len, self.spelling)))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        order = list(dict.fromkeys([*byte_of, *map("".join, merges)]))  # earlier merges go first
        self._ids = np.array([model["vocab"][token] for token in order])
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, special_tokens={},
                                           mergeable_ranks={spell(token): rank for rank, token in enumerate(order)})

    def encode(self, texts):
        return [self._ids[self._encoding.encode_ordinary(" " + text)].tolist() for text in texts]


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before the text by itself."""

    def __init__(self, definition: bytes):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.spelling = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(pieces)]
        self.sizes = np.array(list(map(len, self.spelling)))

    def encode(self, texts):
        return self._model.encode(texts, num_threads=1)


class SparseRows(NamedTuple):
    """A sparse matrix: row ``i`` has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def incidence(sizes: np.ndarray) -> SparseRows:
    """Rows that hold 1 in the next ``sizes[i]`` columns each, as tokens hold bytes."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return SparseRows(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64))


def belonging(owner: np.ndarray) -> SparseRows:
    """Rows that hold a single 1, in column ``owner[i]``."""
    return SparseRows(np.arange(len(owner) + 1), owner, np.ones(len(owner), np.int64))


def row_product(a: SparseRows, b: SparseRows) -> SparseRows:
    """``a @ b``: each row is the sum of the rows of ``b`` that the row of ``a`` names, times its values."""
    sizes = np.diff(b.starts)[a.columns]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(b.starts[a.columns] - ends + sizes, sizes)
    row, column, value = np.repeat(a.rows(), sizes), b.columns[at], np.repeat(a.values, sizes) * b.values[at]
    if len(row) == 0:
        return SparseRows(np.zeros(len(a.starts), np.int64), column, value)
    place = row * (int(column.max()) + 1) + column
    if (np.diff(place) < 0).any():
        order = np.argsort(place, kind="stable")
        row, column, value, place = row[order], column[order], value[order], place[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(place) > 0]))
    starts = np.concatenate([[0], np.cumsum(np.bincount(row[first], minlength=len(a.starts) - 1))])
    return SparseRows(starts, column[first], np.add.reduceat(value, first))


def ends_shared(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the rising ``ends`` are among the ``others`` too, that rise to the same last one."""
    marked = np.zeros(1 + ends.max(initial=0), bool)
    marked[others] = True
    return marked[ends]


class GroupWriter:
    """Writes groups of tokens as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, tokens: int):
        self.tokens = tokens
        self.pieces = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(tokens)], pa.large_string())

    def write(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, text_ends: np.ndarray) -> pa.Array:
        """One string for each text; ``text_ends`` counts the tokens of both kinds up to each text's end."""
        a_sizes, b_sizes = (np.bincount(g, minlength=1 + max(a_group.max(initial=-1), b_group.max(initial=-1))) for g in (a_group, b_group))
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (a_group, b_group))
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + (np.cumsum(b_sizes) - b_sizes)[a_group]] = a + self.tokens * last_a
        codes[np.arange(len(b)) + np.cumsum(a_sizes)[b_group]] = b + 2 * self.tokens * last_b
        final = text_ends[np.diff(text_ends, prepend=0) > 0] - 1
        codes[final] += self.tokens
        written = self.pieces.take(pa.array(codes))
        ends = np.frombuffer(written.buffers()[1], np.int64)[np.concatenate([[0], text_ends])]
        return pa.LargeStringArray.from_buffers(len(text_ends), pa.py_buffer(ends), written.buffers()[2] or pa.py_buffer(b""))


def align_texts(ids: pa.Array, texts: list[str | None], a: Tokenizer, b: Tokenizer, writer: GroupWriter) -> pa.RecordBatch:
    """Groups, links and linked pairs of each text's tokens."""
    texts = [text or "" for text in texts]
    tokens = list(zip(a.encode(texts), b.encode(texts)))
    for i, text in enumerate(texts):
        wanted = b" " + text.encode()
        if not text or any(b"".join(map(t.spelling.__getitem__, found)) != wanted for t, found in zip((a, b), tokens[i])):
            tokens[i] = [], []
    sides = []
    for side, tokenizer in enumerate((a, b)):
        counts = np.array([len(t[side]) for t in tokens])
        flat = np.fromiter(chain.from_iterable(t[side] for t in tokens), np.int64, counts.sum())
        sides.append((counts, flat, np.repeat(np.arange(len(texts)), counts), incidence(tokenizer.sizes[flat])))
    (a_counts, a_flat, a_text, a_bytes), (b_counts, b_flat, b_text, b_bytes) = sides

    links = row_product(a_bytes, belonging(b_bytes.rows()))
    link_text = a_text[links.rows()]
    pair = (link_text * len(a.spelling) + a_flat[links.rows()]) * len(b.spelling) + b_flat[links.columns]
    pair, times = np.unique(pair, return_counts=True)
    text_and_a, pair_b = np.divmod(pair, len(b.spelling))
    pair_text, pair_a = np.divmod(text_and_a, len(a.spelling))
    pair_starts = pa.array(np.searchsorted(pair_text, np.arange(len(texts) + 1)), pa.int32())

    a_cuts, b_cuts = (ends_shared(x.starts[1:], y.starts[1:]) for x, y in ((a_bytes, b_bytes), (b_bytes, a_bytes)))
    a_group, b_group = np.cumsum(a_cuts) - a_cuts, np.cumsum(b_cuts) - b_cuts
    b_of_group = incidence(np.bincount(b_group))
    partners = row_product(belonging(a_group), row_product(b_of_group, belonging(np.zeros(len(b_flat), np.int64))))

    per_text = lambda text, weights=None: pa.array(np.bincount(text, weights, len(texts)).astype(np.int64))
    as_lists = lambda values: pa.ListArray.from_arrays(pair_starts, pa.array(values, pa.int32()))
    groups = writer.write(a_flat, b_flat, a_group, b_group, np.cumsum(a_counts + b_counts))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(a_counts), pa.array(b_counts), per_text(a_text[a_cuts]), per_text(link_text), per_text(a_text, partners.values),
         groups.cast(pa.string()), as_lists(pair_a), as_lists(pair_b), as_lists(times)],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups", "a_ids", "b_ids", "times"])


def _align_batches(batches, definitions):
    a, b = ByteLevelTokenizer(definitions[0]), PieceTokenizer(definitions[1])
    writer = GroupWriter(max(len(a.spelling), len(b.spelling)))
    for batch in batches:
        sizes = pc.utf8_length(batch.column(1)).to_numpy().astype(np.int64)
        chunk = (np.cumsum(sizes) - sizes) // CHUNK_CHARACTERS
        starts = np.flatnonzero(np.diff(chunk, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            part = batch.slice(start, end - start)
            yield align_texts(part.column(0), part.column(1).to_pylist(), a, b, writer)


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (a) and a piece model (b), given as their files' contents.

    Returns for each row ``doc_id``; the numbers of tokens, of ``groups``, of links by shared bytes
    and of links by shared group; the ``groups`` as text (``a1,a2|b1;a3|b2,b3``); and the different
    linked pairs ``a_ids, b_ids`` with how many ``times`` each is linked. A text that is null or
    empty, or that a tokenizer changes, has no tokens. Repeated rows return as often as they stand there.
    """
    definitions = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(lambda batches: _align_batches(batches, definitions.value), ALIGNED))


def _pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _count_batches(batches):
    for batch in batches:
        pairs, count = np.unique(_pair_keys(*(batch.column(i).flatten().to_numpy() for i in (0, 1))), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(count)], ["pair", "n_docs"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n_docs, best``: the number of rows that link each pair, and whether no other pair of its a token has more."""
    counts = staged(aligned.select("a_ids", "b_ids").mapInArrow(_count_batches, "pair long, n_docs long")
                    .groupBy("pair").agg(F.sum("n_docs").alias("n_docs")), "pair-counts")
    a_id = F.shiftright("pair", 32).alias("a_id")
    most = counts.groupBy(a_id).agg(F.max("n_docs").alias("most"))
    return counts.withColumn("a_id", a_id).join(most, "a_id").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _rate_batches(batches, pairs: np.ndarray, n_docs: np.ndarray, best: np.ndarray):
    """Add the counts of the given pairs (sorted) to each row's ``n_best`` and ``count_sum``."""
    for batch in batches:
        lists = [batch.column(name) for name in ("a_ids", "b_ids", "times")]
        a_ids, b_ids, times = (x.flatten().to_numpy().astype(np.int64) for x in lists)
        row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists[0].offsets)))
        keys = _pair_keys(a_ids, b_ids)
        at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        known = times * (pairs[at] == keys)
        for name, worth in (("n_best", known * best[at]), ("count_sum", known * n_docs[at])):
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, row, worth)
            place = batch.schema.get_field_index(name)
            batch = batch.set_column(place, name, pa.array(batch.column(name).to_numpy() + total))
        yield batch


def rate_links(aligned: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``aligned`` with ``n_best``, its links whose pair no other pair of the same a token beats in
    ``n_docs``, and ``count_sum``, the ``n_docs`` of all its links.

    The pairs' counts go to the tasks in blocks of bounded size, and every block adds its share.
    """
    context = aligned.sparkSession.sparkContext
    counts = staged(pair_counts(aligned), "rated-pairs")
    blocks = ceil(counts.count() / pairs_at_once)
    rated = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block in range(blocks):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair")
        if rows.num_rows:
            table = context.broadcast([rows[name].to_numpy() for name in ("pair", "n_docs", "best")])
            rated = staged(rated.mapInArrow(lambda batches, table=table: _rate_batches(batches, *table.value), rated.schema), "rated")
    return rated


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies lie over each other in every document.

    ``tokenizers`` is the folder with both, by default that named by TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    definitions = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            definitions.append(file.read())
    aligned = align_tokens(documents(spark, data_dir, "doc_id", "text"), *definitions)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
                                      "n_group_links")
