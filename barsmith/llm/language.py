"""Label the words of a text with languages by a linear-chain conditional random field.

A word's features are its affixes, its letter n-grams and the languages whose lexicon holds
it. Transitions between neighbouring words are learned from lines spliced out of documents
in different languages, so the chain follows code-switched text. Forward-backward gives
each word a probability per language; a document's language has the greatest sum.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import documents, free_name, give_back_memory, hand_over_few_texts, held_out
from barsmith.llm.hashing import mix

WORD = re.compile(r"[^\W\d_]+")
LONGEST_WORD = 40
BUCKETS = 1 << 17
TRAINING_DOCUMENTS = 200
"""Most different texts per language that the model learns from; they are chosen by their hash."""
TRAINING_WORDS = 600
"""Most words, spread over the text, that one document adds to the training sample."""
LEXICON_WORDS = 500
CHAIN = 48
RUN = 12
EPOCHS = 40
LONGEST_CHAIN = 400
"""Words of a line that are labelled together. All chains advance side by side, so one very long line would hold up the others."""
CHUNK_CHARS = 500_000
UNDETERMINED = "und"


def _features(words: list[str], lexicon: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words in a row, and where each word's begin: its first and last two to four
    signs (with a border on either side), every three signs, and the lexicons that list it."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    begins = ends - sizes
    signs = np.frombuffer("".join(f"^{word}$" for word in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    power = np.uint64(0x9E3779B97F4A7C15)

    def bucket(kind: int, size: int, at: np.ndarray) -> np.ndarray:
        total = np.full(len(at), kind * 8 + size, np.uint64)
        for k in range(size):
            total = total * power + signs[at + k]
        return (mix(total) % np.uint64(BUCKETS)).astype(np.int64)

    listed = [(i, k) for i, word in enumerate(words) if word in lexicon for k in lexicon[word]]
    owner, lexicons = np.array(listed, np.int64).reshape(-1, 2).T
    counts = 6 + sizes - 2 + np.bincount(owner, minlength=len(words))
    starts = np.cumsum(counts) - counts
    flat = np.empty(counts.sum(), np.int64)
    for k, size in enumerate((2, 3, 4)):
        fits = np.minimum(size, sizes)
        for long in (size, 3):  # a word of one letter has no four signs
            some = fits == long
            flat[starts[some] + 2 * k] = bucket(1, long, begins[some])
            flat[starts[some] + 2 * k + 1] = bucket(2, long, ends[some] - long)
    inner = np.arange(len(signs) - 2 * len(words)) + 2 * np.repeat(np.arange(len(words)), sizes - 2)
    flat[np.repeat(starts + 6 - begins, sizes - 2) + inner] = bucket(3, 3, inner)
    nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
    flat[starts[owner] + 4 + sizes[owner] + nth] = BUCKETS + lexicons
    return flat, starts


def _numbered(words: list[str]) -> tuple[np.ndarray, list[str]]:
    """Each word's number among the different ones, and those."""
    coded = pa.array(words, pa.string()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


@dataclass
class LanguageModel:
    """Weights of the field: one row per feature, one column per language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, list[int]]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Sum of the feature weights of each word."""
        ids, names = _numbered(words)
        flat, starts = _features(names, self.lexicon)
        return np.add.reduceat(self.weights[flat], starts)[ids]


def marginals(scores: np.ndarray, begins: np.ndarray, sizes: np.ndarray, transitions: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward over many chains at once.

    ``scores`` has the words of all chains in a row; chain i has ``sizes[i]`` words from
    ``begins[i]``. Returns each word's probability per language, the expected number of
    transitions between languages and the log of the normalisers' product.
    """
    order = np.argsort(-sizes, kind="stable")
    begins, ascending = begins[order], np.sort(sizes)
    live = [len(sizes) - int(np.searchsorted(ascending, t, side="right")) for t in range(int(sizes.max(initial=0)))]
    top = scores.max(axis=1, keepdims=True)
    emit = np.exp((scores - top).astype(np.float64))
    step = np.exp(transitions.astype(np.float64))
    forward, norm = np.empty_like(emit), np.empty(len(emit))
    for t, n in enumerate(live):
        at = begins[:n] + t
        now = emit[at] * (forward[at - 1] @ step if t else 1.0)
        norm[at] = total = now.sum(axis=1)
        forward[at] = now / total[:, None]
    result, pairs = forward.copy(), np.zeros_like(step)
    back = np.ones((len(sizes), emit.shape[1]))
    for t in range(len(live) - 1, 0, -1):
        at = begins[:live[t]] + t
        onward = emit[at] * back[:live[t]] / norm[at, None]
        pairs += step * (forward[at - 1].T @ onward)
        back[:live[t]] = onward @ step.T
        result[at - 1] = forward[at - 1] * back[:live[t]]
    return result, pairs, float(np.log(norm).sum() + top.sum())


def fit(samples: pd.DataFrame, epochs: int = EPOCHS, seed: int = 5) -> LanguageModel:
    """Fit the field to ``text, lang`` rows by gradient ascent; every word takes its document's language."""
    languages = sorted(samples["lang"].unique())
    rng = np.random.default_rng(seed)
    runs, counts = [], [Counter() for _ in languages]
    for text, lang in zip(samples["text"], samples["lang"]):
        words = _words(text.lower())
        label, start = languages.index(lang), 0
        pieces = []
        while start < len(words):
            size = int(rng.integers(1, 2 * RUN))
            pieces.append((label, words[start:start + size]))
            start += size
        most = max(1, TRAINING_WORDS // RUN)
        chosen = pieces if len(pieces) <= most else [pieces[i] for i in rng.choice(len(pieces), most, replace=False)]
        runs += chosen
        for _, piece in chosen:
            counts[label].update(piece)
    lexicon: dict[str, list[int]] = {}
    for label, count in enumerate(counts):
        for word, _ in sorted(count.items(), key=lambda x: (-x[1], x[0]))[:LEXICON_WORDS]:
            lexicon.setdefault(word, []).append(label)
    k = len(languages)
    words, labels = [], []
    for i in rng.permutation(len(runs)):
        words += runs[i][1]
        labels += [runs[i][0]] * len(runs[i][1])
    truth = np.array(labels, np.int64)
    begins = np.arange(0, len(words), CHAIN)
    sizes = np.diff([*begins, len(words)])
    ids, names = _numbered(words)
    flat, starts = _features(names, lexicon)
    owner = np.repeat(np.arange(len(names)), np.diff([*starts, len(flat)]))
    follows = np.ones(len(words), bool)
    follows[begins] = False
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[np.flatnonzero(follows) - 1], truth[follows]), 1)
    weights, transitions = np.zeros((BUCKETS + k, k), np.float32), np.zeros((k, k))
    moments = [[np.zeros_like(p, dtype=np.float32), np.zeros_like(p, dtype=np.float32)] for p in (weights, transitions)]
    for epoch in range(1, epochs + 1):
        scores = np.add.reduceat(weights[flat], starts)[ids] if len(names) else np.zeros((0, k))
        expected, pairs, _ = marginals(scores, begins, sizes, transitions)
        miss = -expected
        miss[np.arange(len(truth)), truth] += 1
        per_word = np.stack([np.bincount(ids, miss[:, c], len(names)) for c in range(k)], axis=1)
        per_feature = np.stack([np.bincount(flat, per_word[owner, c], len(weights)) for c in range(k)], axis=1)
        for value, slope, (first, second) in zip((weights, transitions), (per_feature - weights, seen - pairs - transitions), moments):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            value += 0.1 * (first / (1 - 0.9 ** epoch)) / (np.sqrt(second / (1 - 0.99 ** epoch)) + 1e-6)
    return LanguageModel(languages, weights, transitions.astype(np.float32), lexicon)


def _words(line: str) -> list[str]:
    """Runs of letters. Runs over ``LONGEST_WORD`` letters are cut, as scripts without spaces have them."""
    words = WORD.findall(line)
    if words and not ("".join(words).isalpha() and max(map(len, words)) <= LONGEST_WORD):  # ½ and ① pass for letters in patterns
        letters = "".join(c if c.isalpha() else " " for c in line).split()
        words = [run[i:i + LONGEST_WORD] for run in letters for i in range(0, len(run), LONGEST_WORD)]
    return words


def label_texts(texts: list[str | None], model: LanguageModel) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of each text and each word's probability per language. Lines are separate chains; very long ones are cut."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size < CHUNK_CHARS):
            size += len(texts[end] or "")
            end += 1
        words, begins, sizes, bounds = [], [], [], [0]
        for text in texts[start:end]:
            for line in (text or "").lower().split("\n"):
                found = _words(line)
                starts = range(0, len(found), LONGEST_CHAIN)
                begins += [len(words) + k for k in starts]
                sizes += [min(LONGEST_CHAIN, len(found) - k) for k in starts]
                words += found
            bounds.append(len(words))
        if words:
            found, _, _ = marginals(model.word_scores(words), np.array(begins), np.array(sizes), model.transitions)
        for a, b in zip(bounds, bounds[1:]):
            yield words[a:b], found[a:b] if b > a else np.zeros((0, len(model.languages)))
        start = end


def train_language_model(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model to a bounded sample of ``text, lang``; rows without text or language are left out.

    Copies of a text count once, so every language has texts in the sample. Without any text to
    learn from, the model knows no language and finds none.
    """
    usable = (labelled.where("lang is not null and text rlike '\\\\p{L}'")
              .select("lang", F.xxhash64("text").alias("place"), "text"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = (usable.select("lang", "place").distinct().withColumn("nth", nth).where(F.col("nth") <= documents_per_language)
              .drop("nth"))
    sample = (usable.join(F.broadcast(chosen), ["lang", "place"], "left_semi").groupBy("lang", "place")
              .agg(F.min("text").alias("text")).toPandas())
    if sample.empty:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), {})
    return fit(sample.sort_values(["lang", "place"]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_words`` added (columns so named are replaced).

    ``score`` is the share of the predicted language in the text's words, 0 to 1;
    ``lang_words`` has the share of every language. Texts that are null or have no letter
    get ``und`` and 0, with null shares. Ties go to the first language by name.
    """
    @F.pandas_udf("lang_pred string, score double, lang_words array<double>")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words, found in label_texts(batch.tolist() if model.languages else [None] * len(batch), model):
                share = found.mean(axis=0) if len(words) else None
                best = -1 if share is None else int(share.argmax())
                rows.append((UNDETERMINED, 0.0, None) if share is None
                            else (model.languages[best], min(1.0, float(share[best])), share.tolist()))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "lang_words"])
        give_back_memory()

    hand_over_few_texts(docs.sparkSession)
    new = free_name(docs, "identified")
    return (docs.withColumn(new, identified("text"))
            .withColumns({name: F.col(f"{new}.{name}") for name in ("lang_pred", "score", "lang_words")}).drop(new))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
