"""Token alignment of made-up texts against a plain loop over tokens."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from barsmith.llm import token_alignment as T


def _definitions():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _texts():
    rng = random.Random(6)
    letters = "aaeeiinorst lmdcu\n  .,'’é語言 ß👩12_-"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(150)]
    return texts + [None, "", " ", "same text", "same text", "a ▁ b", "<s> <|endoftext|> <0x41>", "\x00﻿　ﬁ",
                    " " * 70_000, "ab" * 60_000, "the end"]


def _plain(text, byte_level, spelling, piece):
    """Groups and links of one text, token by token."""
    if not text:
        return [], []
    a = [(i, len(spelling[i])) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b, spelled = [], b""
    for i in piece.encode(text):
        name = piece.id_to_piece(i)
        raw = bytes([int(name[3:5], 16)]) if piece.is_byte(i) else name.replace("▁", " ").encode()
        b.append((i, len(raw)))
        spelled += raw
    if spelled != (" " + text).encode():
        return [], []
    groups, links, x, y, a_end, b_end = [([], [])], [], 0, 0, a[0][1], b[0][1]
    groups[0][0].append(a[0][0])
    groups[0][1].append(b[0][0])
    while True:
        links.append((a[x][0], b[y][0]))
        step_a, step_b = a_end <= b_end, b_end <= a_end
        if step_a and step_b:
            if x + 1 == len(a):
                return groups, links
            groups.append(([], []))
        if step_a:
            x += 1
            a_end += a[x][1]
            groups[-1][0].append(a[x][0])
        if step_b:
            y += 1
            b_end += b[y][1]
            groups[-1][1].append(b[y][0])


@pytest.mark.parametrize("pairs_at_once", [10**6, 150])
def test_alignment_equals_a_plain_loop(spark, pairs_at_once):
    definitions = _definitions()
    byte_level, piece = tokenizers.Tokenizer.from_str(definitions[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=definitions[1])
    byte_level.encode_special_tokens = True
    texts = _texts()
    spelling = T.ByteLevelTokenizer(definitions[0]).spelling
    plain = [_plain(text, byte_level, spelling, piece) for text in texts]
    docs = Counter(pair for _, links in plain for pair in set(links))
    highest = {}
    for (a, _), n in docs.items():
        highest[a] = max(n, highest.get(a, 0))
    rows = spark.createDataFrame([(i, text, 1.5, "x") for i, text in enumerate(texts)], "doc_id long, text string, n_a double, pair string")
    aligned = T.align_tokens(rows.repartition(4), *definitions).cache()
    found = {r.doc_id: r for r in T.rate_links(aligned, pairs_at_once).collect()}
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(plain):
        r = found[i]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (r.groups, r.n_groups, r.n_links) == (text, len(groups), len(links))
        assert (r.n_a, r.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert r.n_group_links == sum(len(a) * len(b) for a, b in groups)
        assert r.n_best == sum(docs[pair] == highest[pair[0]] for pair in links)
        assert r.count_sum == sum(docs[pair] for pair in links)
    aligned.unpersist()


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert T.rate_links(T.align_tokens(none, *_definitions())).count() == 0


def test_row_product_equals_dense():
    rng = np.random.default_rng(2)
    a, b = (rng.integers(0, 3, shape) * (rng.random(shape) < 0.3) for shape in ((9, 7), (7, 11)))

    def sparse(m):
        row, column = np.nonzero(m)
        return T.SparseRows(np.searchsorted(row, np.arange(len(m) + 1)), column, m[row, column])

    product = T.row_product(sparse(a), sparse(b))
    dense = np.zeros((9, 11), int)
    dense[product.rows(), product.columns] = product.values
    assert (dense == a @ b).all()
