"""Aligned tokens, against one-by-one alignment with the tokenizers' own libraries."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from forecourt.llm import token_alignment
from forecourt.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_path
from forecourt.llm.token_alignment import byte_alphabet, index_pairs, pack_planes, pair_counts, score_documents, unpack_planes

FILES = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
WORDS = "the quick brown fox Überraschung naïve 日本語 don't 3,141.59 <|endoftext|> <s> ▁ internationalisation".split(" ")


def texts() -> list[str | None]:
    pick = random.Random(4)
    odd = [None, "", " ", "  two  spaces ", "\n\n", "tab\tand\r\nlines", "x" * 3_000, "\u0000", "é", "🙂🙃", "ﬁ ligature"]
    return odd + [pick.choice([" ", " ", "\n"]).join(pick.choices(WORDS, k=pick.randint(1, 40))) for _ in range(60)] + ["the fox"] * 20


def one_by_one(documents: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    alphabet, rows, links = byte_alphabet(), [], Counter()
    for text in documents:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        a = [(k, bytes(alphabet[c] for c in first.id_to_token(k))) for k in a.ids] if a else []
        b = [(k, second.id_to_piece(k)) for k in second.encode(text or "")]
        b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()) for k, p in b]
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            a = b = []
        ends = [dict(zip(np.cumsum([len(t) for _, t in x]).tolist(), range(len(x)), strict=True)) for x in (a, b)]
        both, groups, at = sorted(set(ends[0]) & set(ends[1])), [], (0, 0)
        mine = [(a[ends[0][end]][0], b[ends[1][end]][0]) for end in both]
        for end in both:
            stop = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(str(k) for k, _ in x[i:j]) for x, i, j in zip((a, b), at, stop, strict=True)))
            at = stop
        links.update(mine)
        rows.append((len(a), len(b), mine, ";".join(groups)))
    most = Counter()
    for (_, piece), count in links.items():
        most[piece] = max(most[piece], count)
    return [(n, m, len(x), len(x), sum(links[p] == most[p[1]] for p in x), sum(links[p] for p in x), groups) for n, m, x, groups in rows]


@pytest.fixture(params=[1 << 20, 50])
def run_length(request, monkeypatch):
    monkeypatch.setattr(token_alignment, "TEXT_RUN", request.param)


def test_every_document_equals_plain_alignment(spark, documents, run_length):
    rows = texts()
    index = index_pairs(documents(rows, extra=True).repartition(3), *FILES)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in score_documents(index).collect()}
    want = one_by_one(rows)
    assert sum(x[0] > 0 for x in want) > 40
    assert [got[k] for k in range(len(rows))] == want


def test_pairs_count_documents_and_links(documents):
    counts = pair_counts(index_pairs(documents(["the the fox", "the fox", "fox"]), *FILES)).collect()
    assert sorted((r.pair_documents, r.pair_links, r.best) for r in counts) == [(2, 3, True), (3, 3, True)]


def test_no_documents(documents):
    assert score_documents(index_pairs(documents([]), *FILES)).count() == 0


def test_planes_keep_every_count():
    pick = np.random.default_rng(8)
    for size in (1, 9, 700, 60_000):
        cells = np.unique(np.stack([pick.integers(0, 12, 3_000) ** 2, pick.integers(0, size, 3_000)]), axis=1)
        times = pick.integers(1, 40, cells.shape[1])
        packed = pack_planes(*cells, times, size)
        row, place, value = unpack_planes(packed["planes"], size)
        back = Counter()
        for r, p, v in zip(packed["pair"].to_numpy()[row].tolist(), place.tolist(), value.tolist(), strict=True):
            back[r, p] += v
        assert back == Counter(dict(zip(zip(*cells.tolist(), strict=True), times.tolist(), strict=True)))
