"""Quality rules, byte-level tokens, token files and shards against plain Python, and the pipeline as a whole."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from support import data_dir
from tokenizers import Tokenizer

from forecourt.llm import byte_bpe, quality_rules, queries, sharding, token_files

GOOD = "This line has quite ordinary words, and it ends as sentences do."


@pytest.fixture(scope="module")
def rows():
    """Invented texts with odd characters, plus null, empty, repeated and very long ones."""
    rng = random.Random(1)
    alphabet = "ab \n\t\r\x0b\x1c\x85 　'sétñ1²Ⅷ½語\U0001f600́ſ.!|<>#$éA"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(300)]
    texts += [None, "", " ", "a" * 30_000, "word " * 50_000, "Don't stop<|endoftext|> now", " ".join([GOOD] * 9), "\n".join([GOOD] * 9)]
    return [*enumerate(texts), (5, texts[5]), (None, "no id")]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_statistics(documents, rows):
    found = sorted(map(tuple, quality_rules.score_documents(documents(rows, extra=True)).drop("n_lost_words", "kept").collect()), key=str)
    expected = []
    for doc_id, text in rows:
        words = words_of(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        expected.append((
            doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words),
        ))
    assert found == sorted(expected, key=str)


def test_bad_lines_and_documents_go(documents):
    good = "\n".join(f"Line{k} says{k} something{k} else{k}, and it{k} ends{k} as{k} one{k} does{k}." for k in range(12))
    menu, symbols, shouting = "Home | News | Sport | About", " ".join(f"word{k}***" for k in range(30)), " ".join(f"BUY{k}!!" for k in range(30))
    rows = [(1, good), (2, f"{menu}\n{good}\nAll rights reserved."), (3, "\n".join([symbols, shouting] * 3) + "\n" + good[:400]), (4, None), (5, "short text.")]
    df = documents(rows, extra=True)
    found = {r.doc_id: (r.text, r.n_chars) for r in quality_rules.clean_documents(df).select(df.columns).collect()}
    assert found == {1: (good, len(good)), 2: (good, len(good))}


@pytest.mark.parametrize("line", [
    "They spread more slowly in winter.", "The catalog in the library is old.", "Those who read more sleep better.", "They read more.",
    "The minister criticised the privacy policy of the company on Monday.", "Bakers use cookies as a base for this cake.",
    "You log in to the server and restart it.", "Log in to the server and restart the service.", "We share this view.",
    "Les droits réservés aux membres sont nombreux dans ce pays.", "Sie teilen sich das Zimmer mit drei anderen Kindern.",
    "La política de privacidad del banco cambió el año pasado tras un largo debate.", "Wir lesen heute mehr als früher.",
])
def test_sentences_with_words_of_boilerplate_stay(line):
    assert quality_rules.line_fault(line.encode(), line.encode().split()) is None


@pytest.mark.parametrize("line", [
    "All rights reserved.", "Copyright © 2020 Example Ltd. All rights reserved.", "© 2019 Jane Doe - All Rights Reserved", "Read more", "» Read more...",
    "We use cookies to improve your experience on this site.", "This website uses cookies.", "Accept all cookies", "Privacy Policy - Terms of Use",
    "Please enable JavaScript to view the comments.", "Click here to read the full story.", "Share this on Facebook", "Sign up for our newsletter today!",
    "Log in to comment", "Log in or sign up", "Skip to content", "By continuing to browse you agree to our use of cookies.",
    "© 2024 Muster GmbH. Alle Rechte vorbehalten.", "TOUS DROITS RÉSERVÉS.", "Todos los derechos reservados", "Weiterlesen", "Lire la suite", "Leer más",
    "Wir verwenden Cookies, um Ihnen das beste Erlebnis auf unserer Seite zu bieten.", "Ce site utilise des cookies pour améliorer votre visite.",
    "Este sitio web utiliza cookies para mejorar su experiencia.", "Partager sur Facebook",
    "We use cookies to improve your experience on our site and to show you ads that fit your interests, to measure our audience and to remember your choices for later visits.",
])
def test_boilerplate_goes(line):
    assert quality_rules.line_fault(line.encode(), line.encode().split()) == "boilerplate"
    assert quality_rules.judge(pa.array([line.encode()]))[0][0]["n_lost_words"] == len(line.split())


def test_byte_tokens_equal_those_of_the_library(documents, rows):
    path = queries.tokenizer_path(queries.BYTE_RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.ByteBpe.load(path).ranks, special_tokens={})
    expected = []
    for doc_id, text in rows:
        ids = array("I", library.encode_ordinary(text or ""))
        expected.append((doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    found = byte_bpe.encoding_digest(byte_bpe.encode_documents(documents(rows, extra=True), path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_token_files_come_back(documents, rows):
    path = queries.tokenizer_path(queries.WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    found = token_files.token_digest(documents(rows, extra=True), path).collect()
    place, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = array("I", [*library.encode(text or "", add_special_tokens=False).ids, 2])
        expected.append((doc_id, place, len(ids), zlib.crc32(ids.tobytes())))
        place += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_a_token_file_gives_single_documents_and_finds_damage():
    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    out, texts = io.BytesIO(), {k: array("I", range(k * 1000)) for k in range(0, 60, 3)}
    writer = token_files.TokenFileWriter(out, 50_000)
    for doc_id, ids in texts.items():
        writer.add(doc_id, ids)
    writer.finish()
    found = dict(token_files.TokenFileReader(File(out.getvalue())).find([3, 57, 58]))
    assert {k: v.tolist() for k, v in found.items()} == {3: list(texts[3]), 57: list(texts[57])}
    broken = bytearray(out.getvalue())
    broken[int(token_files.TokenFileReader(File(out.getvalue())).starts[4]) + 40] ^= 1
    with pytest.raises(Exception, match="checksum|[Dd]ata|decompress"):
        list(token_files.TokenFileReader(File(bytes(broken))).read(range(20)))


def test_shards_are_even_and_keep_equal_texts_together(documents, rows):
    more = [(k, f"text {k % 700} " * (k % 50 + 1)) for k in range(1000, 4000)]
    found = sharding.shard_report(documents([*rows, *more], extra=True)).collect()
    assert len(found) == len(rows) + len(more)
    texts, shards, sizes, slots = dict([*rows, *more]), defaultdict(set), Counter(), defaultdict(list)
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        shards[text].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(x) == 1 for x in shards.values())
    assert set(sizes) == set(range(16))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    rest = sorted(sizes.values())[:-2]  # the two very long texts may fill shards of their own
    assert max(rest) < 1.02 * min(rest)


def test_best_fit_decreasing():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 100) for _ in range(500)]
    bins = sharding.best_fit_decreasing(sizes, 100)
    filled = Counter()
    for size, k in zip(sizes, bins):
        filled[k] += size
    assert max(filled.values()) <= 100
    room, plain = [], []  # the same rule by linear search
    for size in sorted(sizes, reverse=True):
        fits = [k for k, r in enumerate(room) if r >= size]
        if not fits:
            room.append(100)
            fits = [len(room) - 1]
        best = min(fits, key=lambda k: (room[k], k))
        room[best] -= size
        plain.append(best)
    assert len(filled) == len(room)


def test_empty_tables(documents):
    none = documents([])
    assert quality_rules.score_documents(none).count() == quality_rules.clean_documents(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert byte_bpe.encode_documents(none, queries.tokenizer_path(queries.BYTE_RANKS)).count() == 0
    assert token_files.token_digest(none, queries.tokenizer_path(queries.WORD_TOKENIZER)).count() == 0


def test_pipeline(spark):
    import corpus_pipeline

    for export in ("sf0.01", "odd"):
        source = data_dir(export)
        docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, source).columns == docs.columns, name
        found = corpus_pipeline.run(spark, source).cache()
        assert 0.3 * docs.count() < found.count() < docs.count()
        assert found.filter("doc_id is not null").count() == found.select("doc_id").filter("doc_id is not null").distinct().count()
        assert found.filter(F.octet_length("token_ids") != 4 * F.col("n_tokens")).count() == 0


def test_pipeline_leaves_nothing_of_near_copies(spark, documents):
    import corpus_pipeline

    # Invented texts of twelve lines; the copies have one, two or three lines of their own.
    line = lambda doc, k: " ".join(f"{word}{doc}x{k}" for word in ("The", "miller", "of", "this", "old", "town", "sells", "flour", "and", "bread", "at", "noon")) + "."
    text = lambda doc, own=0, other=0: "\n".join(line(other if k < own else doc, k) for k in range(12))
    shared = "\n".join(line(99, k) for k in range(5))  # a passage of sixty words that clean documents share
    rows = [(1, text(1)), (2, text(2)), *((10 + n, text(1, n, 10 + n)) for n in (1, 2, 3)), (20, f"{text(20)}\n{shared}"), (21, f"{shared}\n{text(21)}")]
    docs = documents(rows)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    found = {r.doc_id: r.text for r in docs.collect()}
    assert found == {1: text(1), 2: text(2), 20: f"{text(20)}\n{shared}", 21: text(21)}


def test_pipeline_without_documents(spark, documents, tmp_path):
    import corpus_pipeline

    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "an item of ten words that no document here can ever hold")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
