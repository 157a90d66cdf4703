"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from forecourt.llm import line_dedup
from forecourt.llm.line_dedup import SIMILARITY, drop_repeated_lines, repeated_lines


def expected(rows) -> set[tuple[int, int]]:
    seen, out = [], set()
    for doc_id, text in sorted((r for r in set(rows) if r[0] is not None), key=lambda r: r[0]):
        for k, line in enumerate((text or "").split("\n")):
            if words := set(line.split()):
                if any(len(words & other) >= SIMILARITY * len(words | other) - 1e-9 for other in seen):
                    out.add((doc_id, k))
                seen.append(words)
    return out


def made_up_documents(seed: int) -> list[tuple]:
    """Invented lines: exact copies, copies with changed words, and lines of frequent words only."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "and", "to", *(f"word{rng.randrange(2000)}" for _ in range(6))])
    lines = [[word() for _ in range(rng.choice([1, 2, 3, 8, 9, 10, 11, 15, 40, 90]))] for _ in range(120)]
    rows = []
    for doc_id in range(150):
        text = []
        for _ in range(rng.randrange(7)):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                line[rng.randrange(len(line))] = word()
            if rng.random() < 0.2:
                rng.shuffle(line)
            text.append(rng.choice([" ", "  ", "\t"]).join(line) + rng.choice(["", " ", "\r"]))
        rows.append((doc_id, "\n".join(text)))
    return [*rows, rows[3], (None, rows[5][1]), (500, None), (501, ""), (502, "\n" * 50), (503, " " * 60), (504, " ".join(word() for _ in range(30_000)))]


def test_repeated_lines_equal_those_of_all_pairs(documents):
    for seed in (1, 2):
        rows = made_up_documents(seed)
        found = repeated_lines(documents(rows, extra=True)).collect()
        assert {(r.doc_id, r.line_no) for r in found} == expected(rows)
        assert len(found) == len(expected(rows))
        assert all((r.match_doc_id, r.match_line_no) < (r.doc_id, r.line_no) for r in found)


def test_texts_without_the_repeated_lines(documents):
    line, other = "here is a line that is long enough to be looked at by this job", "another line, as long as the first one, with its own words"
    rows = [(1, f"Title\n{line}"), (2, f"Title\n{line.replace(' a ', '  a ')}  \n{other}"), (3, other), (4, None), (5, ""), (None, line)]
    found = {r.doc_id: (r.text, r.n_chars) for r in drop_repeated_lines(documents(rows, extra=True)).collect()}
    assert found == {1: (rows[0][1], len(rows[0][1])), 2: (other, len(other)), 4: (None, 0), 5: ("", 0), None: (line, len(line))}


def test_short_lines_go_unless_spared(documents):
    rows = [(1, "All rights reserved.\nYes"), (2, "Some text.\nAll  rights reserved."), (3, "Yes\nNo")]
    found = lambda **how: {(r.doc_id, r.line_no) for r in repeated_lines(documents(rows), **how).collect()}
    assert found() == {(2, 1), (3, 0)}
    assert found(min_chars=10) == {(2, 1)}


def test_words_are_distinct_sorted_numbers_without_nulls(documents):
    lines = line_dedup.lines_of(documents([(1, "b a  b c a b"), (2, "c b a"), (3, "a")]))
    words = line_dedup.with_words(lines, line_dedup.word_ranks(lines))
    assert not words.schema["words"].dataType.containsNull  # otherwise every number is sorted as an object
    found = {row.doc_id: row.words for row in words.collect()}
    assert found[1] == found[2] == sorted(set(found[1])) and len(found[1]) == 3
    assert found[3][0] in found[1]


def test_copies_of_a_line_stand_under_the_first_one(documents):
    line = "a line of more than nine words that some texts repeat as it is"
    rows = [(4, f"Own words\n{line}"), (2, line), (3, line), (3, line), (5, line.replace("some", "many")), (6, f"{line} here")]
    found = {(r.doc_id, r.line_no): (r.match_doc_id, r.match_line_no, r.similarity) for r in repeated_lines(documents(rows)).collect()}
    assert found == {(3, 0): (2, 0, 1.0), (4, 1): (2, 0, 1.0), (6, 0): (2, 0, 14 / 15)}


def test_empty_table(documents):
    assert repeated_lines(documents([])).collect() == []
    assert drop_repeated_lines(documents([])).collect() == []


def test_only_documents_with_wanted_lines_are_split(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "concat('first of ', id, '\n\nthird of ', id) as text")
    wanted = spark.sql("select struct(7L as doc_id, 2 as line_no) as id")
    near = line_dedup.among(docs, F.col("doc_id"), wanted.select("id.doc_id"))
    assert 7 in [row.doc_id for row in near.collect()] and near.count() < 5
    assert [(row.doc_id, row.line_no, row.line) for row in line_dedup.only_lines(docs, wanted).collect()] == [(7, 2, "third of 7")]
