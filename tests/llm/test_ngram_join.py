"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from forecourt.llm.ngram_join import drop_near_duplicates, near_duplicates


def grams(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {doc_id: grams(text) for doc_id, text in rows}
    least = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while least[x] != x:
            x = least[x]
        return x

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            least[high] = low
    return {doc_id: (len(found), root(doc_id)) for doc_id, found in sets.items()}


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts: near copies at every distance, a passage that many share, and odd cases."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "and", *(f"w{rng.randrange(3000)}" for _ in range(5))])
    texts: list[str | None] = [None, "", "  \n", "one", "One", "one two three", "one two three four", "one two three"]
    passage = " ".join(word() for _ in range(30))
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 6, 20, 60, 200]))]
        texts.append(" ".join(base))
        for edits in range(rng.randrange(6)):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[rng.randrange(3) :]))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randrange(1, 25)))}" for _ in range(30)]
    texts += [" ".join(["same"] * 500), " ".join(["same"] * 700), " ".join(word() for _ in range(50_000))]
    rng.shuffle(texts)
    return texts


def test_components_equal_those_of_all_pairs(documents):
    for seed in (1, 2):
        rows = list(enumerate(made_up_texts(seed), start=5))
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows, extra=True)).collect()}
        assert found == components(rows)


def test_a_large_group_of_near_copies_is_one_component(documents):
    base = [f"w{k}" for k in range(120)]
    rows = [" ".join([*base[: k % 100], f"x{k}", *base[k % 100 + 1 :]]) for k in range(600)]
    found = near_duplicates(documents(rows)).collect()
    assert len(found) == 600
    assert {r.component_id for r in found} == {0}


def test_one_document_of_each_component_stays(documents):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(7, text), (3, text + " more"), (3, text + " more"), (9, "other words"), (None, text), (11, None), (12, None)]
    left = drop_near_duplicates(documents(rows, extra=True))
    assert left.columns == documents(rows, extra=True).columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 3, 9, 11, 12]


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []
    assert drop_near_duplicates(documents([])).collect() == []
