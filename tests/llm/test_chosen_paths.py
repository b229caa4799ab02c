"""The similarity join against a comparison of all pairs of sets."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import chosen_paths
from ledgerlens.llm.chosen_paths import link_similar

RNG = np.random.default_rng(8)
VOCABULARY = ["".join(RNG.choice(list("abcdeinorst"), 5)) for _ in range(500)]
ODD_TEXTS = [None, "", " \n ", "one", "ONE", "one two", "ONE\ttwo", "one two two", "é\x1c b", "x " * 3000, "x " * 50]


def prose(n: int) -> list[str]:
    return list(RNG.choice(VOCABULARY, n))


def edited(words: list[str], changes: int) -> list[str]:
    words = list(words)
    for at in RNG.integers(0, len(words), changes):
        words[at] = str(RNG.choice(VOCABULARY))
    return words


def brute_force(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple]:
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    component = {doc: doc for doc in texts}
    linked = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        before = dict(component)
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
        if component == before:
            break
    return {doc: (len(sets[doc]), component[doc], component[doc] == doc) for doc in texts}


def texts_with_copies() -> dict[int, str | None]:
    """Families of texts around the limit of similarity, many copies of one text, and odd ones."""
    texts = []
    for _ in range(40):
        base = prose(int(RNG.integers(20, 120)))
        texts += [" ".join(edited(base, int(RNG.integers(0, 4)))) for _ in range(4)]
    family = prose(60)  # Each is like the first text, but few are like each other.
    texts += [" ".join(family)] + [" ".join(edited(family, 1)) for _ in range(60)] + [" ".join(family).upper()] * 30
    return {int(n): t for n, t in zip(RNG.permutation(1000), texts + ODD_TEXTS)}


@pytest.mark.parametrize("node_size", [1000, 12])
def test_components_equal_brute_force(spark, monkeypatch, node_size):
    monkeypatch.setattr(chosen_paths, "NODE_SIZE", node_size)
    monkeypatch.setattr(chosen_paths, "BLOCK_SHINGLES", node_size * 100)
    texts = texts_with_copies()
    table = spark.createDataFrame([("z", i, t) for i, t in texts.items()], "row string, doc_id long, text string")
    got = link_similar(table, shingle_words=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == brute_force(texts, 3, 85)


def test_sketches_estimate_similarity():
    hashes = RNG.integers(0, 1 << 63, 4000, np.uint64)
    for shared in (0, 200, 340, 400):
        a, b = hashes[:400], hashes[400 - shared:800 - shared]
        one, two = (chosen_paths.signature(s) for s in (a, b))
        sketches, sizes = np.array([one[1], two[1]]).view(np.uint64), np.array([400, 400])
        estimate = chosen_paths.similar(sketches, sizes, np.array([0]), 1)[0, 1]
        assert abs(estimate - shared / (800 - shared)) < 0.2
        assert abs((one[0] == two[0]).mean() - shared / (800 - shared)) < 0.3


def test_no_documents_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert link_similar(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b"), (1, "a b"), (1, "c d e"), (None, "a b"), (None, "f"), (0, "C D E")]
    got = link_similar(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"]), r["kept"]) for r in got) == [
        ("0", 1, "0", True), ("1", 1, "0", False), ("1", 1, "1", True), ("1", 1, "1", True), ("None", 1, "1", False), ("None", 1, "None", True)]
