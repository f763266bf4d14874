"""Near-duplicate documents and vectors against brute force, on texts and vectors made up for the test."""

import random
import re

import numpy as np
import pytest

from tickframe.llm import vector_lattice
from tickframe.llm.components import connected_components
from tickframe.llm.minhash_forest import near_duplicates
from tickframe.llm.vector_lattice import nearest_e8, near_duplicate_vectors


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 4)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest_reachable(got, links)
    assert set(got.values()) == {0, 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("k", [4, 5])
def test_documents_match_brute_force(spark, k):
    pick = random.Random(k)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = {}
    for i in range(60):
        words = pick.choices(vocabulary, k=pick.choice([40, 90, 200]))
        for copy in range(pick.choice([1, 1, 2, 9])):
            own = list(words)
            for _ in range(pick.randint(0, 3)):
                own[pick.randrange(len(own))] = "edit"
            texts[len(texts)] = " ".join(own).replace(" ", pick.choice([" ", "\n", "  "]), 3)
    texts |= {900: None, 901: "", 902: " \n", 903: "One two", 904: "one  TWO", 905: "x " * 30_000, 906: "x " * 20_000, 907: "É è", 908: "é è"}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    # Extra columns with the operator's own names do no harm.
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, component_id int, sum int")
    rows = near_duplicates(documents, k=k).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == expected[r["doc_id"]]) for r in rows)


def test_documents_empty_table_and_null_id(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    row = near_duplicates(spark.createDataFrame([(None, "a b c d e f")], "doc_id long, text string")).first()
    assert (row["component_id"], row["kept"]) == (None, True)


def test_nearest_lattice_point_beats_all_others():
    x = np.random.default_rng(1).normal(size=(300, 8)) * 2
    near = nearest_e8(x)
    assert np.all((2 * near).sum(axis=1) % 4 == 0) and np.all((2 * near % 2).std(axis=1) == 0)
    others = near + nearest_e8(np.random.default_rng(2).normal(size=(300, 8)))
    assert np.all(((x - near) ** 2).sum(axis=1) <= ((x - others) ** 2).sum(axis=1) + 1e-12)


def test_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(3)
    rows = []
    for size in [1] * 40 + [2] * 20 + [5, 30, 1100]:
        centre = random_.normal(size=32)
        for _ in range(size):
            x = centre + random_.normal(size=32) * np.linalg.norm(centre) * 0.03
            rows.append((len(rows), [float(v) for v in x], int(size % 3)))
    # Exact copies of a lone vector, of one in a large group, and of one under another label.
    rows += [(len(rows) + i, rows[source][1], label) for i, (source, label) in enumerate([(0, 1)] * 30 + [(len(rows) - 1, 2)] * 40 + [(0, 2)] * 3)]
    odd = [(None, 1), ([], 1), ([0.0] * 32, 1), ([float("nan")] + [1.0] * 31, 1), ([None] + [1.0] * 31, 1), ([1.0] * 32, None), ([1.0] * 8, 1)]
    vectors = np.array([r[1] for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    close = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    expected = smallest_reachable(range(len(rows)), np.argwhere(close))
    rows += [(10_000 + i, v, label) for i, (v, label) in enumerate(odd)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"]) == ((close[i].sum(), expected[i]) if i < 10_000 else (0, i))


@pytest.mark.parametrize("length", [8, 32, 64, 512])
def test_lattice_cells_hold_close_pairs_together(length):
    random_ = np.random.default_rng(length)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(random_.normal(size=(20_000, length)))
    away = random_.normal(size=one.shape)
    away = unit(away - (away * one).sum(axis=1, keepdims=True) * one)
    other = 0.93 * one + np.sqrt(1 - 0.93**2) * away

    def together(a, b):
        met = np.zeros(len(a), bool)
        for table in range(vector_lattice.TABLES):
            theirs = vector_lattice._cells(b, table)
            for mine in vector_lattice._cells(a, table):
                met |= np.any([mine == cell for cell in theirs], axis=0)
        return met.mean()

    assert together(one, other) >= 0.998
    assert together(one, np.roll(one, 1, axis=0)) < 0.5


def test_pairs_in_a_crowded_region_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_lattice, "CELL_BLOCK", 700)
    random_ = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    # All vectors are at a cosine of about 0.75 to each other; the last 300 have a partner at about 0.94.
    crowd = unit(np.sqrt(0.75) * unit(random_.normal(size=64)) + np.sqrt(0.25) * unit(random_.normal(size=(4000, 64))))
    vectors = np.concatenate([crowd, unit(crowd[-300:] + 0.35 * unit(random_.normal(size=(300, 64))))])
    close = vectors @ vectors.T >= 0.93
    np.fill_diagonal(close, False)
    assert close.any(axis=1).sum() > 400
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(frame).collect()}
    missed = sum(got[i] != n for i, n in enumerate(close.sum(axis=1)))
    assert missed <= 0.01 * close.any(axis=1).sum()


def test_pairs_in_a_large_family_are_found(spark):
    # Each text shares most words with all others, just below the bound; some have one partner above it.
    pick = random.Random(8)
    own = lambda n: [f"u{pick.getrandbits(40)}" for _ in range(n)]
    passage = own(260)
    family = [passage + own(34) for _ in range(1500)]
    family += [words[:-20] + own(20) for words in family[:150]]
    sets = [{tuple(w[j : j + 4]) for j in range(len(w) - 3)} for w in family]
    assert 100 * len(sets[0] & sets[1]) < 80 * len(sets[0] | sets[1]) < 100 * len(sets[0] & sets[1500])
    texts = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(family)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(texts, k=4).collect()}
    assert got == {i: i - 1500 if i >= 1500 else i for i in range(len(family))}
