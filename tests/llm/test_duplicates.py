"""SimHash groups, links of vectors, line dedup and components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from arboreal.llm import simhash
from arboreal.llm.components import connected_components
from arboreal.llm.line_dedup import drop_repeated_lines
from arboreal.llm.vector_duplicates import cell_count, link_vectors, probe_count


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def some_words(rng, n):
    return [rng.choice("alder beech cedar elm fir hazel larch maple oak pine rowan willow yew".split()) + str(rng.randint(0, 40)) for _ in range(n)]


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(41)}) == 1 and len({found[i] for i in range(100, 140)}) == 1
    assert len(set(found.values())) == 3 and len(found) == 83
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs_of, odd_docs):
    rng = random.Random(3)
    rows = [(r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id is not None]
    for i in range(20, 60, 4):
        words = some_words(rng, 300)
        rows.append((i, " ".join(words)))
        for k in range(1, 4):
            words[rng.randrange(300)] = "changed"
            rows.append((i + k, " ".join(words)))
    prints = {i: slow_fingerprint(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert any(prints[a] != prints[b] for a, b in links)
    expected = groups(prints, links)
    found = simhash.simhash_groups(docs_of(rows)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fp % 2**64, r.component_id) for r in found} == {(i, prints[i], expected[i]) for i in prints}
    assert simhash.simhash_groups(docs_of([])).count() == 0


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    vectors = [v for b in base for v in (b, b + 0.1 * rng.standard_normal(16), 3 * b)]
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)] + [(900, [float(x) for x in np.float32(base[0])])]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] + [1.0] * 15), (1003, [None] + [1.0] * 15), (1004, [1.0, 2.0]), (1005, [float("inf")] * 16)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, n_links int")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    expected = groups([i for i, _ in rows], [(rows[a][0], rows[b][0]) for a, b in zip(*np.nonzero(near), strict=True)])
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()}
    assert found == {i: (int(near[k].sum()), expected[i]) for k, (i, _) in enumerate(rows)} | {i: (0, i) for i, _ in odd}
    assert link_vectors(table.limit(0)).count() == 0


def test_links_near_the_threshold_are_found_and_counted_at_both_ends(spark):
    rng = np.random.default_rng(4)
    a, across = rng.standard_normal((2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    across -= (across * a).sum(axis=1, keepdims=True) * a
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    vectors = np.concatenate([a, 0.905 * a + np.sqrt(1 - 0.905**2) * across])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()}
    linked = [i for i in range(3000) if found[i] == (1, i)]
    assert len(linked) >= 0.99 * 3000
    assert all(found[i + 3000] == ((1, i) if found[i][0] else (0, i + 3000)) for i in range(3000))


def test_the_share_of_compared_pairs_falls_with_size():
    shares = [probe_count(64, cell_count(n), 0.9) / cell_count(n) for n in (10**3, 10**4, 10**5, 10**6)]
    assert shares == sorted(shares, reverse=True) and shares[-1] < shares[0] / 5


def slow_line_dedup(rows):
    seen, out = [], {}
    for doc, text in sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            words = [w for w in line.split(" ") if w]
            runs = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
            if not runs or not any(10 * len(runs & s) >= 8 * len(runs | s) for s in seen):
                kept.append(line)
            if runs:
                seen.append(runs)
        out[doc] = "\n".join(kept)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_line_dedup(docs_of, seed):
    rng = random.Random(seed)
    lines = [some_words(rng, n) for n in (1, 3, 4, 5, 6, 20, 60, 60, 90, 120)]
    rows = [(1, None), (2, ""), (3, "\n\n"), (None, " ".join(lines[6]))]
    for doc in range(10, 50):
        text = []
        for _ in range(4):
            words = list(rng.choice(lines))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"new{rng.randint(0, 9)}"
            text.append(" ".join(words))
        rows.append((doc, "\n".join(text)))
    found = drop_repeated_lines(docs_of(rows))
    assert found.columns == docs_of([]).columns
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts == slow_line_dedup(rows) | {1: None, None: " ".join(lines[6])}
    assert drop_repeated_lines(docs_of([])).count() == 0
