"""How links are read, how scores spread, and line removal in very long texts and oddly named tables."""

from __future__ import annotations

import numpy as np

from arboreal.llm.host_trust import DAMPING, host_edges, judge_urls, spread
from arboreal.llm.line_dedup import drop_repeated_lines


def test_only_the_start_of_a_link_names_another_host(spark):
    # Made-up pages: a redirect path, a link without a scheme, a plain link, a link within the host.
    links = {"a.net": "/go?u=http://x.com/de/1", "b.net": "//X.com/de/1", "c.net": "https://x.com/de/1", "d.net": "de/1"}
    rows = [(i, f"http://{host}/", f'<a href="{link}">') for i, (host, link) in enumerate(links.items())] + [(9, "http://x.com/de/1", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    hosts = spark.createDataFrame([(host, html) for host, (_, _, html) in zip(links, rows, strict=False)], "host string, html string")
    assert {(r.src, r.dst) for r in host_edges(hosts).collect()} == {("b.net", "x.com"), ("c.net", "x.com")}
    assert {r.host: r.verdict for r in judge_urls(pages).collect()} == {"a.net": "allow", "b.net": "block", "c.net": "block", "d.net": "allow", "x.com": "block"}


def test_scores_equal_a_plain_page_rank(spark):
    rng = np.random.default_rng(0)
    n = 12
    weights = rng.integers(0, 3, (n, n)) * (1 - np.eye(n, dtype=int))
    edges = spark.createDataFrame([(f"h{i}", f"h{j}", int(weights[i, j])) for i, j in zip(*np.nonzero(weights), strict=True)], "src string, dst string, n long")
    seeds = spark.createDataFrame([("h0", 3, 0), ("h1", 1, 1), ("h2", 0, 2)], "host string, trust long, distrust long")
    want = []
    for steps, start in ((weights, [3, 1, 0]), (weights.T, [0, 1, 2])):
        walk = steps / np.maximum(steps.sum(axis=1, keepdims=True), 1)
        first = np.zeros(n)
        first[:3] = np.array(start) / sum(start)
        score = first
        for _ in range(500):
            score = (1 - DAMPING) * first + DAMPING * score @ walk
        want.append(score)
    got = {r.host: (r.trust, r.distrust) for r in spread(edges, seeds, settled=1e-9).collect()}
    for i in range(n):
        assert np.allclose(got.get(f"h{i}", (0, 0)), (want[0][i], want[1][i]), atol=1e-7)


def test_equal_texts_of_many_lines(spark):
    lines = [f"{i} some words that make line number {i} unlike all others {i * 7919}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(lines + ["only here"]))], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == {1: "\n".join(lines), 2: "only here"}


def test_columns_may_have_any_name(spark):
    names = ["doc", "row", "bits", "_gone", "_doc", "line_no", "key", "a.b"]
    docs = spark.createDataFrame([(1, "x y\nx y\nz", *names), (2, "z\nw", *names)], ["doc_id", "text", *names])
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(tuple(r) for r in found.collect()) == [(1, "x y\nz", *names), (2, "w", *names)]
