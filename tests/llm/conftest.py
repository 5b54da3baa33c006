"""Small made-up tables for the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def docs_of(spark):
    """Builds documents from (doc_id, text) rows, with columns whose names clash with the operators' outputs."""

    def build(rows):
        full = [(i, t, None, 7, "x", 0.5) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, n_tokens long, component_id string, key double")

    return build


#: Odd texts: null, empty, blank, repeated, with unusual characters, very long.
ODD = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "a b c ▁d"), (5, "it's 12 cafés\r\n\n\n end "), (5, "it's 12 cafés\r\n\n\n end "),
    (6, "\U0001f642 漢字 " * 50), (7, "ab" * 40_000), (None, "no id"), (8, "word " * 9_000),
]


@pytest.fixture()
def odd_docs(docs_of):
    return docs_of(ODD)
