"""Lets Python workers import the library wherever the tests are started from."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

#: Texts that tend to break text code: none, blank, separators only, repeated, non-ASCII, very long.
ODD_TEXTS = [None, "", " \n\t", "...", "same words here", "same words here", "Äpfel 東京 été \U0001f600", "word " * 30_000 + "end", "x" * 70_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, a repeated row, a NULL id and extra columns named like results."""
    rows = [(i, t, "en", i) for i, t in enumerate(ODD_TEXTS)] + [(4, ODD_TEXTS[4], "en", 4), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words long").repartition(3)
