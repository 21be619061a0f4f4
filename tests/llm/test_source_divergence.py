"""Distances between sources against a plain count of every term in every source."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tagwise.llm import source_divergence
from tagwise.llm.source_divergence import divergence

FIELDS = "text string, lang string, source string"


def by_hand(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]
        sources = sorted(s for of, s in counts if of == lang)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (share[s][t] - whole[t]) ** 2 // whole[t]) for t in kept
                     if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, found in ("pair", pairs), ("term", terms):
                found = sorted(found, key=lambda f: (-f[1], f[0].encode()))
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(found, 1) if part == "pair" or i <= 200}
    return out


def compared(docs):
    found = [tuple(r) for r in divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_hand([tuple(r) for r in docs.select("text", "lang", "source").collect()])
    return found


def test_given_documents_with_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "RANGE_TERMS", 100)
    compared(spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.001/documents.parquet"))


def test_odd_rows(spark):
    rows = [("Tea tea TEA ÉTÉ été", "en", "a"), ("tea Ünï 日本 x1y", "en", "b"), ("tea été", "en", "b"), ("tea été", "en", "b"),
            (None, "en", None), ("", "en", "c"), ("12 34 .", "en", "c"), ("only here", "de", "a"), (None, "de", "b"),
            ("tea", None, None), ("tea", None, "a"), ("tea", "", "a"), ("tea coffee " * 300_000, "en", "long")]
    docs = spark.createDataFrame(rows, FIELDS).withColumns({"term": F.lit("clash"), "range": F.lit(1), "total": F.lit(None)})
    found = compared(docs)
    assert ("de", "a", "pair", "b", 0, 1) in found


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], FIELDS)).count() == 0


def test_counts_beyond_the_plain_range_stay_exact():
    import numpy as np
    counts = np.array([0, 5, 10**12])
    expected = [1 + 10**9 * (int(c) + 1) // (10**13 + 7) for c in counts]
    assert source_divergence._shares(counts, 10**13, 7).tolist() == expected
