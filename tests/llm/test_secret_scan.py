"""The secret scan on whole texts against Python's ``re``, and on texts made to be slow.  All credentials are made up."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from leafline.llm import credentials

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KINDS = (("assign", ASSIGN, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24))


def plain_spans(text: str) -> list[tuple]:
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern, part, least) in enumerate(KINDS)
             for m in pattern.finditer(text) if len(m.group(part)) >= least]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_known_forms_equal_plain_regular_expressions(spark, sf001, odd):
    docs = [spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text") for folder in (sf001, odd)]
    rng = random.Random(5)
    pieces = ["token", "=", ": ", "'", "é ", "AKIA", "ABCDEFGHIJ0123456789", "0123456789abcdef", "api_key", "Passwd", "\n", "secret", "-x/", "\U0001f642"]
    made = [(i, "".join(rng.choice(pieces) for _ in range(rng.choice([5, 60, 900])))) for i in range(150)]
    rows = credentials.find_secrets(docs[0].unionByName(docs[1]).unionByName(spark.createDataFrame(made, "doc_id long, text string"))).collect()
    for row in rows:
        text = row.text or ""
        assert [(s.start, s.kind, s.end) for s in row.secrets if s.kind != "entropy"] == plain_spans(text)
        assert all(text[s.start:s.end] == s.value for s in row.secrets)
        known = [(s.start, s.end) for s in row.secrets if s.kind != "entropy"]
        assert not any(a <= s.start and s.end <= b for s in row.secrets if s.kind == "entropy" for a, b in known)


def test_report_lists_the_spans(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect() if r.doc_id is not None}
    for row in credentials.document_secrets(spark, odd).where("doc_id IS NOT NULL").collect():
        spans = [s.split(":") for s in row.spans.split(",") if s]
        known = [(int(a), kind, int(b)) for kind, a, b in spans if kind != "entropy"]
        assert known == plain_spans(texts[row.doc_id])
        counts = Counter(kind for _, kind, _ in known)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])


def test_window_entropy_equals_counting_each_window(spark):
    rng = random.Random(1)
    values = ["".join(rng.choice(credentials.SYMBOLS[:k]) for _ in range(n)) for k in (1, 3, 30, 67) for n in (5, 20, 21, 90)]
    for value, best in spark.createDataFrame([(v,) for v in values], "v string").select("v", credentials.highest_entropy(F.col("v"))).collect():
        windows = [Counter(value[i:i + 20]) for i in range(len(value) - 19)]
        expected = max((-sum(n / 20 * math.log2(n / 20) for n in w.values()) for w in windows), default=0.0)
        assert math.isclose(best, expected, abs_tol=1e-9)


def test_long_texts_take_seconds(spark):
    rng = random.Random(2)
    keys = ["%032x" % rng.getrandbits(128) for _ in range(50_000)]
    texts = [
        "ab-" * 100_000 + "1", "=" * 100_000 + "v2x", "_-" * 50_000 + "9", " ".join(keys), "\n".join(f"é token = {k}" for k in keys),
        "x9" * 100_000, "token" + " " * 100_000, "a" * 1_000_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    began = time.perf_counter()
    hidden = {r.doc_id: r for r in credentials.redact(credentials.find_secrets(docs)).collect()}
    assert time.perf_counter() - began < 60
    assert [len(hidden[i].secrets) for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 50_000, 100_000]
    assert hidden[3].text == " ".join(["[secret]"] * 50_000)
    assert hidden[4].text == "\n".join(["é [secret]"] * 50_000)
    assert [hidden[i].text for i in (0, 1, 2)] == texts[:3]
