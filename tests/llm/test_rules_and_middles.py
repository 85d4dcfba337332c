"""Quality rules, filter audit and fill-in-the-middle splits against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafline.llm import fill_middle, filter_audit, language_divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, lang string, text string, split string, rules string"
# Made-up odd texts: null, empty, blank, marks, repeated rows, no id, no language, other white space, very long.
ODD_TEXTS = [
    (1, "en", None), (2, "en", ""), (3, None, " \n\t "), (4, "en", "a <P> b"), (5, "xx", "\x00 one\x85two \xa0 \U0001f642"), (6, "en", "one two "),
    (6, "en", "one two "), (None, "en", "one two "), (7, "en", "straße " * 30_000 + "\n"), (8, "en", "<S"), (9, "en", "a b c d e f g h\n" * 9), (10, "en", "<<P< >S> <M"),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_texts(spark):
    return spark.createDataFrame([(*row, "x", "x") for row in ODD_TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, sf001, odd):
    return [{name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")} for folder in (sf001, odd)]


def plain_split(doc_id, text):
    """(units, form, prefix and middle length, output), by slicing."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_split_texts_equal_slices_and_are_restored(spark, odd_texts, tables):
    many = spark.range(300).selectExpr("id AS doc_id", "repeat(concat('ü ', id, '  \\n'), cast(id % 7 AS int)) AS text")
    docs = odd_texts.select("doc_id", "text").unionByName(many)
    for table in tables:
        docs = docs.unionByName(table["documents"].select("doc_id", "text"))
    rows = fill_middle.restore_texts(fill_middle.split_middles(docs), F.col("split.text"), F.col("split.form")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row.split) == plain_split(row.doc_id, row.text or "")
        assert row.restored == (row.text or "")
    assert {r.split.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_middle.split_middles(odd_texts.limit(0)).count() == 0


def test_split_report_holds_the_digests(spark, sf0001):
    for row in fill_middle.rewritten_documents(spark, sf0001).join(spark.read.parquet(f"{sf0001}/documents.parquet"), "doc_id").collect():
        expected = plain_split(row.doc_id, row.text or "")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output_sha256) == (*expected[:4], sha(expected[4]))
        assert row.restored_sha256 == sha(row.text or "")


def plain_failures(docs):
    """Set of failed filters per row."""
    first = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    out = []
    for doc_id, _, text in docs:
        text = text or ""
        words = WORD.findall(text)
        out.append("".join(name for name, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text), doc_id is not None and doc_id > first[text])) if fails))
    return out


def plain_audit(docs, labels):
    rows = {}
    good, toxic = ({r.doc_id for r in labels if r[column] == 1} for column in ("quality", "toxic"))
    failed = plain_failures(docs)
    for part in {lang or "" for _, lang, _ in docs}:
        mine = [(f, d in good, d in toxic) for (d, lang, _), f in zip(docs, failed) if (lang or "") == part]
        masks = Counter(mine)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = masks
            for step, name in enumerate(order, 1):
                gone = {k: n for k, n in left.items() if name in k[0]}
                left = {k: n for k, n in left.items() if name not in k[0]}
                removed = sum(gone.values())
                rows[part, order, step] = [
                    sum(left.values()), removed, sum(n for k, n in masks.items() if name in k[0]) - removed,
                    sum(n for k, n in masks.items() if k[0] == name),
                    sum(n for k, n in gone.items() if k[1]), sum(n for k, n in gone.items() if k[2])]
        for name in "ABCDE":
            places = [k for k in rows if k[0] == part and k[1][k[2] - 1] == name]
            total = sum(rows[k][1] for k in places)
            for k in places:
                rows[k].append(total)
    return {k: tuple(v) for k, v in rows.items()}


def test_filter_audit_equals_filtering_in_every_order(spark, odd_texts, tables):
    few = spark.createDataFrame([(6, 1, 0), (6, 0, 1), (2, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for docs, labels in [(odd_texts, few)] + [(t["documents"], t["labels"]) for t in tables]:
        found = filter_audit.filter_steps(filter_audit.failure_counts(docs, labels)).collect()
        expected = plain_audit([tuple(r) for r in docs.select("doc_id", "lang", "text").collect()], [r for r in labels.collect() if r.doc_id is not None])
        assert {(r.part, r.filter_order, r.step): tuple(r[4 - 1:]) for r in found} == expected
        assert len(found) == len(expected)
    assert filter_audit.filter_steps(filter_audit.failure_counts(odd_texts.limit(0), few)).count() == 0


def test_swaps_reach_every_order_once():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for at in filter_audit.neighbour_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n))))


def plain_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_plain_python(spark, odd_texts, tables):
    for docs in (odd_texts, *(t["documents"] for t in tables)):
        rows = language_divergence.judge(docs, language_divergence.language_references(docs)).collect()
        assert len(rows) == docs.count()
        for row in rows:
            counts = plain_counts(row.text or "")
            assert tuple(row.rules)[:5] == counts
            assert row.rules.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
            assert not (row.rules.base_failed and row.rules.kept)
    assert language_divergence.judge(odd_texts.limit(0), language_divergence.language_references(odd_texts.limit(0))).count() == 0


def test_divergence_tells_junk_from_prose(tables):
    """Labels take no part in the rules: they only measure them."""
    docs, labels = tables[0]["documents"], tables[0]["labels"]
    judged = language_divergence.judge(docs, language_divergence.language_references(docs)).join(labels, "doc_id").where("NOT rules.base_failed")
    rates = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("rules.kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.98 and rates[0] < 0.2


def test_distance_bounds():
    shares = np.array([[1.0, 0.0], [0.5, 0.5], [0.25, 0.75]])
    assert np.allclose(language_divergence.distance(shares, np.array([[0.0, 1.0], [0.5, 0.5], [0.5, 0.5]]))[:2], [1, 0])
    middle = np.array([0.375, 0.625])
    by_hand = sum(np.sum(p * np.log2(p / middle)) for p in (np.array([0.25, 0.75]), np.array([0.5, 0.5]))) / 2
    assert np.isclose(language_divergence.distance(shares[2:], np.array([[0.5, 0.5]]))[0], by_hand**0.5)
