"""The reports over whole tables against plain Python."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from tokenizers import Tokenizer

from leafline.llm import byte_pairs, contamination, shards, url_filter

RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def texts_of(spark, folder, table="documents", key="doc_id", text="text"):
    return {r[key]: r[text] or "" for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()}


def test_tokens(spark, sf0001):
    whole, texts = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), texts_of(spark, sf0001)
    for row in byte_pairs.corpus_tokens(spark, sf0001).collect():
        ids = whole.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert row.decoded_sha256 == sha(whole.decode(ids, skip_special_tokens=False))


def test_url_rules(spark, folder):
    urls = texts_of(spark, folder, "pages", "page_id", "url")
    rows = url_filter.page_verdicts(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
    for row in rows:
        match = re.search(r"://([^/?#]*)([^?#]*)", urls[row.page_id], re.S)
        host, path = (match[1].translate({c: c + 32 for c in range(65, 91)}), match[2]) if match else ("", "")
        fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        rule = max(fits, key=lambda r: len("".join(r)), default=None)
        assert (row.host, row.path, row.rule) == (host, path, "".join(rule) if rule else None)
        assert row.verdict == RULES[rule] if rule else row.verdict in ("allow", "block")


def test_benchmark_items(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))

    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(item.text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item.item_id))
    sizes, texts = {len(w) for w in windows}, texts_of(spark, folder)
    for row in contamination.contaminated_documents(spark, folder).where("doc_id IS NOT NULL").collect():
        w, hit, items = words(texts[row.doc_id]), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(w), len(hit), len(items), sha(",".join(sorted(items))))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_shard_laws(spark, folder):
    texts, rows = texts_of(spark, folder), shards.document_shards(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(40)}
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert all(r["size"] == len(texts[r.doc_id].encode()) + 16 for r in rows if r.doc_id is not None)
