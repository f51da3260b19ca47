"""The columns that the corpus queries derive, against plain Python on a small folder of tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kinetiq.llm import queries

PASSAGE = "one two three four five six seven eight nine ten"
#: Made-up documents, with odd ones among them.
DOCUMENTS = [
    (3, f"Before it {PASSAGE.upper()} after"),
    (1, None),
    (7, ""),
    (10, "Zoë's café,\nnaïve 你好"),
    (12, f"{PASSAGE} and short item"),
    (25, "same text"),
    (26, "same text"),
]
ITEMS = [(9, f"x {PASSAGE}"), (10, PASSAGE), (11, "short item"), (12, None), (13, "not there")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_contamination_columns(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = {}
    for doc_id, text in DOCUMENTS:
        own, hit, items = words(text), set(), []
        for item_id, item in ITEMS:
            of = words(item)
            size = min(10, len(of))
            windows = {tuple(of[i : i + size]) for i in range(len(of) - size + 1)} if of else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows]
            hit.update(i + k for i in at for k in range(size))
            items += [str(item_id)] if at else []
        expected[doc_id] = (len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    got = queries.benchmark_contamination(spark, folder).collect()
    assert len(got) == len(DOCUMENTS)
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == expected
    assert expected[12][2] == 3


def test_shard_columns(spark, folder):
    got = {r.doc_id: r for r in queries.document_shards(spark, folder).collect()}
    for doc_id, text in DOCUMENTS:
        raw = (text or "").encode()
        r = got[doc_id]
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "rows", None)
    assert sorted(r.slot for r in got.values()) == [0] * len(DOCUMENTS)  # fewer rows than shards
    assert len({r.shard for r in got.values()}) == len(DOCUMENTS) and all(0 <= r.shard < 24 for r in got.values())


def test_token_columns(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = [], 0
    for doc_id, text in sorted(DOCUMENTS, key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    got = queries.document_token_ids(spark, folder).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got) == expected


def test_held_out_documents_follow_from_their_ids(spark):
    ids = spark.createDataFrame([(i,) for i in [None, *range(-5, 300)]], "doc_id long")
    for folds, fold in ((4, 2), (5, 0)):
        got = ids.select("doc_id", queries._fold(folds, fold).alias("held_out")).collect()
        assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in got)
