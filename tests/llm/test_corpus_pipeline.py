"""Every stage of the corpus pipeline on a small made-up corpus with planted cases."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(90000)}" for _ in range(n))


@pytest.fixture()
def folder(table, tmp_path):
    rng = random.Random(7)
    texts = {i: prose(rng, 120) for i in range(200)}
    item, passage = prose(rng, 20), prose(rng, 70)
    for i in range(0, 60):
        texts[i] += " villain rogue"  # made-up stand-ins for abusive words
    texts[101] = texts[100] + " extra"
    texts[102] = texts[100]
    texts[110] += " " + item
    texts[120], texts[121] = f"{texts[120]} {passage}", f"{passage} {texts[121]}"
    texts |= {300: None, 301: "", 302: "..."}
    rows = [(i, t, "en", "made up", 0) for i, t in texts.items()] + [(130, texts[130], "en", "made up", 0)]
    table(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    marks = [(i, int(i < 60)) for i in [*range(50), *range(60, 100)]]
    table(marks, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), passage


def test_planted_cases(spark, folder):
    path, passage = folder
    docs, ids = spark.read.parquet(f"{path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = f"{path}/{number}"
        stage(spark, docs, path).write.parquet(out)
        before, docs = docs, spark.read.parquet(out)
        ids[name] = [r.doc_id for r in docs.collect()]
        assert number == 4 or docs.columns == before.columns
        if name == "repeated_passages":
            assert sum(passage in (r.text or "") for r in docs.collect()) == 1
    clean = {*range(60, 200), 300, 301, 302}
    assert sorted(ids["toxicity"]) == sorted([*clean, 130])
    assert sorted(ids["near_duplicates"]) == sorted(clean - {101, 102})
    assert sorted(ids["repeated_passages"]) == sorted(ids["near_duplicates"])
    assert sorted(ids["packing"]) == sorted(ids["decontamination"]) == sorted(clean - {101, 102, 110})
    assert corpus_pipeline.run(spark, path).count() == len(ids["packing"])


def test_documents_without_an_id_of_their_own_stay(spark, table):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60), "en", "made up", 0) for i in (None, None, None, 5, 5, 6)]
    rows.append((None, rows[0][1] + " extra", "en", "made up", 0))
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, table(rows, SCHEMA), "").collect()
    assert len(left) == 6 and {r.text for r in left} > {t for _, t, *_ in rows[1:6]}


def test_short_benchmark_items_drop_no_document(spark, table, tmp_path):
    rng = random.Random(5)
    item = prose(rng, 12)
    table([(1, "yes"), (2, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{prose(rng, 30)} yes {prose(rng, 30)}", "en", "made up", 0), (2, f"yes {item}", "en", "made up", 0)]
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, table(rows, SCHEMA), str(tmp_path)).collect()] == [1]


def test_empty_tables(spark, table, tmp_path):
    table([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_columns_with_clashing_names_stay(spark, folder):
    path, _ = folder
    extra = {"score": 1, "row_key": 2, "seed": 3, "n_words": 4, "component_id": 5, "start": 6, "item_id": 7, "batch": 8, "y": 9, "count": 10}
    docs = spark.read.parquet(f"{path}/documents.parquet").where("doc_id >= 90")
    for name, value in extra.items():
        docs = docs.selectExpr("*", f"{value} as `{name}`")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, path)
        assert left.columns == docs.columns
        assert {tuple(r) for r in left.select(*extra).collect()} == {tuple(extra.values())}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, path).count() == docs.count()
