"""The stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random
from glob import glob

import pytest

import corpus_pipeline
from quarry.workspace import shared_root

# Names that the stages or their operators use for columns of their own.
CLASHING = ("row_number", "_row_number", "chars_before", "row", "key", "node", "kept", "spans", "ids", "length", "probability")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in CLASHING)


def words(seed, n=120):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(1, 1, 0), (1, 1, 0), (None, 1, None), (2, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def documents(spark, texts):
    rows = [(i, text, "en", None, len(text or ""), *CLASHING) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_stages_keep_columns_and_one_of_each_group(spark, folder):
    long = " ".join(words(1, 30_000))
    near = words(2)
    changed = " ".join([*near[:-1], "other"])
    # The credential is made up for the test.
    secret = " ".join(words(3)) + " password = abcdefghijklmnop1234"
    texts = [
        (1, " ".join(near)), (2, changed), (3, " ".join(near) + "\n"), (4, long), (5, secret), (5, " ".join(words(5))),
        (None, " ".join(words(6))), (None, " ".join(words(6))), (8, None), (9, ""), (10, "too short"),
    ]
    docs = documents(spark, texts)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    rows = docs.collect()
    assert all(tuple(row[c] for c in CLASHING) == CLASHING for row in rows)
    assert all(row.n_chars == len(row.text) for row in rows)
    assert sum(row.doc_id in (1, 2, 3) for row in rows) == 1
    assert sorted((row.doc_id or 0) for row in rows if row.doc_id not in (1, 2, 3)) == [0, 4, 5, 5]
    assert not any("abcdefghijklmnop1234" in row.text for row in rows)
    assert long in [row.text for row in rows]


def test_run_leaves_only_its_result(spark, folder):
    texts = [(k, " ".join(words(k % 4, 60 + k))) for k in range(12)]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    before = set(glob(f"{shared_root(spark)}/quarry/**/_SUCCESS", recursive=True))
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} <= set(range(12))
    left = set(glob(f"{shared_root(spark)}/quarry/**/_SUCCESS", recursive=True)) - before
    assert len(left) <= 2 and all("/packing/" in x or "/index/" in x for x in left)


def test_run_without_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
