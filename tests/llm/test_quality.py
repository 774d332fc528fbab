"""Quality counts against a plain version, and the classifier by held-out accuracy, on made-up texts."""

import random
import re
from collections import Counter

from quarry.llm.quality import judge_documents

SCHEMA = "doc_id bigint, text string, n_words string"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_counts(spark):
    rng = random.Random(2)
    parts = ["a", "bé", "漢字", "|", "<b>", "$", "\n", "\n\n", "\r", "x y z u v w q r s", "same line\n", " same line\n"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "\t"]) for _ in range(rng.choice([0, 2, 30, 300]))) for _ in range(300)]
    texts += [None, "", " \n\t", "word " * 100_000]
    table = spark.createDataFrame([(k, text, "clashing column") for k, text in enumerate(texts)], SCHEMA).repartition(3)
    found = judge_documents(table, spark.createDataFrame([(0, None), (None, 1)], "doc_id bigint, quality int")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:7] == plain_counts(texts[row.doc_id])
        assert row.kept == (not row.base_failed)


def test_classifier(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]

    def text(good):
        chosen = rng.choices(words, k=rng.randint(25, 200))
        return " ".join(w if good else w.upper() + "!!" if rng.random() < 0.5 else w for w in chosen)

    kinds = [rng.random() < 0.8 for _ in range(900)]
    docs = spark.createDataFrame([(k, text(good), "") for k, good in enumerate(kinds)], SCHEMA)
    labels = spark.createDataFrame([(k, int(good)) for k, good in enumerate(kinds[:600])], "doc_id bigint, quality int")
    verdicts = {r.doc_id: r.kept for r in judge_documents(docs, labels).collect()}
    assert sum(verdicts[k] == kinds[k] for k in range(600, 900)) >= 290


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert judge_documents(empty, spark.createDataFrame([], "doc_id bigint, quality int")).count() == 0
