"""URL filter: rules against a plain version, models by held-out accuracy on made-up urls."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.url_filter import FALLBACK, HELD_OUT, ORDERS, Rule, judge_urls

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
SCHEMA = "page_id bigint, url string, rule string"


def test_rules(spark):
    cases = {
        "http://A.Example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/?x=/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://www.example.com/EN/": ("www.example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/#a": ("notexample.com", "/en/", "com/", "allow"),
        "x://y.net/es/a?b://c": ("y.net", "/es/a", "net/es/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://É.com?a/b": ("É.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(k, url, "clashing column") for k, url in enumerate(cases)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    for (k, url, _), expected in zip(rows, cases.values(), strict=True):
        row = found[k]
        assert (row.host, row.path, row.rule) == expected[:3], url
        if row.rule or not url:
            assert row.verdict == expected[3], url


def test_models_tell_the_kinds_apart(spark):
    rng = random.Random(1)
    spam, fine = ["casino", "pills", "win", "cheap"], ["news", "garden", "school", "museum"]

    def url(words, end):
        return f"http://{rng.choice(words)}-{rng.choice(words)}{end}{rng.choice(words)}/{rng.randint(1, 999)}"

    rows = [url(fine, ".com/") for _ in range(400)] + [url(spam, ".net/es/") for _ in range(400)]
    unknown = [(url(kind, ".org/"), verdict) for kind, verdict in ((fine, "allow"), (spam, "block")) for _ in range(200)]
    table = spark.createDataFrame([(k, x, "") for k, x in enumerate(rows + [u for u, _ in unknown])], SCHEMA)
    verdicts = {r.page_id: r.verdict for r in judge_urls(table, RULES).collect()}
    right = sum(verdicts[len(rows) + k] == verdict for k, (_, verdict) in enumerate(unknown))
    assert right >= 0.95 * len(unknown)


def plain_score(url, models):
    """The two models as they are described, on counts of byte strings."""
    data, total = [0] * ORDERS + [b + 1 for b in url.encode()], 0.0
    for sign, counts in zip((-1, 1), models, strict=True):
        for k in range(ORDERS, len(data)):
            chance = 1 / 256
            for order in range(ORDERS):
                context = tuple(data[k - order : k])
                chance = (counts[context, data[k]] + FALLBACK * chance) / (counts[context, None] + FALLBACK)
            total += sign * math.log(chance)
    return total / len(url.encode())


def test_scores_of_varied_urls(spark):
    rng = random.Random(2)
    ends = [".com/", ".net/es/", ".org/é"]
    rows = [(k, f"http://a{ends[k % 3]}{rng.getrandbits(160):x}", "") for k in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    models = Counter(), Counter()
    for url, in table.where(F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) != 0).select("url").collect():
        if ".org" not in url:
            data = [0] * ORDERS + [b + 1 for b in url.encode()]
            for k in range(ORDERS, len(data)):
                for order in range(ORDERS):
                    models[".net" in url].update([(tuple(data[k - order : k]), data[k]), (tuple(data[k - order : k]), None)])
    found = {r.page_id: r.score for r in judge_urls(table, RULES).collect()}
    for k, url, _ in rows[2:600:3]:
        assert math.isclose(found[k], plain_score(url, models), abs_tol=1e-9)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
