"""Language identification by held-out accuracy, on languages made up for the test."""

import random
import re
import time

import numpy as np
import pyarrow as pa

from quarry.llm.language_id import SMOOTHING, WEIGHT, _trigram_cells, fit_texts, identify_languages, visible_text

PAGES = "page_id bigint, url string, html string, lang string"
DOCS = "doc_id bigint, lang string, text string"
LETTERS = {"aa": "abcdeo", "bb": "rstuio", "cc": "öüßabx"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(n))


def test_evidence(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(k, lang, text(rng, lang, 100)) for k, lang in enumerate(["aa", "bb", "cc"] * 20)] + [(99, None, None)], DOCS)
    truth, rows = [], []
    for k in range(300):
        lang = rng.choice(["aa", "bb", "cc"])
        truth.append(lang)
        other = text(rng, rng.choice(["aa", "bb"]), 30)
        body = f'<html lang="{lang}"><nav>{other}</nav><script>{other}</script><p>{text(rng, lang, rng.choice([3, 50]))}</p></html>'
        rows.append((k, f"http://www.{lang}-site.org/{k}", body, "clashing column"))
    rows += [(300, "http://www.bb-site.org/x", "", ""), (301, None, '<html lang="cc">', ""), (302, None, None, None), (303, "http://www.cc-site.org", None, "")]
    found = {r.page_id: r for r in identify_languages(spark.createDataFrame(rows, PAGES), docs).collect()}
    assert len(found) == len(rows)
    assert sum(found[k].lang == lang for k, lang in enumerate(truth)) >= 297
    assert (found[300].lang, found[301].lang, found[303].lang) == ("bb", "cc", "cc")
    assert found[302].text_lang is None
    assert all(0.3 < r.probability <= 1.000001 for r in found.values())


def plain_answers(rows, names, model):
    """The formula page by page: text, then host, domain, suffix and markup as the other pages have them."""
    pages = []
    for page, url, body, _ in rows:
        host = url.split("://")[1].split("/")[0]
        (cells, _), = _trigram_cells(pa.array([visible_text(body)]))
        fit = model[:, cells].mean(axis=1) * WEIGHT
        levels = [host, ".".join(host.split(".")[-2:]), host.split(".")[-1]]
        pages.append((page, fit, int(fit.argmax()), levels, re.search('lang="(..)', body)[1]))
    for page, fit, _, levels, declared in pages:
        others = [x for x in pages if x[0] != page]
        count = lambda test: np.array([sum(test(x) and x[2] == k for x in others) for k in range(len(names))])
        every = count(lambda x: True)
        share = (every + 1) / (every.sum() + len(names))
        for level in (2, 1, 0):
            own = count(lambda x: x[3][level] == levels[level])
            share = (own + SMOOTHING * share) / (own.sum() + SMOOTHING)
        weights = fit + np.log(share) + np.log((count(lambda x: x[4] == declared) + 0.1) / (every + 1))
        yield page, names[int(weights.argmax())], 1 / np.exp(weights - weights.max()).sum()


def test_same_as_the_formula(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(k, lang, text(rng, lang, 50)) for k, lang in enumerate(["aa", "bb", "cc"] * 5)], DOCS)
    hosts = ["x.one.org", "y.one.org", "two.org", "lone.com"]
    rows = []
    for k in range(40):
        lang = rng.choice(["aa", "bb", "cc"])
        rows.append((k, f"http://{rng.choice(hosts) if k else 'only.net'}/{k}", f'<html lang="{rng.choice([lang, "aa"])}">{text(rng, lang, 2)}', ""))
    found = {r.page_id: (r.lang, r.probability) for r in identify_languages(spark.createDataFrame(rows, PAGES), docs).collect()}
    for page, lang, probability in plain_answers(rows, *fit_texts(docs)):
        assert found[page][0] == lang and abs(found[page][1] - probability) < 1e-9


def test_rare_languages_are_known(spark):
    rows = [(k, "bb" if k in (7, 8) else "aa", "some words") for k in range(3000)]
    assert fit_texts(spark.createDataFrame(rows, DOCS), sample=50)[0] == ["aa", "bb"]


def test_without_rows(spark):
    none, docs = spark.createDataFrame([], PAGES), spark.createDataFrame([(1, "aa", "a b c")], DOCS)
    assert identify_languages(none, docs).count() == 0
    page = spark.createDataFrame([(1, "http://a.b/", "<p>text", "")], PAGES)
    assert identify_languages(page, docs.limit(0)).first().lang is None


def test_visible_text():
    assert visible_text("<p>a&amp;b</p><!-- c --><SCRIPT x='1'>d</script ><style>e</style><b\n>f").split() == ["a&b", "f"]


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    for part in ("<nav ", "<nav>", "<!--", "<", "</nav  ", "<b <nav><!-- "):
        visible_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10
    assert visible_text("<nav>menu</nav>a<nav>b<!-- c <i>d").split() == ["a", "b", "d"]
