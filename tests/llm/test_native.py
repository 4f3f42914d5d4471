"""URL rules, licence scan and line removal against plain Python on small invented rows."""

import random
import re

import pytest

from hiyari.llm.jobs import URL_RULES
from hiyari.llm.licences import TEMPLATES, find_licences, template_table
from hiyari.llm.repeated_lines import remove_repeated_lines
from hiyari.llm.url_rules import judge_urls, rule_table


def judged(url):
    """Host, path, rule and verdict from the definition."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(rule), rule, verdict)
        for verdict, rule in URL_RULES
        for name, start in [rule.split("/", 1)]
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start)
    ]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules(spark):
    urls = ["http://A.example.ORG/en/12?x", "https://example.org/en/2", "ftp://example.org", "x://myexample.org/es/1", "x://org/", None]
    urls += ["x://a.com/fr/", "x://a.com/FR/", "x://a.com/de/1#q", "x://com?/de/", "no scheme.org/", "", "x://", "x://.org/é", "a://b.org/es/?u=c://d.com/de/"]
    urls += ["https://example.org/es/a"] * 3
    rows = [(i, url, "x") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = rule_table(spark, URL_RULES)
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: judged(url) for i, url, _ in rows}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_licences(spark):
    mit = TEMPLATES["MIT"][1]
    texts = ["Some prose.\nReleased under the MIT License.", mit.replace(" to deal", "\nTO deal"), "released UNDER the MIT licence", None, "", "\n"]
    texts += ["Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.", "The MIT campus", "Released under the MIT License. " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    templates = template_table(spark, TEMPLATES)
    got = {(r.doc_id, r.licence, r.place): r.similarity for r in find_licences(docs, templates).collect()}
    assert set(got) == {(0, "MIT", 2), (1, "MIT", 0), (6, "CC-BY-NC-4.0", 1), (6, "Apache-2.0", 2), (8, "MIT", 0)}
    assert got[0, "MIT", 2] == got[1, "MIT", 0] == 1.0
    assert find_licences(docs.limit(0), templates).count() == 0
    assert find_licences(docs, templates.limit(0)).count() == 0


def without_repeats(rows, min_words):
    """The texts without lines of repeated runs, trying runs of every length."""
    seen, gone = set(), set()
    for i, text in sorted(rows):
        lines = [(k, line) for k, line in enumerate((text or "").split("\n")) if re.search(r"\w", line)]
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                places, run = zip(*lines[start:end], strict=True)
                if len(" ".join(run).split()) < min_words:
                    continue
                if run in seen:
                    gone |= {(i, k) for k in places}
                seen.add(run)
    return {i: text if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in gone) for i, text in rows}


@pytest.mark.parametrize("min_words", [3, 8])
def test_repeated_lines(spark, min_words):
    rng = random.Random(min_words)
    lines = ["a", "b", "a b", "", " ", "---", "five words in one line", "a line of eight words is long enough", *(f"own {k}" for k in range(4))]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14)))) for i in range(60)] + [(90, None), (91, ""), (92, "\n\n")]
    rows += [(70 + i, "\n".join(f"{k}" for k in range(i, 40))) for i in range(3)] + [(80, rows[5][1]), (81, rows[5][1])]
    docs = spark.createDataFrame([(i, text, "x", i) for i, text in rows], "doc_id long, text string, lines string, gone long")
    got = remove_repeated_lines(docs, min_words)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == without_repeats(rows, min_words)


def test_repeated_lines_of_odd_rows(spark):
    text = "x y z\nfour more words here\nend"
    twice = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert sorted(r.text for r in remove_repeated_lines(twice).collect()) == ["", "", text]
    assert remove_repeated_lines(twice.limit(0)).count() == 0


def test_code_and_headings_stay(spark):
    passage = "\n\n".join(["Roses are red", "\t", "Violets are blue", "Sugar is sweet"])
    code = "import os\n\n\ndef {}():\n    return None"
    texts = [passage, f"Own start\n{passage}", code.format("first"), code.format("second"), "Contents", "Contents", "青い空と白い雲が広がる海の上", "青い空と白い雲が広がる海の上"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in remove_repeated_lines(docs, 7).collect()}
    assert left == {i: text.split() for i, text in enumerate(texts)} | {1: ["Own", "start"], 7: []}
