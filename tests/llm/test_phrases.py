"""Phrase mining against a brute-force count on small texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from hiyari.llm import phrases

SCHEMA = "text string, lang string, word string, n long, x string"


def brute_force(rows, least=10, top=2000):
    """Counts of every phrase, straight from the definition."""
    counts = {}
    for text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                own.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, own in counts.items():
        chosen = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in chosen.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in chosen.items()):
                continue
            cuts = [(10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        n = sum(a for p, a in own.items() if len(p) == 1)
        out |= {(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])}
    return out


def made_up_rows(seed=4):
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gamma", "délta", "Éta", "zeta", "a", "b", "c", "日本"]
    rows = []
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\x0b", "? "]) for _ in range(rng.randint(0, 25)))
        rows.append((text, rng.choice(["en", "de", None]), "w", 1, None))
    fixed = [("this line stands in very many copies, word for word", "en", None, None, None)] * 15
    return rows + fixed + [(None, "en", "", 0, ""), ("", None, "", 0, ""), ("again " * 5000, "fr", "", 0, ""), (" .,; ", "xx", "", 0, "")]


@pytest.mark.parametrize("small", [True, False])
def test_phrases_match_brute_force(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(phrases, "BUCKET_BYTES", 4000)
    rows = made_up_rows()
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r)[:8] for r in got} == {r for r in brute_force(rows)}
    runs = {r.phrase: r.run_words for r in got if r.lang == "en"}
    assert runs["stands in very"] == 7


def test_ranks_end_at_the_limit(spark):
    rows = made_up_rows(9)
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA), least=3, top=7).collect()
    assert {tuple(r)[:8] for r in got} == brute_force(rows, least=3, top=7)


def test_no_texts_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_triples_on_runs_are_followed(spark, monkeypatch):
    followed, sums_before = [], phrases.sums_before
    monkeypatch.setattr(phrases, "sums_before", lambda links, *rest: followed.append(links.count()) or sums_before(links, *rest))
    rng = random.Random(2)
    rows = [(" ".join(rng.choice("abcd") for _ in range(2000)), "en")]
    rows += [("this line stands in many copies", "en")] * 10
    got = phrases.mine_phrases(spark.createDataFrame(rows, "text string, lang string"), covered=101).collect()
    assert followed == [4]
    assert {r.phrase: r.run_words for r in got}["line stands in"] == 6
    assert {r.run_words for r in got if r.phrase in ("a b c", "d d a")} == {3}
