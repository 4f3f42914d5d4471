"""Text statistics against their definition, and the outlier verdict on invented texts."""

import random
import re
from collections import Counter

from hiyari.llm.quality import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_words string"


def statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words straight from their definition."""
    text = text or ""
    words = WORD.findall(text)
    threes = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {k + j for k in range(len(words) - 2) if threes[tuple(words[k : k + 3])] > 1 for j in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        again += bool(WORD.search(line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def plain_text(rng, n):
    return " ".join(rng.choice("river stone walk bright of the a under garden seven") + rng.choice("abcdefghij") * rng.randint(0, 6) for _ in range(n))


def test_statistics_and_verdicts(spark):
    rng = random.Random(3)
    rows = [(i, plain_text(rng, rng.randint(60, 200)) + "\nend\nend", "en", "hot" if i % 3 else f"s{i % 40}", "x") for i in range(500)]
    symbols = {i: " ".join(w + "###" for w in plain_text(rng, 90).split()) for i in range(900, 910)}
    rows += [(i, text, "en", "hot", None) for i, text in symbols.items()]
    odd = [None, "", " \n\n \n", "é　# a\na\na \na", "x y z " * 40, "\x0b\x0ca\rb\tc", "few words"]
    rows += [(2000 + i, text, None, None, None) for i, text in enumerate(odd)] + [(None, rows[1][1], None, "hot", None)]
    got = quality_verdicts(spark.createDataFrame(rows, COLUMNS)).collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert not any(found[i].kept for i in [*symbols, *range(2000, 2007)])
    assert all(found[i].kept for i in range(500))


def test_small_source_has_its_own_centre(spark):
    rng = random.Random(5)
    rows = [(i, plain_text(rng, rng.randint(60, 200)), "en", f"prose {i % 20}", None) for i in range(400)]
    rows += [(1000 + i, " | ".join(plain_text(rng, rng.randint(60, 120)).split()), "en", "tables", None) for i in range(60)]
    rows += [(2000, " ".join(w + "###" for w in plain_text(rng, 90).split()), "en", "prose 1", None)]
    got = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert [i for i, kept in got.items() if not kept] == [2000]


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], COLUMNS)).count() == 0
