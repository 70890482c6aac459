"""Phrase mining compared with plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from tripyard.llm import phrases


def counted(rows, best, least):
    """The best phrases by counting every phrase of every text."""
    times, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            times[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, own in times.items():
        frequent = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        inside = {
            longer[i:j] for longer, a in frequent.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1) if j - i < len(longer) and 100 * a >= 80 * frequent[longer[i:j]]
        }
        found = []
        for phrase in frequent.keys() - inside:
            score, k = min((2_000_000 * own[phrase] // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -own[phrase], " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def test_phrases_match_plain_counting(spark):
    rng = random.Random(3)
    common = ["New York", "state of the art", "é  à", "zebra\tCrossing now", "a", "b", "the", "of", "Ö", "x-y"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]
    texts = ["".join(rng.choice(common) + rng.choice(marks) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    rows = [(rng.choice(["en", "de", None, "und"]), text, "clash") for text in texts] + [("en", None, "x"), ("fr", "", "x"), ("en", "new york " * 400, "x"), *[("de", texts[0], "x")] * 40]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string").repartition(3)
    found = sorted(map(tuple, phrases.collocations(docs, best=25, least=6).collect()))
    assert found == counted([row[:2] for row in rows], best=25, least=6)
    assert len({row[0] for row in found}) == 3 and max(len(row[2].split()) for row in found) == 4


def test_a_full_bitmap_changes_nothing(spark, monkeypatch):
    rng = random.Random(4)
    docs = spark.createDataFrame([("en", " ".join(f"w{min(rng.randint(0, 40), rng.randint(0, 40))}" for _ in range(300))) for _ in range(40)], "lang string, text string")
    expected = sorted(map(tuple, phrases.collocations(docs, least=5).collect()))
    monkeypatch.setattr(phrases.Bitmap, "find", lambda self, keys: keys == keys)
    assert expected and sorted(map(tuple, phrases.collocations(docs, least=5).collect())) == expected


def test_tables_without_frequent_phrases_give_no_rows(spark):
    schema = "lang string, text string"
    assert phrases.collocations(spark.createDataFrame([], schema)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "only once"), (None, None)], schema)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = spark.createDataFrame([(10**15, 2 * 10**15 + 1, 10**15)], "a long, l long, r long")
    assert big.select(phrases._score(big.l, big.r)).first()[0] == 2_000_000 * 10**15 // (3 * 10**15 + 1)
