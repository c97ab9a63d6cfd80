"""Hard negatives, phrases and quality rules against brute force, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lojaflow.llm.hard_negatives import hard_negatives
from lojaflow.llm.phrases import collocations
from lojaflow.llm.quality_rules import fit_ratios, judge

DOCUMENTS = "doc_id long, text string, lang string, rules string, phrase string"  # the last two clash with names the operators use


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, text, lang, "x", "y") for i, text in enumerate(texts)], DOCUMENTS)


def test_hard_negatives(spark):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(4, 6))
    rows = [(i, int(pick.integers(3)), (centres[i % 4] + pick.normal(size=6) / 2).round(2).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, rows[5][2]) for i in range(40)]  # ties
    odd = [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [1.0, None] * 3), (1030, 1, [float("nan")] * 6), (None, 1, rows[0][2]), (1040, 2, [0.0] * 6)]
    wide = [(2000 + i, i % 2, [1e-3 * i, 1.0]) for i in range(20)]

    expected = set()
    for group in ([*rows, odd[-1]], wide):
        whole = [(i, label, [int(x * 256 // 1) for x in vector]) for i, label, vector in group]
        for a, anchor_label, anchor in whole:
            if a % 10:
                continue
            scores = sorted((-sum(x * y for x, y in zip(anchor, vector)), i, label) for i, label, vector in whole if i != a)
            for p, positive, _ in [s for s in scores if s[2] == anchor_label][:5]:
                near = [s for s in scores if s[2] != anchor_label and -50 * p <= -100 * s[0] <= -95 * p]
                expected |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near[:3], 1)}

    table = spark.createDataFrame([(*row, "x") for row in [*rows, *odd, *wide, rows[20]]], "vec_id long, label int, embedding array<double>, rank string")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == expected and expected
    assert found.count() == len(expected)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_large_vectors_are_scored_exactly(spark):
    big = 2.0**20
    rows = [(0, 0, [big, 1 / 256]), (1, 0, [big, 3 / 256]), (2, 1, [big / 2, 5 / 256]), (3, 1, [big / 2, 6 / 256])]
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 3, 2**56 + 3, 2**55 + 6), (0, 1, 2, 2, 2**56 + 3, 2**55 + 5)]


def phrases_by_hand(texts, least):
    counts = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    n = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    frequent = {phrase: count for phrase, count in counts.items() if len(phrase) > 1 and count >= least}
    around = defaultdict(int)
    for phrase, count in frequent.items():
        for k in range(2, len(phrase)):
            for i in range(len(phrase) - k + 1):
                around[phrase[i : i + k]] = max(around[phrase[i : i + k]], count)
    found = []
    for phrase, a in frequent.items():
        if 100 * around[phrase] < 80 * a:
            score, k = min((2000000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
    return [(rank, phrase.decode(), -a, left, right, n, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(found), 1)]


def test_phrases(spark):
    pick = random.Random(3)
    words = ["new", "York", "City", "hall", "été", "a", "of", "the", "x"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(pick.randint(0, 60))) for _ in range(300)]
    texts += ["New york CITY hall"] * 90 + [None, "", " . ", "again and again " * 20_000]
    english, unknown = documents(spark, texts), documents(spark, texts[:200], None)
    found = collocations(english.unionByName(unknown).repartition(40), least=20)
    rows = sorted(tuple(r) for r in found.collect())
    expected = [("en", *row) for row in phrases_by_hand(texts, 20)] + [("und", *row) for row in phrases_by_hand(texts[:200], 20)]
    assert rows == expected and len(expected) > 50
    assert collocations(english.limit(0)).count() == 0
    assert [r.phrase for r in collocations(english, least=20, top=2).orderBy("rank").collect()] == [row[2] for row in expected[:2]]


def rules_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules(spark):
    pick = random.Random(4)
    good = [" ".join(pick.choice(["tree", "river", "house", "über", "Été"]) + pick.choice(["", ",", "\n"]) for _ in range(120)) for _ in range(60)]
    poor = [" ".join(pick.choice("|<>$#*") + str(pick.randint(0, 9)) for _ in range(120)) for _ in range(60)]
    line = "one two three four five six seven eight nine\n"
    odd = [None, "", " \n\n ", "word", line * 3, f" {line}{line.upper()}{line}", "\r\n a\r\n a", "   x", "long text " * 50_000]
    texts = good + poor + odd
    docs = documents(spark, texts)
    trusted = pa.array((good * 100)[:5000])
    rules = {r.doc_id: r.rules for r in judge(docs, fit_ratios(docs, trusted)).collect()}
    for i, text in enumerate(texts):
        n_words, *counts, repeated = expected = rules_by_hand(text)
        assert rules[i][:5] == expected
        assert rules[i].base_failed == (n_words < 20 or 100 * repeated > 30 * n_words)
    assert [rules[i].kept for i in range(120)] == [True] * 60 + [False] * 60
    assert not any(rules[i].kept for i in range(120, len(texts)))
    assert judge(docs.limit(0), fit_ratios(docs.limit(0), pa.array([], pa.string()))).count() == 0
    assert set(fit_ratios(docs, pa.array([], pa.string()))) == {0}
