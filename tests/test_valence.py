"""Valence scores against a plain-Python scorer written from the rules."""

from __future__ import annotations

import math
import random
import re

import pytest

from marketmood.operators.sentiment import valence_scores

LEXICON = {"good": ("word", 1.9), "great": ("word", 3.1), "bad": ("word", -2.5), "loss": ("word", -1.3),
           "very": ("booster", 0.293), "slightly": ("booster", -0.293), "not": ("negator", -0.74), "dont": ("negator", -0.74)}


def score(text):
    raw = re.findall(r"[A-Za-z']+", text or "")
    tokens = [w.lower().replace("'", "") for w in raw]
    capitals = [w == w.upper() and len(w) > 1 and re.search("[A-Z]", w) is not None for w in raw]
    mixed = any(capitals) and not all(capitals)
    but = tokens.index("but") if "but" in tokens else None
    values = []
    for i, token in enumerate(tokens):
        kind, value = LEXICON.get(token, (None, 0.0))
        if kind != "word":
            values.append(0.0)
            continue
        sign = -1 if value < 0 else 1
        value += sign * 0.733 * (mixed and capitals[i])
        before = [LEXICON.get(tokens[i - d], (None, 0)) if i >= d else (None, 0) for d in (1, 2, 3)]
        value += sum(sign * weight * damp for (kind, weight), damp in zip(before, (1, 0.95, 0.9)) if kind == "booster")
        value *= math.prod(weight for kind, weight in before if kind == "negator")
        values.append(value * (1 if but is None or i == but else 0.5 if i < but else 1.5))
    emphasis = 0.292 * min(4, (text or "").count("!"))
    total = sum(values)
    total += emphasis * ((total > 0) - (total < 0))
    positive, negative = sum(v + 1 for v in values if v > 0), sum(1 - v for v in values if v < 0)
    neutral = sum(v == 0 for v in values)
    positive, negative = positive + emphasis * (positive > negative), negative + emphasis * (negative > positive)
    mass = positive + negative + neutral
    shares = [part / mass if mass else 0 for part in (negative, neutral, positive)]
    return [*shares, total / math.sqrt(total * total + 15)]


def test_valence_equals_plain_scorer(spark):
    rng = random.Random(8)
    words = [*LEXICON, "GOOD", "BAD", "but", "Don't", "report", "A", "results!", "VERY", "!!"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 14))) for _ in range(150)] + [None, "", "GOOD", "good! but BAD!!!!!!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    lexicon = spark.createDataFrame([(t, k, w) for t, (k, w) in LEXICON.items()], "token string, kind string, weight double")
    for row in valence_scores(docs, lexicon, "id").collect():
        want = score(texts[row.id])
        assert [row.neg, row.neu, row.pos] == pytest.approx(want[:3], abs=6e-4), texts[row.id]
        assert row.compound == pytest.approx(want[3], abs=6e-5), texts[row.id]
