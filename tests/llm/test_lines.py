"""Repeated lines against plain Python, long texts included."""

from __future__ import annotations

import random

from marketmood.llm.lines import remove_repeated_lines


def by_hand(texts: dict[int, str | None], width: int = 3) -> dict[int, tuple]:
    """Kept text, lines and removed lines per document, read in the order of their ids."""
    seen, result = set(), {}
    for key, text in sorted(texts.items()):
        if text is None:
            result[key] = (None, 0, 0)
            continue
        lines, gone = text.split("\n"), set()
        for at in range(len(lines) - width + 1):
            window = tuple(lines[at:at + width])
            if any(line.strip() for line in window):
                if window in seen:
                    gone.update(range(at, at + width))
                seen.add(window)
        result[key] = ("\n".join(line for i, line in enumerate(lines) if i not in gone), len(lines), len(gone))
    return result


def check(spark, texts: dict[int, str | None]) -> None:
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.row.doc_id: (r.kept, r.n_lines, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert got == by_hand(texts)


def test_random_lines_match_plain_python(spark):
    rng = random.Random(4)
    texts = {i: "\n".join(rng.choice(["", " ", "a", "b", "c", "d e"]) for _ in range(rng.randrange(12))) for i in range(150)}
    check(spark, texts | {200: None, 201: "", 202: "é\nÿ\n"})


def test_one_text_of_very_many_lines(spark):
    long = "\n".join(f"line {i % 150_000}" for i in range(200_000))
    check(spark, {1: long, 2: "before\nline 7\nline 8\nline 9\nafter", 3: "short"})
