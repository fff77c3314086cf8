"""Spelling variants, benchmark contamination, collocations and long texts, against plain Python by brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from marketmood.llm import contamination, lines, phrases, queries, spelling
from marketmood.llm.bitslices import one_edit_apart


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def edits(word, letters):
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts[:-1]} | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in letters}
            | {word[:i] + c + word[i:] for i in cuts for c in letters}) - {word}


def brute_variants(counts, shortest=7, least=2, ratio=10):
    known = {w: n for w, n in counts.items() if w is not None and len(w) >= shortest and n >= least}
    letters = set("".join(known))
    form, out = {}, {}
    for w, n in known.items():
        near = [(-known[v], v) for v in edits(w, letters) if v in known]
        best = min(near, default=(0, None))
        form[w] = best[1] if near and -best[0] >= ratio * n else None
        out[w] = [form[w], w, n, len(near), known.get(form[w])]
    for w in out:
        while form[out[w][1]]:
            out[w][1] = form[out[w][1]]
    return {w: tuple(v) for w, v in out.items()}


def made_up_words(seed, n=300):
    rng = np.random.default_rng(seed)
    words = {}
    for _ in range(n):
        word = "".join(rng.choice(list("abcé🎉"), rng.integers(7, 12)))
        words[word] = int(rng.integers(2, 4000))
        for _ in range(3):
            place = rng.integers(0, len(word))
            words.setdefault(word[:place] + str(rng.choice(["", "b", "xc", "a"])) + word[place + 1:], int(rng.integers(1, 40)))
    return words


def test_variants_equal_brute_force(spark):
    words = {**made_up_words(1), "aaaaaaa": 5000, "aaaaaaaa": 400, "aaaaaaaaa": 30, "aaaaaaaab": 2, "short": 900, "x" * 3000: 50, "x" * 2999: 2}
    rows = [(w, n) for w, n in words.items()] + [("aaaaaaa", 7), (None, 5), ("", 5)]
    words["aaaaaaa"] += 7
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()}
    assert got == brute_variants(words)
    assert got["aaaaaaaab"][:2] == ("aaaaaaaa", "aaaaaaa")
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_index_finds_all_single_edits_in_large_groups():
    words = sorted(made_up_words(2, 120))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    group = np.repeat([0, 1], [150, len(words) - 150])
    got = Counter((int(i), int(j)) for a, b in one_edit_apart(letters, np.array([len(w) for w in words]), group) for i, j in zip(a, b))
    known = set("".join(words))
    want = {(i, j) for i, w in enumerate(words) for j, v in enumerate(words) if group[i] == group[j] and v in edits(w, known)}
    assert set(got) == want and set(got.values()) == {1}


ITEM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_hits(docs, items, width=10):
    windows = defaultdict(set)
    for key, text in items:
        words = ITEM_WORDS.findall(lower(text))
        for i in range(len(words) - min(width, len(words)) + 1 if words else 0):
            windows[tuple(words[i:i + width])].add(key)
    for text in docs:
        words = ITEM_WORDS.findall(lower(text))
        hit, found = set(), set()
        for i in range(len(words)):
            for size in range(1, width + 1):
                if i + size <= len(words) and tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        yield len(words), len(hit), sorted(str(k) for k in found if k is not None)


def test_contamination_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    text = [" ".join(rng.choice(["the", "of", "Übung", "x1", "中文", "end."], 60)) for _ in range(12)]
    items = [(i, t[:150]) for i, t in enumerate(text[:6])] + [(2, text[7]), (3, text[3]), (50, "x1 x1 x1"), (None, "of, the END x1"), (51, None), (52, "?!"), (53, "")]
    docs = [*text, None, "", "of", "a " * 30000 + text[1], text[0] * 3, "x1 x1 of the end x1", text[2], text[2]]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(docs)], "doc_id bigint, text string, window string, id int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.row.doc_id: r for r in contamination.find_items(table, bench).collect()}
    for i, (n_words, n_hit, found) in enumerate(brute_hits(docs, items)):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (n_words, n_hit, found), i
        assert sum(s["size"] for s in got[i].spans) == n_hit
    assert contamination.find_items(table, bench.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.find_items(table.limit(0), bench).count() == 0


def brute_phrases(docs, longest=4, least=30, absorbed=80):
    counts, total = defaultdict(Counter), Counter()
    for language, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[language or "und"] += len(words)
            counts[language or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for language, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            around = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < absorbed * a for b in around):
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                yield language, " ".join(p), a, left, right, total[language], score


@pytest.mark.parametrize("shard_bytes", [phrases.SHARD_BYTES, 2000])
def test_phrases_equal_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    rng = np.random.default_rng(5)
    words = ["New", "york", "the", "of", "Ä", "end.", "x y", "\x1f", "new york"]
    docs = [(["en", "de", None][i % 3], " ".join(rng.choice(words, 80, p=[.2, .2, .2, .1, .1, .05, .05, .05, .05]))) for i in range(60)]
    docs += [("en", None), ("en", ""), ("fr", " \t"), ("en", "a a a a a, b"), *[("en", "alone again naturally yours")] * 40]
    table = spark.createDataFrame(docs, "lang string, text string")
    got = [tuple(r) for r in phrases.collocations(table).collect()]
    assert sorted(got) == sorted(brute_phrases(docs))
    assert phrases.collocations(table.limit(0)).count() == 0


def test_reports_carry_digests_and_ranks(spark, tmp_path):
    text = "one two three four five six seven eight nine ten"
    docs = [(i, f"{text} eleven {i}", "en") for i in range(35)] + [(99, None, None)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, text), (9, text.upper())], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in queries.contaminated_documents(spark, str(tmp_path)).collect()}
    # SHA-256 of "10,9" and of the empty string.
    assert rows[0] == (12, 10, 2, sha256(b"10,9").hexdigest(), True)
    assert rows[99] == (0, 0, 0, sha256(b"").hexdigest(), False)
    top = queries.top_phrases(spark, str(tmp_path)).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert top[0].phrase == "eight nine ten eleven" and top[0].score == 1000000


def test_lines_of_a_very_long_text(spark):
    long = "\n".join(f"line {i % 100_000}" for i in range(100_050))
    docs = spark.createDataFrame([(1, long, len(long)), (2, "line 7\nline 8\nline 9", 20)], "doc_id bigint, text string, n_chars bigint")
    got = {r.row.doc_id: (r.n_lines, r.n_removed) for r in lines.remove_repeated_lines(docs).collect()}
    assert got == {1: (100_050, 50), 2: (3, 3)}
