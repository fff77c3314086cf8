"""The corpus operators on small made-up rows, against plain Python that does the same by brute force."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketmood.llm import contamination, language, lines, mixing, passages, quality, simhash, tokens, topk, vectors, words
from marketmood.llm.common import in_blocks
from marketmood.llm.components import connected_components
from marketmood.llm.gray_index import GrayIndex

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, key int, block string"


def made_up(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{i}" for i in rng.integers(0, vocabulary, rng.integers(40, 120))) for _ in range(n)]


def documents(spark, texts, sources=("a", "b", None), langs=(None,)):
    """Documents whose extra columns carry names that the operators use themselves."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = made_up(1, 30)
    return [None, "", " \n\t", "one", *base, *base[:5], base[0] + " more", "x " * 3000, base[3].upper(),
            "a b \u0085c <|endoftext|>d", "don't 12345 ÀÉ 🎉🎉 中文。"]


def test_empty_tables_give_empty_results(spark, tmp_path, tokenizer_file):
    docs = documents(spark, ["x"]).where("doc_id < 0")
    assert mixing.mix_sources(docs).count() == 0
    assert lines.without_repeated_lines(docs).count() == 0
    assert simhash.first_of_each_group(docs).count() == 0
    assert passages.remove_passages(docs).count() == 0
    assert language.in_known_languages(docs).count() == 0
    assert words.encode(docs, tokenizer_file).count() == 0
    assert tokens.count_tokens(docs, tokenizer_file, str(tmp_path / "cache")).count() == 0
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vectors.near_vectors(none).count() == 0
    assert topk.top_k(none, none).count() == 0


def test_columns_that_are_never_null_are_carried(spark, tokenizer_file):
    docs = documents(spark, ["one two", None]).withColumns(
        {"fixed": F.lit(1), "tags": F.array(F.lit("a")), "facts": F.create_map(F.lit("k"), F.struct(F.lit(2).alias("v")))})
    want = sorted(docs.collect(), key=lambda r: r.doc_id)
    for done in (words.encode(docs, tokenizer_file), passages.remove_passages(docs), contamination.find_items(
            docs, spark.createDataFrame([("i", "one two")], "item_id string, text string"))):
        assert sorted(done.select("row.*").collect(), key=lambda r: r.doc_id) == want


def test_targets_share_all_words_and_stop_at_the_cap(spark):
    sizes = {"a": 10, "b": 1000, "c": 40, None: 5}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    # Weights 1, 2, 3, 1: a, c and the null source stop at three times their size.
    assert got == pytest.approx({"a": 30, "b": 1055 - 30 - 120 - 15, "c": 120, None: 15})


def test_mix_comes_near_its_targets_and_repeats(spark, odd_texts):
    docs = documents(spark, odd_texts * 4)
    rows = mixing.copies_in_mix(docs).collect()
    assert len(rows) == len(odd_texts) * 4
    assert all(r["size"] == len(WORDS.findall(r["row"]["text"] or "")) and 0 <= r["copies"] <= 3 for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["row"]["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - own[0]["target"]) <= max(r["size"] for r in own)
    again = mixing.copies_in_mix(docs).collect()
    assert Counter((r["row"]["doc_id"], r["copies"]) for r in rows) == Counter((r["row"]["doc_id"], r["copies"]) for r in again)
    assert mixing.mix_sources(docs).columns == docs.columns


def test_later_occurrences_of_three_lines_go(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", None, "", "\n\n\n\n", "p\nq\nr\np\nq\nr", "a\nb\nc\nd"]
    got = {r.row.doc_id: (r.kept, r.n_lines, r.n_removed) for r in lines.remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: ("a\nb\nc\nd", 4, 0), 1: ("x\ny", 6, 4), 2: ("a\nb", 2, 0), 3: (None, 0, 0), 4: ("", 1, 0),
                   5: ("\n\n\n\n", 5, 0), 6: ("p\nq\nr", 6, 3), 7: ("", 4, 4)}
    assert {r.doc_id for r in lines.without_repeated_lines(documents(spark, texts)).collect()} == set(range(7))


def test_fingerprints_follow_their_definition():
    for text in ["", "one", "One two", "bÄ c d e " * 30]:
        found = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want


def test_gray_index_finds_every_pair():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *[base ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)) for _ in range(4)]]))
    index = GrayIndex(values)
    got = {(int(a), int(b)) for i, j in index.pairs_within(3) for a, b in zip(i, j)}
    near = np.bitwise_count(index.values[:, None] ^ index.values[None]) <= 3
    assert got == set(zip(*map(lambda x: x.tolist(), np.nonzero(np.triu(near, 1)))))


def test_links_connect_everything_within_three_bits(spark):
    rng = np.random.default_rng(3)
    values = {0, (1 << 64) - 1}
    for start in rng.integers(0, 1 << 63, 40, dtype=np.uint64):
        for _ in range(6):  # chains of steps of up to three bits
            start = int(start) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, 3).tolist()))
            values.add(start)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    found = connected_components(simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")))
    root = {r.node: r.root for r in found.collect()}
    want = {v: v for v in signed}
    for a, b in itertools.combinations(sorted(signed), 2):
        if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3 and want[a] != want[b]:
            low, high = sorted((want[a], want[b]))
            want = {v: low if r == high else r for v, r in want.items()}
    assert {v: root.get(v, v) for v in signed} == want


def test_one_document_of_each_group_stays(spark, odd_texts):
    docs = documents(spark, odd_texts)
    kept = {r.doc_id for r in simhash.first_of_each_group(docs.union(docs.where("doc_id = 9"))).collect()}
    groups = {r.component for r in simhash.near_duplicates(docs).collect()}
    assert kept == groups and 0 in kept and not {1, 2} & kept


def test_unrelated_texts_stay_whatever_their_keys(spark):
    texts = made_up(6, 12)
    keys = [None] * 6 + [1, 1, 1, 2, 2, 3]
    rows = [*zip(keys, texts), (None, texts[0]), (None, texts[11]), (7, texts[1]), (1, texts[6])]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    # A copy with a key stands for the one without.
    assert Counter(map(tuple, kept)) == Counter(zip([None, 7, *keys[2:]], texts))


@pytest.mark.parametrize("block", [1 << 12, 40])
def test_top_k_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "SMALLEST", block)
    rng = np.random.default_rng(2)
    x = rng.normal(0, 0.2, (300, 12)).astype(np.float32)
    x[10:20] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [float("nan")] * 12), (1000, [None] * 12), (1050, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table.where("vec_id % 50 = 0"), table).collect()}
    whole = np.floor(256 * x.astype(float)).astype(int)
    want = {}
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 64))
    x = np.concatenate([x, x[:60] + rng.normal(0, 0.2, (60, 64)), x[:20], x[:10] * 3, np.zeros((1, 64))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("inf")] * 64)]
    got = {r.vec_id: (r.n_links, r.component) for r in
           vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    unit = x[:-1].astype(float) / np.linalg.norm(x[:-1].astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [got[i][0] for i in range(len(unit))] == (near.sum(1) - 1).tolist()
    assert [got[i][1] for i in range(len(unit))] == [int(np.flatnonzero(row)[0]) for row in np.linalg.matrix_power(near.astype(float), 4) > 0]
    assert got[len(unit)] == (0, len(unit)) and got[900] == (0, 900) and got[901] == (0, 901)


def check_passages(spark, texts):
    split = [WORDS.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = {}
    for i, w in enumerate(split):
        gone = {j for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for j in range(s, s + 35)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r.row.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_passages(documents(spark, texts)).collect()}
    assert got == want


def test_repeated_passages_match_brute_force(spark, odd_texts):
    shared = " ".join(made_up(9, 1)[0].split()[:36])
    check_passages(spark, [*odd_texts, f"start {shared} end", f"other\n{shared}", " ".join(shared.split()[:34])])


def test_a_passage_in_most_texts_fills_no_task(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(passages, "TREE_WORDS", 400)
    shared = " ".join(made_up(9, 1)[0].split()[:40])
    texts = [*odd_texts, *[f"{t} {shared} {t[::-1]}" for t in made_up(10, 60)]]
    check_passages(spark, texts)
    blocks = in_blocks(documents(spark, texts).select("text").na.fill("").repartition(6), "text")
    sent = passages.handed_out(blocks, 3).groupBy("anchor").agg(F.sum(F.size("words")).alias("n"), F.count("*").alias("rows"))
    assert sent.agg(F.max("n")).first()[0] <= 400
    # A block names a run once, however often it holds it.
    assert sent.where("n IS NULL").agg(F.max("rows")).first()[0] == blocks.count()


def test_encoding_and_counts_match_the_library(spark, tmp_path, tokenizer_file, odd_texts):
    tokenizer = words.load(open(tokenizer_file, "rb").read())
    docs = documents(spark, odd_texts)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(odd_texts)}
    encoded = words.encode(docs, tokenizer_file, decoded=True)
    for r in words.decode(encoded, tokenizer_file, decoded="again").collect():
        assert r.ids == want[r.row.doc_id]
        assert r.decoded == r.again == tokenizer.decode(r.ids, skip_special_tokens=False)
    for _ in range(2):  # the second time from the cache
        counted = tokens.count_tokens(docs, tokenizer_file, str(tmp_path / "cache"), normalise=tokens.spaces_do_not_count)
        got = {r.row.doc_id: (r.n_bytes, r.n_tokens) for r in counted.collect()}
        assert got == {i: (len((t or "").encode()), len(want[i])) for i, t in enumerate(odd_texts)}
    assert spark.read.parquet(str(tmp_path / "cache")).count() == len({" ".join(WORDS.findall(t or "")) for t in odd_texts})


def test_networks_learn_what_tells_texts_apart(spark):
    # Made-up languages and junk: syllables and symbols of their own.
    rng = np.random.default_rng(5)
    speak = lambda parts, n: " ".join("".join(rng.choice(parts, 3)) for _ in range(n))
    texts = [speak(["th", "er", "on"] if i % 2 else ["ção", "os", "lha"], 20 + i) for i in range(120)]
    docs = documents(spark, [*texts, None, "123 !!"], langs=("pt", "en"))
    named = language.identify(docs, docs.where("doc_id < 80")).collect()
    right = [r.language == ("en" if r.row.doc_id % 2 else "pt") for r in named if 80 <= r.row.doc_id < 120]
    assert np.mean(right) >= 0.95
    assert {r.language for r in named if r.row.doc_id >= 120} == {"und"}
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, quality int")
    scored = quality.score_quality(docs, labels).collect()
    assert np.mean([(r.score >= 0.5) == r.row.doc_id % 2 for r in scored if 80 <= r.row.doc_id < 120]) >= 0.95
    assert len(scored) == 122 and all(0 <= r.score <= 1 and not math.isnan(r.score) for r in scored)
