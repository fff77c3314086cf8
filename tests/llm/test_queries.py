"""The corpus jobs over small tables made up for the tests, against plain Python, and the pipeline stage by stage."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from marketmood.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def texts() -> list[str | None]:
    rng = np.random.default_rng(8)
    base = [" ".join(f"w{i}" for i in rng.integers(0, 500, rng.integers(40, 90))) for _ in range(40)]
    copies = [base[0], base[0], base[1].upper(), base[2] + "\n" + base[3], base[2] + " " + base[4]]
    lines = "first line\nsecond line\nthird line\n"
    return [*base, *copies, None, "", " \n ", "one", lines + "end", "start\n" + lines, "\n".join(base) * 30]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int").write.parquet(f"{root}/labels.parquet")
    rng = np.random.default_rng(9)
    x = rng.normal(size=(150, 16))
    x[100:110] = x[:10] * 2
    vectors = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))] + [(200, None)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root


def rows_of(job, spark, tables, key="doc_id"):
    rows = job(spark, tables).collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_mix(spark, tables):
    got = rows_of(queries.mix_documents, spark, tables)
    sizes = {i: len(WORDS.findall(t or "")) for i, t in enumerate(texts())}
    assert {i: r["size"] for i, r in got.items()} == sizes
    of_source = Counter()
    for i, n in sizes.items():
        of_source[i % 3] += n
    assert all(r.source_size == of_source[i % 3] and r.taken % max(1, sizes[i]) == 0 and r.taken <= 3 * sizes[i]
               for i, r in got.items())
    assert sum(got[i].target for i in range(3)) == pytest.approx(sum(sizes.values()))


def test_fingerprints_and_groups(spark, tables):
    def fingerprint(text):
        found = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts()]
    group = list(range(len(prints)))
    for _ in prints:  # the smallest id spreads along the links
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = rows_of(queries.near_duplicate_documents, spark, tables)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_passages(spark, tables):
    split = [WORDS.findall(t or "") for t in texts()]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    got = rows_of(queries.dedup_passages, spark, tables)
    for doc, w in enumerate(split):
        gone = {j for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for j in range(s, s + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert tuple(got[doc])[1:4] == (len(w), len(gone), sha(kept))


def test_vectors(spark, tables):
    x = np.array([r.embedding for r in spark.read.parquet(f"{tables}/embeddings.parquet").where("vec_id < 150").orderBy("vec_id").collect()])
    whole = np.floor(256 * x).astype(int)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.search_vectors(spark, tables).collect()}
    assert got == {(q, rank): (i, -s) for q in (0, 50, 100) for rank, (s, i) in enumerate(
        sorted((-int(whole[q] @ whole[i]), i) for i in range(150) if i != q)[:5], 1)}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    linked = rows_of(queries.near_duplicate_vectors, spark, tables, "vec_id")
    assert [linked[i].n_links for i in range(150)] == (near.sum(1) - 1).tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in linked.values())
    assert not linked[100].kept and linked[100].component_id == 0 and linked[200].kept


def test_learnt_scores(spark, tables):
    scored = rows_of(queries.score_document_quality, spark, tables)
    named = rows_of(queries.identify_document_languages, spark, tables)
    assert set(scored) == set(named) == set(range(len(texts())))
    for i, text in enumerate(texts()):
        fold = zlib.crc32(str(i).encode())
        assert scored[i].held_out == (fold % 3 == 1) and named[i].held_out == (fold % 4 == 2)
        assert 0 <= scored[i].score <= 1 and scored[i].predicted == (scored[i].score >= 0.5)
        assert (named[i].lang_pred == "und") == (not re.search("[A-Za-z]", text or ""))
        assert named[i].lang_pred in ("en", "de", "und") and 0 <= named[i].score <= 1


def test_tokens(spark, tables, tokenizer_file):
    tokenizer = queries.words.load(open(tokenizer_file, "rb").read())
    encoded, counted = rows_of(queries.encode_documents, spark, tables), rows_of(queries.count_document_tokens, spark, tables)
    for i, text in enumerate(texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert tuple(encoded[i])[1:4] == (len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))
        assert tuple(counted[i])[1:4] == (len((text or "").encode()), len(ids), len(ids) > 2048)


def test_pipeline_stages(spark, tables, tokenizer_file):
    docs = queries.documents(spark, tables)
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, tables).checkpoint()
        sizes.append(docs.count())
        if name != "encode":
            assert docs.columns == columns
        # Only the mix repeats documents, and no stage invents one.
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        assert stage(spark, before.limit(0), tables).count() == 0
    # Texts without letters go first: null, empty and blank.
    assert sizes[1] == sizes[0] - 3 and sizes[3] < sizes[2] and sizes[5] == sizes[4]
