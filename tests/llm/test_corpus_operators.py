"""The corpus operators on small invented rows, against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from meteoframe.llm import byte_pairs, fingerprints, licenses, near_duplicates, nearest_vectors, packing
from meteoframe.llm import queries, repeated_passages, toxicity, url_rules, web_archives
from meteoframe.llm.ordering import next_in_circle, with_running_total
from meteoframe.session import scratch_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents with copies, shared passages, repeats and odd cases."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=45))
    texts += [t[:200] + " " + passage + "\n" + t[200:] for t in texts[:8]]
    for t in texts[10:16]:
        changed = t.split(" ")
        changed[len(changed) // 2] = "changed"
        texts += [" ".join(changed), t.upper(), t]
    texts += [None, "", "  \n\t ", "one", "One", "two words", "x " * 90, "é世界 " * 30, "z" * 3000, "a\x1c b c  d   e \n f"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # `source`, `part`, `score` and `word` are names that operators use themselves.
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, -i, 0.5, "w") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part int, score double, word string").repartition(3)


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_pairs.read_ranks()


def reference_encoding(ranks: bytes) -> tiktoken.Encoding:
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("reference", pat_str=pattern, mergeable_ranks=byte_pairs.vocabulary(ranks).ranks, special_tokens={})


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts, ranks):
    encoded = byte_pairs.encode_texts(docs, ranks)
    assert encoded.columns == [*docs.columns, "ids"]
    got = {r.doc_id: r for r in byte_pairs.decode_ids(encoded, ranks).collect()}
    reference = reference_encoding(ranks)
    for i, t in texts:
        assert got[i].ids == reference.encode_ordinary(t or "")
        assert bytes(got[i].decoded) == (t or "").encode()


@pytest.mark.parametrize("text", ["  a", "a  ", "a \n\n b", " \n ", "it's 's  're", "aaaaaaa" * 90, "=" * 501, " " * 77, "\x85 \x85 a", "a\x1c \x1c b"])
def test_encoding_of_white_space_and_runs(text, ranks):
    ids, lengths = byte_pairs.vocabulary(ranks).word_ids([text])
    assert ids.tolist() == reference_encoding(ranks).encode_ordinary(text) and lengths.tolist() == [len(ids)]


def test_forgetting_words_changes_no_result(texts, ranks):
    small = byte_pairs.WordIds(byte_pairs.vocabulary(ranks).encode, max_words=20)
    reference = reference_encoding(ranks)
    for _, t in texts:
        assert small([t or ""])[0].tolist() == reference.encode_ordinary(t or "")


def test_encoding_of_words_with_many_merges(ranks):
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for letters in ("ab", "the", "ing ", "=-", "é世a", "AaBb'sS ") for _ in range(300)]
    ids, lengths = byte_pairs.vocabulary(ranks).word_ids(words)
    expected = reference_encoding(ranks).encode_ordinary_batch(words)
    assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


def test_words_of_the_last_texts_are_not_encoded_again(ranks):
    encoded = []

    def encode(words):
        encoded.extend(words)
        return byte_pairs.vocabulary(ranks).encode(words)

    memory = byte_pairs.WordIds(encode, max_words=10)
    for i in range(40):
        memory(["start " + " ".join(f"word{n}" for n in range(4 * i, 4 * i + 8))])
    assert len(encoded) == len(set(encoded))


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, t in texts:
        words, removed = WORDS.findall(t or ""), set()
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                removed.update(range(s, s + 20))
            seen.add(window)
        expected[i] = (len(words), len(removed), [w for n, w in enumerate(words) if n not in removed])
    result = repeated_passages.remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "n_words", "n_removed"]
    rows = result.collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORDS.findall(r.text)) for r in rows} == expected
    assert all(r.text == (dict(texts)[r.doc_id] or "") for r in rows if not r.n_removed)
    assert any(v[1] for v in expected.values())


def groups_by_brute_force(texts):
    sets, group = {}, {i: i for i, _ in texts}
    for i, t in texts:
        words = WORDS.findall((t or "").encode().lower().decode())
        sets[i] = {tuple(words[s:s + 5]) for s in range(max(len(words) - 4, 1))} if words else set()
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def groups_found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}


def test_near_duplicates_equal_brute_force(docs, texts):
    assert groups_found(docs) == groups_by_brute_force(texts)


def test_copies_around_the_threshold_equal_brute_force(spark):
    rng = random.Random(11)
    original = [f"w{rng.randrange(500)}" for _ in range(90)]
    texts = [" ".join(original)]
    for _ in range(160):  # made-up copies of the original and of its copies, changed, cut or lengthened
        copy = (original if rng.random() < 0.6 else rng.choice(texts).split())[rng.choice([0, 0, 0, 12]):]
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(500)}"
        texts.append(" ".join(copy + [f"y{rng.randrange(500)}" for _ in range(rng.choice([0, 0, 9]))]))
    texts = list(enumerate(texts))
    expected = groups_by_brute_force(texts)
    assert 5 < len({component for _, component in expected.values()}) < 150
    assert groups_found(spark.createDataFrame(texts, "doc_id long, text string")) == expected


def test_signature_batches_keep_similar_sets():
    assert near_duplicates.fewest_matches(16, 0.75, 1e-4) < near_duplicates.fewest_matches(96, 0.75, 1e-4) < 72
    same = np.ones((3, 96), dtype=np.uint32)
    other = same.copy()
    other[1] = 0
    assert near_duplicates.likely(same, other, 0.75, 1e-4).tolist() == [0, 2]


def test_packing_places_every_token_once(docs, texts, ranks):
    reference, pieces, sequences = reference_encoding(ranks), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, ranks).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts:
        joined = [x for r in sorted(pieces[i], key=lambda r: r.start) for x in r.ids]
        assert joined == reference.encode_ordinary(t or "") + [1] and pieces[i][0].doc_tokens == len(joined)
    for n, held in sequences.items():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at == packing.SEQUENCE or n == max(sequences)


def test_packing_keeps_target_proportions(spark):
    rows = spark.range(3000).selectExpr("id AS row", "if(id % 3 = 0, 'a', 'b') AS source", "500 AS n").withColumn("n", F.col("n").cast("long"))
    placed = packing.placed(rows, {"a": 1.0, "b": 1.0}).join(rows, "row")
    half = placed.where("sequence_id < 400").groupBy("source").agg(F.sum("length").alias("n")).collect()
    shares = {r.source: r.n for r in half}
    assert abs(shares["a"] / sum(shares.values()) - 0.5) < 0.02


def test_nearest_vectors_find_the_true_ones(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, size=(1500, 1))
    v[200:260] = v[200]  # ties
    odd = [(9001, None), (9002, [0.0] * 12), (9003, [None] + [1.0] * 11), (9004, [float("nan")] * 12), (9005, [float("inf")] * 12)]
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0 OR vec_id > 9000"), k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    found = 0
    for q in range(0, 1500, 20):
        scores = v @ v[q]
        scores[q] = -np.inf
        found += len({i for i, _ in got[q]} & set(np.argsort(-scores, kind="stable")[:10].tolist()))
        assert len(got[q]) == 10 and np.allclose([s for _, s in got[q]], [scores[i] for i, _ in got[q]])
    assert set(got) == set(range(0, 1500, 20)) and found / (10 * len(got)) >= 0.9
    ties = [i for i, _ in got[200] if 200 <= i < 260]
    assert ties and ties == list(range(201, 201 + len(ties)))


def test_nearest_vectors_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LIST_SIZE", 8)
    v = np.random.default_rng(4).normal(size=(4000, 24))
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    rows = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 40 = 0"), k=10).collect()
    scores = v @ v[::40].T
    scores[np.arange(0, 4000, 40), np.arange(100)] = -np.inf
    true = {(40 * q, int(i)) for q in range(100) for i in np.argsort(-scores[:, q])[:10]}
    assert len(true & {(r.query_id, r.vec_id) for r in rows}) / len(true) >= 0.9


def test_no_nearest_vector_is_missed_without_clusters(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LIST_SIZE", 4)
    rng = np.random.default_rng(6)
    v = rng.normal(size=(3000, 48)) * rng.lognormal(sigma=0.4, size=(3000, 1))
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    rows = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=20).collect()
    scores = v @ v[::50].T
    scores[np.arange(0, 3000, 50), np.arange(60)] = -np.inf
    assert {(r.query_id, r["rank"], r.vec_id) for r in rows} == {
        (50 * q, rank, int(i)) for q in range(60) for rank, i in enumerate(np.argsort(-scores[:, q])[:20], 1)}


def test_repeated_rows_are_handed_on_in_small_batches():
    batch = pa.record_batch({"id": [1, 2], "v": [[1.0], [2.0]]})
    rows = np.repeat([0, 1], 5000)
    parts = list(nearest_vectors._taken(batch, rows, list=np.arange(10_000)))
    assert max(p.num_rows for p in parts) <= 1024
    assert [i for p in parts for i in p.column("id").to_pylist()] == [1] * 5000 + [2] * 5000


def test_crowded_lists_are_split_by_members_and_queries(spark):
    rows = lambda n, least: spark.range(n).selectExpr("if(id % 10 = 0, 1, 0) AS list", f"id + {least} AS id", "array(1D) AS v")
    members, reads = nearest_vectors.in_groups(rows(3000, 0), rows(12_000, 5000), "test-parts")
    group = ["list", "part", "query_part"]
    sizes = members.groupBy(group).count().join(reads.groupBy(group).agg(F.count("*").alias("queries")), group).collect()
    assert max(r["count"] for r in sizes) < 1.2 * nearest_vectors.GROUP_MEMBERS
    assert max(r.queries for r in sizes) < 1.2 * nearest_vectors.GROUP_QUERIES
    assert sum(r["count"] * r.queries for r in sizes) == 2700 * 10_800 + 300 * 1200


def test_urls_get_the_longest_rule(spark):
    urls = {"https://A.Example.NET/de/1?q": ("a.example.net", "/de/1", "net/", "block"), "http://example.net/en/x#t": ("example.net", "/en/x", "example.net/en/", "allow"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
            "http://www.cheap-pills.org/a": ("www.cheap-pills.org", "/a", None, "block"), "http://cheap-pills.org/fr/": ("cheap-pills.org", "/fr/", "org/fr/", "allow"),
            "http://a.net": ("a.net", "", None, "allow"), "net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    sites = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    rules = url_rules.site_rules(spark, sites).unionByName(url_rules.host_word_rules(spark, url_rules.SPAM_HOST_WORDS))
    pages = spark.createDataFrame([(u, "kept") for u in urls] * 2, "url string, token string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] and r.token == "kept" for r in rows)


def test_archives_round_trip(spark):
    payloads = ["<p>one</p>", None, "", "<p>one</p>", "x" * 5000, "WARC/1.1\r\nWARC-Type: trap\r\n\r\n" * 9, "é\r\n\r\n0\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"urn:p:{i}", f"http://a/ {i}\r\n" if i else None, p) for i, p in enumerate(payloads)],
                                  "id long, record_uri string, url string, payload string")
    path = scratch_path(spark, "test-archives")
    web_archives.write_archives(pages.repartition(3), path, chunk_bytes=7, segment_bytes=300)
    got = {int(r.record_uri[6:]): r for r in web_archives.read_pages(spark, path).collect()}
    assert sorted(got) == list(range(len(payloads))) and all(r.intact for r in got.values())
    assert {i: r.refers_to for i, r in got.items() if r.type == "revisit"} == {0: "urn:p:3", 1: "urn:p:2"}
    for i, r in got.items():
        assert r.digest == web_archives.payload_digest((payloads[i] or "").encode())
        assert r.type == "revisit" or bytes(r.payload) == (payloads[i] or "").encode()


def test_licenses_are_found_with_small_changes(spark):
    filler = " ".join(f"word{i}" for i in range(60))
    gpl = licenses.NOTICES[5][1]
    rows = [(1, f"{filler} released UNDER the mit license! {filler}"), (2, gpl), (3, filler), (4, None), (5, "short"), (6, ""),
            (7, f"{filler} {gpl.replace('version', 'Version')} {filler}"), (8, "licensed under the apache tree, version 9")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.notices(spark, licenses.NOTICES))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (2, "GPL-3.0"), (7, "GPL-3.0")}


def test_short_notices_and_source_file_tags_are_found(spark):
    texts = {"// SPDX-License-Identifier: GPL-2.0-or-later\n#include <stdio.h>": "GPL-2.0", "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
             "The code is licensed under the MIT License (see below).": "MIT", "This tool is licensed under the GPL v3.": "GPL-3.0",
             "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/": "Apache-2.0",
             "We are licensed under the state law": None, "an SPDX license identifier goes here": None}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.notices(spark, licenses.NOTICES)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, x) for i, x in enumerate(texts.values()) if x]


def test_related_licenses_are_told_apart(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
              "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = {license: notice for license, notice, _ in licenses.NOTICES if license.startswith("BSD")}
    texts = {header.format("program", "", "2"): "GPL-2.0", header.format("program", "", "3"): "GPL-3.0", header.format("program", "", "1"): None,
             header.format("library", "Lesser ", "2.1"): "LGPL-2.1", header.format("library", "Lesser ", "3"): "LGPL-3.0",
             header.format("program", "Affero ", "3"): "AGPL-3.0", "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
             bsd["BSD-2-Clause"]: "BSD-2-Clause", bsd["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor"): "BSD-3-Clause",
             "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0"}
    texts |= {notice: license for license, notice, _ in licenses.NOTICES}
    docs = spark.createDataFrame([(i, f"Some words before it. {t}. And some words after it.") for i, t in enumerate(texts)], "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.notices(spark, licenses.NOTICES)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, x) for i, x in enumerate(texts.values()) if x]


def test_fingerprints_see_order_and_edits(spark):
    words = [f"w{i}" for i in range(300)]
    rows = {"same": words, "edited": words[:150] + ["new"] + words[151:], "half": words[:150] + [f"v{i}" for i in range(150)],
            "swapped": words[150:] + words[:150], "other": [f"u{i}" for i in range(300)]}
    df = spark.createDataFrame([(k, " ".join(words), " ".join(w)) for k, w in rows.items()], "name string, a string, b string")
    like = {r.name: r.x for r in df.select("name", fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("x")).collect()}
    assert like["same"] == 1 and like["edited"] > 0.8 > like["half"] > like["other"] == 0 and like["swapped"] < like["edited"]
    odd = spark.createDataFrame([(None,), ("",), (" ",), ("one",), ("a b " * 4000,)], "t string").select(F.size(fingerprints.fingerprint(F.col("t")))).collect()
    assert [r[0] for r in odd][:4] == [0, 0, 0, 1] and odd[4][0] > 30


def test_toxicity_learns_words_and_stems(spark):
    rng = random.Random(1)
    def text(toxic: bool) -> str:
        words = [f"w{rng.randint(0, 300)}" for _ in range(40)]
        return " ".join(words + [f"grumb{rng.choice('abcdefgh')}x" for _ in range(3)] * toxic)  # a made-up insult
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows + [(None, "x", 1), (700, None, 0), (701, "y", None)], "doc_id long, text string, toxic int")
    examples = toxicity.fit_examples(labelled.where("doc_id < 400 OR doc_id IS NULL OR doc_id >= 700"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(labelled.where("doc_id >= 400"), examples).collect()}
    assert all((scored[i].score >= 0.7) == bool(y) for i, _, y in rows[400:]) and scored[700].score < 0.1 and scored[400].evidence
    best, cosines = examples.nearest(toxicity.terms_of("grumbax grumbbx"), 5)
    assert len(best) == 5 and list(cosines) == sorted(cosines, reverse=True)
    nothing = toxicity.fit_examples(labelled.where("false"))
    assert {r.score for r in toxicity.score_toxicity(labelled.limit(5), nothing).collect()} == {0.5}


def test_toxicity_weighs_terms_by_frequency():
    # Made-up terms: the examples differ only in how often they have each.
    examples = toxicity.Examples.build({"ab": 1.0, "cd": 1.0}, [1, 2], [1, 0], [["ab"] * 5 + ["cd"], ["ab"] + ["cd"] * 5])
    for text, key in (("ab ab ab cd", 1), ("ab cd cd cd", 2)):
        best, cosines = examples.nearest(toxicity.terms_of(text), 2)
        assert examples.keys[best[0]] == key and cosines[0] > cosines[1]


def test_toxicity_learns_long_stems_that_start_like_clean_words(spark):
    rng = random.Random(2)
    ending = lambda: "".join(rng.choices("abcdefgh", k=4))
    def text(toxic: bool) -> str:
        words = [f"w{rng.randint(0, 300)}" for _ in range(40)]
        # Made-up words: the insults share five letters with harmless words, and hardly one occurs twice.
        return " ".join(words + [f"grumbolich{ending()}"] * toxic + [f"grumb{ending()}"] * (rng.random() < 0.15))
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    examples = toxicity.fit_examples(labelled.where("doc_id < 400"))
    scored = toxicity.score_toxicity(labelled.where("doc_id >= 400"), examples).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored)


def test_running_totals_and_neighbours(spark):
    rows = spark.range(500).selectExpr("id * 3 AS id", "if(id < 400, 'big', 'small') AS g", "id % 7 AS n")
    got = {r.id: r.total for r in with_running_total(rows, ["g"], ["id"], "n", "total").collect()}
    sums = {"big": 0, "small": 0}
    for r in rows.orderBy("id").collect():
        assert got[r.id] == sums[r.g]
        sums[r.g] += r.n
    following = {r.id: r.after for r in next_in_circle(rows.select("id"), "id", "after").collect()}
    assert following == {3 * i: 3 * (i - 1) if i else 1497 for i in range(500)}


def test_operators_accept_empty_tables(spark, docs, ranks):
    none = docs.where("false")
    assert byte_pairs.encode_texts(none, ranks).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert packing.pack_documents(none, ranks).count() == 0
    assert licenses.find_licenses(none, licenses.notices(spark, licenses.NOTICES)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_vectors(vectors, vectors).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert left.columns == docs.columns and 0.7 * docs.count() < left.count() <= docs.count(), name
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_token_digests_cover_all_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert queries.token_digests(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_words_built_to_have_equal_polynomial_hashes_are_told_apart(spark):
    """Thue-Morse words of two letters agree in any polynomial hash modulo a power of two."""
    one = "".join("ab"[bin(i).count("1") & 1] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = [f"w{i}" for i in range(19)]
    docs = spark.createDataFrame([(1, " ".join([one, *rest])), (2, " ".join([other, *rest])), (3, one), (4, other)], "doc_id long, text string")
    assert [r.n_removed for r in repeated_passages.remove_repeated_passages(docs).collect()] == [0] * 4
    alone = near_duplicates.near_duplicate_groups(docs.where("doc_id > 2")).collect()
    assert all(r.doc_id == r.component_id for r in alone)


def test_columns_with_names_of_the_operators_own_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7), (2, "c", "y", 8)], "doc_id long, text string, _block string, _BLOCK_ int")
    got = repeated_passages.remove_repeated_passages(docs).orderBy("doc_id")
    assert [(r["_block"], r["_BLOCK_"]) for r in got.collect()] == [("x", 7), ("y", 8)]
    pages = spark.createDataFrame([("http://a.net/", "x", 7)], "url string, _site string, _decision int")
    rules = url_rules.site_rules(spark, [("block", "net/")])
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules).collect()] == [("http://a.net/", "x", 7, "a.net", "/", "net/", "block")]


def test_urls_are_judged_as_by_trying_every_rule(spark):
    rng = random.Random(3)
    names = ["a", "b", "shop", "Casino", "x-bets", "example", "net", "org"]
    urls = [rng.choice(["http://", "https://", "", "x://y://"]) + ".".join(rng.choices(names, k=rng.randint(1, 4)))
            + rng.choice(["", "/", "/de/", "/de", "/fr/a/?q=1", "?x=/de/", "#f", ":80/de/x"]) for _ in range(400)] + [None, "", "://", "http://\n.net/"]
    sites = [("block", "net/"), ("allow", "example.net/de/"), ("block", "org/fr/"), ("allow", "shop.org/"), ("block", "a.b/d")]
    rules = url_rules.site_rules(spark, sites)
    got = url_rules.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string"), rules).collect()
    for r in got:
        url = urls[r.i] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split(r"[/?#]", rest)[0]
        path, host = re.split(r"[?#]", rest[len(host):])[0], host.translate({c: c + 32 for c in range(65, 91)})
        fits = [(len(rule), rule, verdict) for verdict, rule in sites
                if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith("/" + rule.split("/", 1)[1])]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_empty_tables_give_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, url string, text string, record_uri string, id long, payload string")
    assert url_rules.judge_urls(empty, url_rules.site_rules(spark, [("block", "net/")])).count() == 0
    assert empty.select(fingerprints.fingerprint(F.col("text"))).count() == 0
    web_archives.write_archives(empty.select("id", "record_uri", "url", "payload"), str(tmp_path / "archives"))
    assert web_archives.read_pages(spark, str(tmp_path / "archives")).count() == 0
