"""Small rows, odd ones among them, against brute force, round trips and known answers."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import (bpe, chat, exact_dedup, fingerprints, licenses, mixing, near_dedup,
                          simple8b, token_files, toxicity)
from tillflow.llm.components import connected_components

DOCS = "doc_id long, text string, source string, kept string, size string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, blanks, repeated rows, a long text, clashing column names."""
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    rows = [(3, "a b  c", "x"), (1, "a b c", "x"), (1, "a b c", "x"), (2, None, None), (4, "", "y"),
            (5, " ", "y"), (6, long, "x"), (7, "Word word", None), (None, "no id", "y"), (8, "a b c d", "y")]
    return spark.createDataFrame([(*r, "?", "?") for r in rows], DOCS)


def test_exact_copies(odd):
    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(odd).collect()}
    assert (got[1]["keep_id"], got[1]["group_size"], got[3]["kept"]) == (1, 3, False)
    assert got[4]["keep_id"] == 2 and got[5]["keep_id"] == 5
    assert got[1]["text_sha256"] == hashlib.sha256(b"a b c").hexdigest() and got[None]["kept"]
    stay = exact_dedup.drop_copies(odd)
    assert stay.columns == odd.columns and sorted(r["doc_id"] or 0 for r in stay.collect()) == [0, 1, 2, 5, 6, 7, 8]


def test_colliding_hashes_stay_apart(odd):
    plain = exact_dedup.mark_copies(odd)
    collide = exact_dedup.mark_copies(odd, digest=lambda text: F.lit(b"same"))
    assert sorted(map(str, plain.collect())) == sorted(map(str, collide.collect()))


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 40), "abcd"[min(3, i % 7)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    by = got.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by.taken - by.target) <= 80).all() and (by.target <= 2 * by.source_size + 1e-6).all()
    assert abs(by.target.sum() - 1.5 * by.source_size.sum()) < 1 and (got.taken <= 2 * got["size"]).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mixed_documents(docs).count() == int((got.taken / got["size"]).sum())


def test_mix_of_odd_rows(odd):
    got = mixing.mix_sources(odd).collect()
    assert len(got) == odd.count() and all(r["taken"] == 0 for r in got if r["size"] == 0)
    assert mixing.mix_sources(odd.limit(0)).count() == 0


def test_encoding_equals_the_library(odd, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rng = random.Random(5)
    texts = ["".join(rng.choice("aabcdethinr' 1é.ΣÀ-") for _ in range(80)) for _ in range(300)]
    texts += ["<|endoftext|>x <|startoftext|>", "x" * 5000, "中文 טקסט é \x1c", "", "it's WE'LL"]
    own = bpe.WordBpe(vocabulary)
    for text, ids in zip(texts, bpe.ChunkEncoder(own.encode_chunks).ids(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids.tolist()) == library.decode(ids.tolist(), skip_special_tokens=False)
    got = bpe.round_trip(odd, vocabulary).collect()
    assert len(got) == odd.count() and {r["n_tokens"] for r in got if r["doc_id"] in (2, 4, 5)} == {0}


def test_simple8b_round_trip():
    rng = np.random.default_rng(6)
    for n in (0, 1, 511, 512, 513, 3000):
        for high in (1, 2, 50_000, 2 ** 61, 2 ** 64 - 1):
            values = rng.integers(0, high, n, dtype=np.uint64)
            values[rng.random(n) < 0.3] = 0
            words, offsets = simple8b.pack(values)
            assert (simple8b.unpack(words, offsets, n) == values).all()


def test_token_files(spark, odd, vocabulary, tmp_path):
    token_files.write_token_files(odd, f"{tmp_path}/ids", vocabulary, end_id=1)
    got = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, 1, 1, 2, 3, 4, 5, 6, 7, 8]
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(got, got[1:]))
    assert got[3]["n_tokens"] == 1
    library = Tokenizer.from_file(vocabulary)
    for r in odd.where("doc_id is not null").collect():
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        found = next(x for x in got if x["doc_id"] == r["doc_id"])
        assert (found["n_tokens"], found["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    token_files.write_token_files(odd.limit(0), f"{tmp_path}/none", vocabulary, end_id=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_pieces_packed_by_arrow(vocabulary):
    texts = ["a b\u2028c", " lead", "trail ", None, "", "x\x1cy z", "it's\x85ok\u00a0now\u3000yes", "\u200bz w", "  "]
    encoder = token_files._encoder(vocabulary)
    for part in (texts, texts[:5], texts[6:]):
        ids, sizes = next(encoder.packed(pa.array(["before", *part]).slice(1)))
        want = list(encoder.ids(part))
        assert sizes.tolist() == [len(x) for x in want] and ids.tolist() == np.concatenate(want).tolist()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice((3, 30, 120)))]
        for _ in range(12):
            copy = [rng.choice(words) if rng.random() < 0.05 else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "one"), (903, "ONE")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs, width=2).collect()}

    def shingles(text):
        w = (text or "").lower().split()
        return set(zip(w, w[1:])) or {tuple(w)} - {()}

    sets, name = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = {k: low if v == high else v for k, v in name.items()}
    assert got == name
    assert near_dedup.drop_near_duplicates(docs, width=2).count() == len(set(name.values()))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert all(r["component"] == (0 if r["node"] < 100 else 100) for r in got) and len(got) == 101


def test_toxicity_of_held_out_texts(spark):
    # Invented words stand for insults.
    rng = random.Random(8)
    plain = ["".join(rng.choice(("ka", "lo", "mi", "ter", "sun", "ve")) for _ in range(3)) for _ in range(300)]
    bad = ["grobblex", "snurfit", "yikkowat"]
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        text = [rng.choice(bad) if toxic and rng.random() < 0.08 else rng.choice(plain) for _ in range(80)]
        rows.append((i, " ".join(text), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.where("doc_id < 300"))
    got = toxicity.score(labelled.where("doc_id >= 300"), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in got) >= 95
    assert 0 <= model.score(None) < 0.3 and model.score("") == model.score(None)


def test_toxicity_of_texts_with_few_toxic_words(spark):
    # Invented words stand for insults; two in a hundred words are enough.
    rng = random.Random(9)
    parts = ("ka", "lo", "mi", "ter", "sun", "ve", "gro", "bel", "nu", "rik")
    bad = ["grobel", "snurf", "yikko", "clonk", "mirik", "losun", "terka", "velomi"]
    rows = []
    for i in range(800):
        text = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.choice((60, 200, 600)))]
        text = [w for w in text if w not in bad]
        for at in rng.sample(range(len(text)), len(text) // 50 + 1 if i % 4 == 0 else 0):
            text[at] = rng.choice(bad)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score(labelled.where("doc_id >= 600"), toxicity.fit(labelled.where("doc_id < 600"))).collect()
    hits = sum(r["predicted"] * r["toxic"] for r in got)
    assert hits >= 45 and sum(r["predicted"] for r in got) - hits <= 5


def test_toxicity_learns_from_distinct_texts(spark):
    # Invented words stand for insults; every text has many copies.
    rng = random.Random(10)
    plain = ["".join(rng.choices(("ka", "lo", "mi", "ter", "sun", "ve"), k=3)) for _ in range(300)]
    bad = ["grobblex", "snurfit", "yikkowat", "clonkus", "dwimble", "prattok"]
    texts = [(" ".join([*rng.choices(plain, k=60), *([bad[i % 6]] * 3 if i % 2 else [])]), i % 2) for i in range(120)]
    model = toxicity.fit(spark.createDataFrame(texts * 40, "text string, toxic int"), sample=160)
    fresh = " ".join(rng.choices(plain, k=60))
    assert model.score(fresh) < 0.3 and all(model.score(f"{fresh} {w} {w} {w}") > 0.5 for w in (bad[1], bad[3], bad[5]))


def test_ordinary_words_are_learnt_from_whole_texts():
    # Invented words; one comes only late in long texts.
    rng = random.Random(11)
    early = ["".join(rng.choices(("ka", "lo", "mi", "ter", "sun", "ve"), k=3)) for _ in range(50)]
    texts = [" ".join([*rng.choices(early, k=300), *["lateword", rng.choice(early)] * 50]) for _ in range(40)]
    assert toxicity._Codes()["lateword"] in toxicity.train(texts, [0] * 40).ordinary


def test_fingerprints(odd):
    df = fingerprints.with_fingerprint(odd, "text", "f")
    got = {r["doc_id"]: r["f"] for r in df.collect()}
    assert got[1] == got[3] and got[2] == got[4] == [] and len(got[6]) == fingerprints.K
    same = df.select(fingerprints.resemblance(F.col("f"), F.col("f")).alias("r"),
                     fingerprints.containment(F.col("f"), F.col("f")).alias("c"),
                     fingerprints.distinct_shingles(F.col("f")).alias("n"), "doc_id").collect()
    assert all(r["r"] == 1 and r["c"] == 1 for r in same)
    assert abs(next(r["n"] for r in same if r["doc_id"] == 6) / 977 - 1) < 0.25


def test_license_notices(spark):
    rows = [(1, "Some words. Released under the MIT License.\nMore."), (2, None), (3, "the licence of the car"),
            (4, "x\nLicensed under the Apache License, Version 2.0.")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in got} == {
        1: ["MIT"], 2: [], 3: [], 4: ["Apache"]}


def test_license_notices_wrapped_over_lines(spark):
    mit = """/*
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 */"""
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License."""
    lesser = """// This library is free software; you can redistribute it and/or
// modify it under the terms of the GNU Lesser General Public
// License as published by the Free Software Foundation; either
// version 2.1 of the License, or (at your option) any later version."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    inside = "This software is released under the MIT License, as its parts are."
    rows = [(1, mit), (2, apache), (3, lesser), (4, isc), (5, inside), (6, f"{isc}\n\n{inside}\n{apache}")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in got} == {
        1: ["MIT"], 2: ["Apache"], 3: ["LGPL"], 4: ["ISC"], 5: ["MIT"], 6: ["ISC", "MIT", "Apache"]}
    places = {r["doc_id"]: [(x["start"], x["start"] + x["length"]) for x in r["licenses"]] for r in got}
    assert [mit[a:b] for a, b in places[1]] == [mit[6:-4]] and places[4] == [(0, len(isc))]


def test_chat_is_read_back(spark):
    # Made-up turns with control strings inside texts and roles.
    rows = [(1, 0, "user", "hi \\### x: </turn>"), (1, 1, "assistant", "a\\"), (1, 2, "assistant", "</turn>\n"),
            (2, 0, None, None), (1, 3, "odd: role", "é中")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r["conv_id"]: r for r in chat.read_turns(chat.format_turns(turns, vocabulary), vocabulary).collect()}
    told = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in sorted(rows, key=lambda x: x[:2]) if c == 1)
    assert got[1]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(b"a\\</turn>\n").hexdigest() and got[2]["n_turns"] == 1


def test_near_copies_of_repeated_ids(spark):
    # Made-up texts; one id names two of them, and two have no id.
    base = [f"w{i}" for i in range(60)]
    near, other, lone = " ".join([*base[:-1], "x"]), " ".join(f"v{i}" for i in range(60)), " ".join(f"u{i}" for i in range(60))
    rows = [(1, " ".join(base), "a"), (2, near, "b"), (2, other, "c"), (None, lone, "d"), (None, near, "e"), (3, None, "f"),
            (2, other, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _gone string")
    kept = [r["text"] for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert kept.count(other) == 2 and kept.count(lone) == 1 and None in kept
    assert sum(t is not None and t.startswith("w0 ") for t in kept) == 1
    assert near_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_mixed_rows_that_differ_in_another_column(spark):
    rows = [(1, "a b c", "x", page, "n") for page in ("p1", "p2", "p3", "p3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _turn string, times string")
    got = [r["_turn"] for r in mixing.mixed_documents(docs, share=1.0).collect()]
    assert sorted(got) == ["p1", "p2", "p3", "p3"]


def test_a_large_family_of_near_copies_is_compared_in_little_memory():
    # Made-up signatures: all equal but the last row's.
    sig = np.zeros((1000, near_dedup.HASHES), np.uint8)
    sig[-1] = 1
    left, right = np.triu_indices(len(sig), 1)
    tracemalloc.start()
    x, y, same = near_dedup._alike(sig, left, right, np.zeros(len(sig), np.int64), near_dedup.least_matches(0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    keep = right < len(sig) - 1
    assert (x == left[keep]).all() and (y == right[keep]).all() and (same == near_dedup.HASHES).all()
