"""Every corpus operator against brute force or an exact library, on small rows with odd cases.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest

import corpus_pipeline
from profitlens.llm import license_scan, line_quality, toxicity, vector_tree
from profitlens.llm.byte_pair_counts import count_tokens
from profitlens.llm.components import connected_components
from profitlens.llm.mixing import mix_sources, mixed_documents
from profitlens.llm.near_duplicates import near_duplicates, without_near_duplicates
from profitlens.llm.packing import LevelArray, pack_documents
from profitlens.llm.personal_data import find_personal_data, redact_documents
from profitlens.llm.sharding import assign_shards
from profitlens.llm.vector_tree import nearest_neighbours

SCHEMA = "doc_id long, text string, source string, n_tokens string, shard int, kept string, size long"


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with nulls, empty and long texts, copies, repeated rows and columns named like results."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = text(120)
    texts = [None, "", " \n\t ", "one", "é 漢字 🙂", "x" * 50_000, text(30_000), base, base, base.replace(base.split()[60], "changed", 1), *(text(rng.randint(20, 200)) for _ in range(60))]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "own", 99, "own", 1) for i, t in enumerate(texts)]
    rows += [rows[12], (None, text(60), "s1", None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(spark, odd, none):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = sorted(len(model.encode(r["text"] or "")) for r in odd.collect())
    assert sorted(r["n_tokens"] for r in count_tokens(odd).collect()) == expected
    assert count_tokens(none).count() == 0


def test_packed_pieces_rebuild_every_document(odd, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in odd.where("doc_id is not null").collect()}
    pieces = pack_documents(odd).collect()
    seen = dict.fromkeys(ids, 0)
    for p in pieces:
        if p["doc_id"] is not None:
            part = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
            assert zlib.crc32(np.array(part, "<u4").tobytes()) == p["ids_crc32"] and p["doc_tokens"] == len(ids[p["doc_id"]])
            seen[p["doc_id"]] += len(part)
    repeats = {12: 2}
    assert all(seen[i] == len(own) * repeats.get(i, 1) for i, own in ids.items())
    windows: dict[int, list] = {}
    for p in pieces:
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in windows.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        total = sum(parts[-1])
        assert total <= 2048 and total & (total - 1) == 0
    assert pack_documents(none).count() == 0


def test_the_level_with_the_smallest_sum_of_squares_is_chosen():
    rng = random.Random(2)
    levels = LevelArray(32)
    for _ in range(500):
        levels.counts[1:32] = [rng.choice([0, 0, 1, 2, 5]) for _ in range(31)]
        length = rng.randint(1, 31)

        def cost(level):
            counts = levels.counts.copy()
            counts[level] -= level > 0
            counts[level + length] += level + length < 32
            return int((counts[1:32] ** 2).sum())

        open_ = [0, *(h for h in range(1, 33 - length) if levels.counts[h])]
        assert cost(levels.level_for(length)) == min(map(cost, open_))


def test_shards_are_even_and_keep_equal_texts_together(spark, odd, none):
    rows = assign_shards(odd, 4).collect()
    by_shard = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in by_shard) and max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    homes: dict[tuple, set] = {}
    for r in rows:
        homes.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
    assert len(rows) == odd.count() and all(len(h) == 1 for h in homes.values())
    assert assign_shards(none).count() == 0
    # A group larger than a shard spreads over no more shards than it needs.
    same = spark.range(90).selectExpr("id doc_id", "if(id < 40, 'same', cast(id as string)) text")
    placed = assign_shards(same, 6).collect()
    assert len({r["shard"] for r in placed if r["text_crc32"] == zlib.crc32(b"same")}) == 3


def test_full_shards_swap_members_until_groups_are_together(spark):
    def cut(texts, shards):
        placed = assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards).collect()
        sizes = [sum(r["shard"] == s for r in placed) for s in range(shards)]
        assert len(placed) == len(texts) and max(sizes) - min(sizes) <= 1
        return len({(r["text_crc32"], r["shard"]) for r in placed}) - len(set(texts))

    assert cut([f"text {i // 2}" for i in range(960)], 16) == 0
    assert cut([f"text {i // 3}" for i in range(360)] + ["alone", "apart"], 8) == 0


def test_sources_reach_their_targets(spark, odd, none):
    rows = spark.range(6000).selectExpr("id doc_id", "concat('s', if(id % 3 = 0, 0, id % 5)) source", "repeat('word ', cast(5 + id % 40 as int)) text")
    taken: dict[float, int] = {}
    for r in mix_sources(rows).collect():
        taken[r["target"]] = taken.get(r["target"], 0) + r["taken"]
        assert r["taken"] <= 3 * r["size"]
    assert len(taken) >= 3 and all(abs(total % target) < 100 or abs(total % target - target) < 100 for target, total in taken.items())
    first, again = (sorted(mix_sources(d).select("doc_id", "size", "taken").na.fill(-1).collect()) for d in (odd, odd.repartition(5)))
    assert first == again and len(first) == odd.count()
    assert mixed_documents(odd).columns == odd.columns and mix_sources(none).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_a_full_comparison(spark, odd, none):
    rng = random.Random(9)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 6)):
            own = list(words)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = f"W{rng.randint(0, 5000)}"
            texts.append(" ".join(own))
    texts += [None, "", "  ", "", texts[0].upper()]
    sets = list(map(_shingles, texts))
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == label and [r["n_shingles"] for r in found] == list(map(len, sets))
    left = without_near_duplicates(odd)
    assert left.columns == odd.columns and left.where("doc_id in (7, 8, 9)").count() == 1 and left.where("doc_id = 12").count() == 1
    assert near_duplicates(none).count() == 0 and without_near_duplicates(none).count() == 0


def test_the_pipeline_drops_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles; each word changed far from the others takes five of them
    texts = [" ".join(f"changed{i}" if i in own else w for i, w in enumerate(words)) for own in ((), (20, 50), (10, 30, 60))]
    assert [round(len(_shingles(texts[0]) & _shingles(t)) / len(_shingles(texts[0]) | _shingles(t)), 2) for t in texts[1:]] == [0.82, 0.74]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, documents, "").collect()) == [0, 2]
    assert near_duplicates(documents).where("kept").count() == 3


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_surroundings_reveal_unusual_identifiers(spark, odd, none):
    rows = [(i, f"my card number {4000000000000000 + i} thanks") for i in range(60)]  # about one in ten has a sound check digit
    rows += [(100 + i, f"reach me at user{i}@host{i}.example today") for i in range(8)] + [(200, "reach me at user99@localhost today"), (201, "plain words only"), (202, None)]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100]["spans"] == "email:12:31" and found[200]["spans"] == "email:12:28" and found[200]["n_email"] == 0
    assert found[201]["spans"] == found[202]["spans"] == ""
    redacted = {r["doc_id"]: r["text"] for r in redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert redacted[100] == redacted[200] == "reach me at [email] today" and redacted[202] is None
    assert find_personal_data(odd).count() == odd.count() == redact_documents(odd).count() and find_personal_data(none).count() == 0


def test_identifiers_are_followed_through_long_chains_of_surroundings(spark):
    # Each place holds three known addresses, the one that the place before gives away, and a new one.
    known = [f"user{i}@host{i}.example" for i in range(4)]
    chain = [known[3], *(f"user9{i}@localhost" for i in range(6))]
    texts = [f"{place} contact {value}" for place, pair in zip(("north", "south", "east", "west", "upper", "lower"), zip(chain, chain[1:])) for value in (*known[:3], *pair)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == 30 and all(r["spans"].startswith("email:") for r in found)


def _labelled(spark):
    rng = random.Random(4)
    plain = ["river", "stone", "window", "garden", "letter", "market", "silver", "morning", "paper", "yellow", "bridge", "winter"]
    rows = []
    for i in range(240):
        lines = [" ".join(rng.choice(plain) + rng.choice("abcdefgh") for _ in range(14)) + "." for _ in range(6)]
        if i % 4 == 0:
            lines = [lines[0], *(" | ".join(line.split()) + " $$$ ###" for line in lines[1:])]
        if i % 5 == 0:
            lines[1] += " you dreadful" + rng.choice(["er", "est", "ly"]) + " nincompoop"
        rows.append((i, "\n".join(lines), int(i % 4 != 0), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_line_labels_and_grades_generalise(spark, odd, none):
    rows = _labelled(spark)
    training, held_out = rows.where("doc_id < 160"), rows.where("doc_id >= 160")
    field = line_quality.train_line_field(training.select("doc_id", "text"), training.select("doc_id", "quality"))
    judged = line_quality.judge_quality(held_out, field).collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in judged]) >= 0.95
    assert line_quality.judge_quality(odd, field).count() == odd.count()
    assert line_quality.content_documents(odd, field).columns == odd.columns and line_quality.judge_quality(none, field).count() == 0
    model = toxicity.train_toxicity(training.select("doc_id", "text"), training.select("doc_id", "toxic"))
    graded = {r["doc_id"]: r for r in toxicity.grade_toxicity(held_out, model).collect()}
    assert np.mean([graded[r["doc_id"]]["toxic"] == (r["toxic"] == 1) for r in held_out.collect()]) >= 0.95
    assert toxicity.grade_toxicity(odd, model).count() == odd.count() and toxicity.grade_toxicity(none, model).count() == 0


def test_viterbi_finds_the_best_sequence():
    from itertools import product

    rng = np.random.default_rng(3)
    for _ in range(50):
        field = line_quality.LineField(rng.normal(size=10), rng.normal(size=(2, 2)))
        lines = rng.normal(size=(6, 10))
        score = lambda labels: sum(lines[at] @ field.weights * own for at, own in enumerate(labels)) + sum(field.pairs[a, b] for a, b in zip(labels, labels[1:]))
        assert tuple(field.decode(lines)) == max(product((0, 1), repeat=6), key=score)


def test_repeated_words_are_counted_by_place():
    assert line_quality._repeated_words(b"a b c x a b c".split()) == 6
    assert line_quality._repeated_words(b"a a a a a".split()) == 5
    assert line_quality._repeated_words(b"a b c d".split()) == 0


def test_licence_notices_are_named(spark, odd, none):
    rows = [(i, f"river stone {i}\nthe window is open to the public\nReleased under the MIT License.\n") for i in range(5)] + [(9, "This work is licensed under the GNU General Public License, version 3"), (10, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = license_scan.train_license_model(documents)
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in license_scan.scan_licenses(documents, model).collect())
    assert found == [*((i, 2, "MIT") for i in range(5)), (9, 0, "GPL")]
    assert license_scan.scan_licenses(odd, model).count() == 0 and license_scan.scan_licenses(none, model).count() == 0


def test_wrapped_licence_notices_are_seen_whole(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    rows = []
    for width in (24, 40, 72):
        rows.append((len(rows), "\n".join(["/*", " * river stone", " *", *(f" * {line}" for line in textwrap.wrap(gpl, width)), " */", *textwrap.wrap(bsd, width)])))
    rows.append((len(rows), "Released under the MIT License.\r\nLicensed under the Apache License, Version 2.0.\r\n"))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_scan.scan_licenses(documents, license_scan.train_license_model(documents)).where("family <> 'unknown'").orderBy("doc_id", "paragraph").collect()
    second = [text.split("\n").index(next(line for line in text.split("\n") if line.startswith("Redistribution"))) for _, text in rows[:3]]
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in found] == [*(x for i in range(3) for x in ((i, 3, "GPL"), (i, second[i], "BSD"))), (3, 0, "MIT"), (3, 1, "Apache")]
    assert all(r["cover"] == 1 for r in found)


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) * 0.3
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v], "own") for i, v in enumerate(vectors)] + [(5000, None, ""), (5020, [0.0] * 16, ""), (5040, [float("nan")] * 16, ""), (5060, [None] * 16, ""), (None, [1.0] * 16, ""), (5, [float(x) for x in vectors[5]], "")]
    found: dict[int, list] = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query, own in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        hits += len(set(order) & set(own))
    assert sorted(found) == list(range(0, 3000, 20)) and hits >= 0.9 * 20 * len(found)
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<float>")
    assert [r["vec_id"] for r in nearest_neighbours(few).orderBy("rank").collect()] == [1, 2]
    assert nearest_neighbours(few.limit(0)).count() == 0


def test_busy_leaves_are_searched_in_several_groups(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(1500, 8))
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")

    def found() -> list[tuple]:
        return sorted(tuple(row) for row in nearest_neighbours(rows, every=5, count=7).collect())

    whole = found()
    monkeypatch.setattr(vector_tree, "CHUNK_QUERIES", 60)
    monkeypatch.setattr(vector_tree, "CHUNK_ROWS", 400)
    assert found() == whole and len(whole) == 300 * 7
