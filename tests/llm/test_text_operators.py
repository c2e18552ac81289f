"""The text operators against plain versions, on small rows made up for the tests.

Every table has nulls, empty texts, repeated rows and a column whose name an
operator uses itself.
"""

import random
import re
import time
from collections import Counter
from textwrap import wrap

import pytest
from pyspark.sql import functions as F

from tidemark.llm.chat import render, rotate_perspectives
from tidemark.llm.decontamination import find_contamination, without_contaminated
from tidemark.llm.language_model import Vocabulary, count_words, score_texts, train
from tidemark.llm.licences import TEMPLATES, scan_licences
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.main_text import main_text
from tidemark.llm.mixing import mix_sources, mixed
from tidemark.llm.near_duplicates import find_near_duplicates, without_near_duplicates
from tidemark.llm.quality_rules import accepted, apply_policy, rule_ablation, rule_ledger
from tidemark.llm.sharding import assign_shards, with_shards
from tidemark.llm.words import hashed_words

SCHEMA = "doc_id long, text string, source string, record string, shard string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, source, "r", "s") for i, text, source in rows], SCHEMA)


def words(rng, n):
    return " ".join(rng.choice(["sun", "Moon", "été", "tree", "road"]) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(i, words(rng, rng.choice([1, 4, 60, 200])), rng.choice(["a", "b", None])) for i in range(40)]
    base = words(rng, 120)
    made += [(100 + i, base if i % 2 else base + f" tail{i}", "a") for i in range(8)]
    return made + [(200, None, "a"), (201, "", "b"), (202, " \n\t", None), (None, words(rng, 80), "b"),
                   (None, words(rng, 80), "b"), made[3], (203, "x" * 200_000 + " end", "a")]


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(spark, rows):
    docs = {i: shingle_set(t) for i, t, _ in rows if i is not None}
    label = {i: i for i in docs}
    for _ in docs:
        for a in docs:
            for b in docs:
                both = len(docs[a] & docs[b])
                if both and 100 * both >= 85 * len(docs[a] | docs[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = find_near_duplicates(table(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == label
    kept = without_near_duplicates(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "record", "shard"]
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(
        [i for i in docs if label[i] == i] + [None, None])


def test_shared_lines_stay_in_the_last_document(spark):
    line = "A line of more than twenty characters"
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(table(spark, [
        (1, f"one\n {line.upper()} \n{line}", "a"), (2, line, "a"), (3, f"{line}\nthree", "a"), (4, None, "a"),
        (5, "short\nshort", "a"), (6, "short", "a"), (7, "short", "a")])).collect()}
    assert got == {1: ("one", 3, 2), 2: ("", 1, 1), 3: (f"{line}\nthree", 2, 0), 4: ("", 1, 0),
                   5: ("short\nshort", 2, 0), 6: ("short", 1, 0), 7: ("short", 1, 0)}


def test_shards_are_even_whole_and_gapless(spark, rows):
    got = assign_shards(table(spark, rows[:-1]), 4).collect()
    slots, sizes, places = {}, Counter(), {}
    texts = {i: t or "" for i, t, _ in rows}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] += r["size"]
        if r["doc_id"] is not None:
            places.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(got) == len(rows) - 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in places.values())
    assert max(sizes.values()) < 1.6 * sum(sizes.values()) / 4
    assert with_shards(table(spark, rows), 4).columns == ["doc_id", "text", "source", "record", "shard"]


def test_mix_meets_its_targets(spark, rows):
    got = mix_sources(table(spark, rows)).collect()
    taken, target, largest = Counter(), {}, max(r["size"] for r in got)
    for r in got:
        taken[r["record"]["source"]] += r["size"] * r["copies"]
        target[r["record"]["source"]] = r["target"]
        assert r["copies"] <= 3 and r["size"] == len((r["record"]["text"] or "").encode().split())
    assert len(got) == len(rows) and abs(sum(target.values()) - sum(r["size"] for r in got)) < 1e-6
    assert all(abs(taken[s] - target[s]) < largest for s in target)
    assert mixed(table(spark, rows)).count() == sum(r["copies"] for r in got)


def test_benchmark_passages_are_found(spark):
    item, short = " ".join(f"w{i}" for i in range(20)), "only three words"
    items = spark.createDataFrame([(1, item), (1, item), (2, short), (3, None), (4, "..."), (None, "zz yy")],
                                  "item_id long, text string")
    docs = table(spark, [
        (1, "start " + item.replace(" ", "-", 3).upper() + " end", "a"), (2, " ".join(f"w{i}" for i in range(12)), "a"),
        (3, "Only three, words! " + "other " * 400, "a"), (4, None, "a"), (5, "yy zz yy", "a"), (2, "nothing here", "a")])
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in find_contamination(docs, items).collect())
    assert got == [(1, 22, 20, [1]), (2, 2, 0, []), (2, 12, 0, []), (3, 403, 3, [2]), (4, 0, 0, []), (5, 3, 2, [])]
    assert sorted(r["doc_id"] for r in without_contaminated(docs, items).collect()) == [2, 2, 3, 4]


def test_long_benchmark_passages_are_found(spark):
    # Made up for the test: one word over and over, so that the whole document is one passage.
    word, n = "ha" * 60, 5_000
    items = spark.createDataFrame([(1, " ".join([word] * 15)), (2, "x " * 14)], "item_id long, text string")
    docs = table(spark, [(1, " ".join([word] * n), "a"), (2, " ".join([word] * 12), "a"), (3, f"x {word} " * 20 + "x " * 13, "a")])
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in find_contamination(docs, items).collect())
    assert got == [(1, n, n, [1]), (2, 12, 0, []), (3, 53, 13, [2])]


def test_quality_rules(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    docs = table(spark, [(1, clean, "a"), (2, "a b c " * 40, "a"), (3, None, "a"), (4, clean.upper(), "a"),
                         (5, clean.replace(" ", " | "), "a")])
    ledger = apply_policy(rule_ledger(docs))
    got = {r["record"]["doc_id"]: (r["n_words"], r["n_repeat_words"], r["kept"]) for r in ledger.collect()}
    assert got == {1: (60, 0, True), 2: (120, 120, False), 3: (0, 0, False), 4: (60, 0, False), 5: (119, 0, False)}
    assert [r["doc_id"] for r in accepted(docs).collect()] == [1]
    only = {r["rule"]: r["n_only_this"] for r in rule_ablation(ledger).collect()}
    assert only["repeated_words"] == only["few_words"] == only["capitals"] == only["symbols"] == 1


def test_different_windows_of_a_long_text_are_no_repeats(spark):
    # The hashes of the first and the last three words differ only in their 19 highest bits.
    text = " ".join(["a6649581 b c", *(f"w{i}" for i in range(270_000)), "a11084872 b c"])
    assert [r["n_repeat_words"] for r in rule_ledger(table(spark, [(1, text, "a")])).collect()] == [0]


def test_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(3)
    kinds = [[f"{kind}{i}" for i in range(40)] for kind in ("sol", "mar", "luz")]
    docs = table(spark, [(i, " ".join(rng.choices(kinds[i % 3], k=150)), "a") for i in range(300)]
                 + [(900, None, "a"), (None, "sol1", "a")])
    got = score_texts(docs).collect()
    held = [r for r in got if r["held_out"] and r["n_tokens"] > 1]
    assert len(got) == 302 and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_model_learns_words_beyond_the_most_frequent(spark):
    # Made-up words that all end alike, so that only a word's own context can tell the kinds apart.
    rng = random.Random(4)
    kinds = [[f"{kind}{i}xx" for i in range(120)] for kind in ("sol", "mar", "luz", "pan")]
    got = score_texts(table(spark, [(i, " ".join(rng.choices(kinds[i % 4], k=200)), "a") for i in range(800)])).collect()
    held = [r for r in got if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    assert gain > 0.3, gain


def test_words_hashed_together_are_told_apart():
    # Made-up words of all lengths around the eight bytes that are hashed at a time.
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a\0 a", "\u00a0b É é", *(" ".join("".join(rng.choices("abC\0é", k=rng.choice([1, 2, 7, 8, 9, 40, 64, 65, 300])))
                                                             for _ in range(60)) for _ in range(20))]
    words = [word for text in texts for word in (text or "").encode().lower().split()]
    hashes, endings, counts = hashed_words(texts)
    assert counts.tolist() == [len((text or "").encode().split()) for text in texts]
    assert endings.tolist() == [int.from_bytes(word[-2:], "little") for word in words]
    assert len(set(words)) == len(set(hashes.tolist())) == len(set(zip(words, hashes.tolist())))


def test_training_makes_one_copy_of_the_model_for_each_core(spark):
    context = spark.sparkContext
    docs = spark.range(400).repartition(5 * context.defaultParallelism).select(
        F.col("id").alias("doc_id"), F.lit("some words to learn from").alias("text")).localCheckpoint()
    vocabulary = Vocabulary.of(count_words(docs))
    context.setJobGroup("train", "training")
    try:
        train(docs, vocabulary)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    first = {min(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("train")}
    assert {tracker.getStageInfo(stage).numTasks for stage in first} == {context.defaultParallelism}


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <div id="cookie-notice">We use cookies</div><nav><a href=/>Home</a></nav>
      <div class="layout"><main><h1>The &amp; title</h1><p>First <b>bold <i>text</b>,
      with   spaces.<p>Short.<script>if (a < b) "</p>";</script><ul><li>One<li>Two</ul>
      <form>Your name <input></form></main><div class="sidebar">Other pages</div></div>
      <section class="comments"><p>A long remark by a reader that is not part of the article.</p></section>
      <footer>(c)</footer></body>"""
    assert main_text(page) == "The & title\nFirst bold text, with spaces.\nShort.\nOne\nTwo"
    assert [main_text(t) for t in (None, "", "<p>", "plain < text", "<div hidden>x</div>")] == ["", "", "", "plain < text", ""]


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_short_parts_beside_a_long_one_are_main_text(outer):
    long = ["A long paragraph of the article. " * 15] * 5
    page = f"""<body><div><a href=/a>One</a> <a href=/b>Two</a></div><{outer}><h1>Title</h1><p>A short lead.</p>
      <div>{"".join(f"<p>{text}</p>" for text in long)}</div><div class="ad">Buy</div>
      <section><h2>More</h2><p>A short section.</p></section><p><a href=/c>Source</a></p></{outer}></body>"""
    assert main_text(page).split("\n") == ["Title", "A short lead.", *map(str.strip, long), "More", "A short section.", "Source"]
    assert main_text(f"<main><h1>Title</h1><article><p>{long[0]}</p></article></main>") == f"Title\n{long[0].strip()}"


def test_marks_around_the_article_drop_nothing_of_it():
    paragraph = "A long paragraph of the article, with many words. " * 6
    inner, want = f"<h1>Title</h1><p>{paragraph}</p><p>{paragraph}</p>", "\n".join(["Title", *[paragraph.strip()] * 2])
    assert main_text(f"<body><form id=page><nav><a href=/>Home</a></nav><div>{inner}</div><input></form></body>") == want
    assert main_text(f'<body><div class="layout has-sidebar"><div>{inner}</div></div></body>') == want
    assert main_text(f'<body><div class="sidebar-layout"><article>{inner}</article><div class="sidebar">Else</div></div></body>') == want
    assert main_text(f'<body><main><p>Short.</p></main><section class="comments"><p>{paragraph * 9}</p></section></body>') == "Short."
    assert main_text('<article><p>One<svg class="i"/> two <math><mi>x</mi></math>.</p></article>') == "One two x."
    assert main_text("<script " * 8000) == ("<script " * 8000).strip()


def test_density_decides_on_columns_beside_the_titled_part():
    # Made-up pages without an article element or telling names.
    long = "".join(f"<p>{'A sentence of the article goes on for a while. ' * 9}</p>" for _ in range(4))
    text = f'<div><h1>Title</h1><p>Lead.</p><div>{long}</div><div><h2>More</h2><p>Short section.</p></div></div>'
    side = "<div><h3>Elsewhere</h3><p>Also new</p><p>Shop now</p></div>"
    want = main_text(f"<body>{text}</body>")
    assert want.split("\n")[:2] == ["Title", "Lead."] and want.endswith("More\nShort section.")
    assert main_text(f"<body><div>{text}{side}</div></body>") == main_text(f"<body>{side}{text}</body>") == want


def test_unclosed_quotes_are_read_in_linear_time():
    begin = time.monotonic()
    assert main_text("<p>Text</p>" + "<a '>" * 200_001) == "Text"
    assert time.monotonic() - begin < 10


def test_licence_statements(spark):
    got = {r["doc_id"]: [x["name"] for x in r["licences"]] for r in scan_licences(table(spark, [
        (1, "Some text.\nLICENSED under the  Apache License, version 2.0", "a"), (2, "Released under the moon", "a"),
        (3, None, "a"), (4, "", "a")])).collect()}
    assert got == {1: ["Apache-2.0"], 2: [], 3: [], 4: []}


def test_licence_statements_inside_other_text(spark):
    mit, gpl = (next(text for name, text in TEMPLATES if name == wanted and len(text) > 100) for wanted in ("MIT", "GPL-3.0"))
    added = gpl.replace("Public License as", "Public License, in full and with annexes, as")
    got = {r["doc_id"]: [(x["name"], x["passage"]) for x in r["licences"]] for r in scan_licences(table(spark, [
        (1, "Copyright 2024 Example Inc. Released under the MIT License.", "a"),
        (2, "It is small. It is licensed under CC BY-SA 4.0, and the\nrest is released under\nthe MIT license! More follows.", "a"),
        (3, "\n".join(["#!/bin/sh", *wrap(mit, 60), "", "echo of the software " * 50]), "a"),
        (4, "A program. " + added + " It prints words.", "a"), (5, "The MIT has a license office under the roof", "a")])).collect()}
    assert got == {1: [("MIT", "Released under the MIT License.")],
                   2: [("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0,"), ("MIT", "released under\nthe MIT license!")],
                   3: [("MIT", "\n".join(wrap(mit, 60)))], 4: [("GPL-3.0", added)], 5: []}


def test_every_speaker_gets_a_view(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind", "x"), (1, 1, "ana", "Hi <|end|>", "x"), (1, 2, "bo", None, "x"), (1, 1, "ana", "Hi <|end|>", "x"),
        (2, None, None, "?", "x"), (1, 70, "ana", "Bye", "x")], "conv_id long, turn long, role string, text string, part string")
    got = {(r["conv_id"], r["part"], r["speaker"]): r for r in rotate_perspectives(turns).collect()}
    assert set(got) == {(1, 0, "ana"), (1, 0, "bo")}
    view = got[1, 0, "ana"]
    assert [view["text"][m["begin"]:m["end"]] for m in view["mask"]] == ["Hi <||end|><|end|>", "Bye<|end|>"]
    assert "user name=bo" in view["text"] and view["n_turns"] == 4
    assert render([], "ana") == ("", [])


def test_long_dialogues_stay_whole(spark):
    # A dialogue made up for the test.
    said = [(1, i, "ana" if i % 2 else "bo", f"line {i}.") for i in range(300)]
    got = rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r["speaker"] for r in got) == ["ana", "bo"]
    for r in got:
        assert re.findall(r"line (\d+)", r["text"]) == [str(i) for i in range(300)] and r["n_turns"] == 300
        assert [r["text"][m["begin"]:m["end"]] for m in r["mask"]] == [f"{t}<|end|>" for _, _, role, t in said if role == r["speaker"]]


def test_later_parts_of_a_dialogue_have_context(spark):
    # A dialogue made up for the test: 20 turns in fours, then two far apart.
    said = [(i, "ana" if i % 2 else "bo", f"line {i}.") for i in range(1, 21)] + [(90, "bo", "line 90."), (95, "ana", "line 95.")]
    turns = spark.createDataFrame([(c, *turn) for c in (7, None) for turn in [(0, "system", "Be kind"), *said]],
                                  "conv_id long, turn long, role string, text string")
    got = rotate_perspectives(turns, 4).collect()
    learned = Counter(r["text"][m["begin"]:m["end"]] for r in got for m in r["mask"])
    assert learned == {f"{text}<|end|>": 2 for _, _, text in said}
    for r in got:
        own = [i for i, _, _ in said if i // 4 == r["part"]]
        before = [i for i, _, _ in said if i < own[0]]
        lines = [int(i) for i in re.findall(r"line (\d+)", r["text"])]
        assert r["text"].startswith("<|start|>system\nBe kind") and lines == sorted(lines) and len(lines) < 12
        assert set(before[-4:] + own) <= set(lines) and r["n_turns"] == len(lines) + 1


def test_empty_tables(spark):
    docs, items = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    for frame in (find_near_duplicates(docs), drop_repeated_lines(docs), assign_shards(docs), mix_sources(docs),
                  find_contamination(docs, items), rule_ledger(docs), score_texts(docs), scan_licences(docs)):
        assert frame.count() == 0


def test_texts_survive_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("ash", "birch", "cedar"))
    docs = table(spark, [(number, text, "a") for number, text in [
        (1, one), (1, two), (2, three), (3, three), (None, three), (None, "dune " + one[:-1]), (4, two), (None, None), (None, "x")]])
    got = {(r["doc_id"], r["component_id"], r["kept"]) for r in find_near_duplicates(docs).collect()}
    assert got == {(1, 1, True), (2, 2, True), (3, 2, False), (None, 2, False), (None, 1, False), (4, 1, False), (None, None, True)}
    assert sorted((r["text"] or "")[:3] for r in without_near_duplicates(docs).collect()) == ["", "ash", "bir", "ced", "x"]
    items = spark.createDataFrame([(7, one[:200])], "item_id long, text string")
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:3]) for r in without_contaminated(docs, items).collect()) == [
        (0, ""), (0, "ced"), (0, "x"), (1, "bir"), (2, "ced"), (3, "ced"), (4, "bir")]


@pytest.mark.parametrize("name,said", [
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc."),
    ("LGPL-3.0", "It is distributed under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-SA-4.0", "This article is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-3.0", "This work is licensed under the Creative Commons Attribution-NonCommercial 3.0 Unported License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    (None, "This work is licensed under the GNU General Public License, version 7."),
])
def test_sibling_licences_are_told_apart(spark, name, said):
    found = scan_licences(table(spark, [(1, f"Some words before. {said} And after it.", "a")])).first()["licences"]
    assert [one["name"] for one in found] == ([name] if name else [])


def test_bsd_licences_differ_by_their_last_condition(spark):
    texts = dict(TEMPLATES[::-1])
    rest = "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    rows = [(i, "Copyright 2020 Ann Example\n" + texts[name] + rest, "a") for i, name in enumerate(["BSD-2-Clause", "BSD-3-Clause", "BSD"])]
    found = {r["doc_id"]: [one["name"] for one in r["licences"]] for r in scan_licences(table(spark, rows)).collect()}
    assert found == {0: ["BSD-2-Clause"], 1: ["BSD-3-Clause"], 2: ["BSD"]}
