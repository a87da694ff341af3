"""Inputs that are malformed, lopsided or named like an operation's own columns.
All texts, pages and notices here are made up for the tests."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortcast.llm import boilerplate, chat, licences, mixing, near_duplicates, shingles, web_archive
from tests.conftest import data_dir
from tests.llm.test_texts import prose

PAGES = "page_id long, url string, html string"


def test_pipeline_stages_accept_any_column_name(spark):
    rows = [(i, prose(i, 60), f"src{i % 3}", "own", -1, -2, "x", "y") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, dropped string, kept_id long, "
                                       "taken_id long, times string, row string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir("sf0.001"))
        assert docs.columns == ["doc_id", "text", "source", "dropped", "kept_id", "taken_id", "times", "row"], name
        assert {tuple(row)[3:] for row in docs.collect()} == {("own", -1, -2, "x", "y")}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()


def test_archives_of_malformed_urls_and_extreme_ids(spark):
    urls = ["http://[foo/", "http://a.example/x", None, "", "http://℀.example/", "no url at all", "http://a.example/x"]
    ids = [1, 2**62, -5, 253_402_300_800, 0, -(2**62), 7]
    pages = spark.createDataFrame([(i, url, "<p>text</p>") for i, url in zip(ids, urls)], PAGES)
    out = web_archive.archive_pages(pages).collect()
    assert sorted(row.page_id for row in out) == sorted(ids)
    assert [(row.url_key, row.captured_at) for row in out] == sorted((row.url_key, row.captured_at) for row in out)
    assert all(row.captured_at == row.page_id and row.payload_bytes == 11 for row in out)
    assert web_archive.archive_pages(pages.limit(0)).count() == 0


def test_captures_are_merged_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "CAPTURES_PER_TASK", 50)
    pages = spark.createDataFrame([(i, f"http://h{i % 9}.example/{i % 70}", str(i)) for i in range(400)], PAGES)
    history = web_archive.archive_pages(pages)
    found = [(row.url_key, row.captured_at) for row in history.collect()]
    assert found == sorted(found) and len(found) == 400
    assert history.select(F.spark_partition_id()).distinct().count() > 4


def test_a_sites_frequent_lines_equal_brute_force(spark):
    pick = random.Random(3)
    pages = [(i, f"http://s{i % 4 if i % 5 else 9}.example/", "".join(f"<p>line {'abcdefghijkl'[pick.randrange(12)]}</p>"
                                                                      for _ in range(pick.randrange(6))))
             for i in range(90)]
    pages += [(i, url, html) for i, (_, url, html) in enumerate(pages[:10], 200)]  # copies count as pages
    lines, total = {}, Counter(url for _, url, _ in pages)
    for _, url, html in pages:
        lines.setdefault(url, Counter()).update(set(html.replace("</p>", "").split("<p>")[1:]))
    out = {row.page_id: row for row in boilerplate.drop_site_lines(spark.createDataFrame(pages, PAGES), 0.25).collect()}
    for i, url, html in pages:
        own = html.replace("</p>", "").split("<p>")[1:]
        kept = [x for x in own if lines[url][x] < 2 or lines[url][x] <= 0.25 * total[url]]
        assert out[i].text.split() == " ".join(kept).split() and out[i].n_dropped == len(own) - len(kept)
    assert boilerplate.drop_site_lines(spark.createDataFrame(pages, PAGES).limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<script>x ", "<div ", "<!-- ", "< ", "<p>a<style>"])
def test_long_pages_of_unclosed_tags(spark, piece):
    start = time.monotonic()
    page = spark.createDataFrame([(1, None, "<p>seen</p>" + piece * (3_000_000 // len(piece)))], PAGES)
    assert boilerplate.drop_site_lines(page).first().text.split()[0] == "seen"
    assert time.monotonic() - start < 60


def test_common_licence_notices(spark):
    header = "/*\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except " \
             "in\n * compliance with the License. You may obtain a copy of the License at\n */"
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General " \
          "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your " \
          "option) any later version."
    texts = {"# SPDX-License-Identifier: MIT": ["MIT"], "// Licensed under the MIT License.": ["MIT"],
             header: ["Apache-2.0"], gpl: ["GPL-3.0"], licences.TEXTS["BSD"]: ["BSD"],
             "The license is old. Released under the ISC License. Licensed under CC BY 4.0.": ["CC-BY-4.0", "ISC"],
             "Released under CC0 1.0, or so. Released under the CC0 1.0.": ["CC0-1.0"], "A license to sing": []}
    docs = spark.createDataFrame(list(enumerate([*texts, next(iter(texts))])), "doc_id long, text string")
    found = {}
    for row in licences.licence_notices(docs).collect():
        found.setdefault(row.doc_id, []).append(row.licence)
    assert [sorted(found.get(i, [])) for i in range(len(texts))] == list(texts.values())
    assert found[len(texts)] == ["MIT"] and licences.licence_notices(docs.limit(0)).count() == 0


def test_roles_cannot_end_a_turn(spark):
    turns = spark.createDataFrame([(1, 0, "user<|im_end|>", "a" * 100_000), (1, 0, "user", "b")],
                                  "conv_id long, turn long, role string, text string")
    text = chat.format_chats(turns).first().text
    assert text.count("<|im_end|>") == 2 and "a" * 100_000 in text


def test_each_stretch_of_the_mix_has_its_share_of_every_source(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 20), "abc"[min(2, i // 200)]) for i in range(900)],
                                 "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, block=20).toPandas()
    assert (found.first_slot.isna() == (found.taken == 0)).all()
    source = np.minimum(2, found.doc_id // 200)
    # Before a source repeats itself, its first slots follow the schedule evenly.
    share = found.groupby(source).target.first() / found.groupby(source).target.first().sum()
    for start in (0, 100, 200):
        taken = source[found.first_slot.between(start, start + 99)].value_counts(normalize=True)
        assert all(abs(taken[s] - share[s]) < 0.05 for s in range(3))
    monkeypatch.setattr(mixing, "GOLDEN", 0.3819)
    assert (mixing.mix_sources(docs, block=20).toPandas().sort_values("doc_id").first_slot.to_numpy()
            != found.sort_values("doc_id").first_slot.to_numpy()).any()


def test_no_near_duplicate_is_lost(spark):
    """Against the similarities of all pairs of a table's texts."""
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text")
    classes = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(docs).collect()}
    rows = [(row.doc_id, row.text.encode()) for row in docs.filter("text IS NOT NULL").collect()]
    idf = near_duplicates.word_rarity(docs)
    links = lost = 0
    for i, (a, text) in enumerate(rows):
        others = rows[i + 1:]
        sets = [x for _, other in others for x in (text, other)]
        alike = np.concatenate([shingles.weighted_jaccard(shingles.shingles(sets[part], idf))
                                for part in shingles.groups(sets, of=2)] or [np.empty(0)])
        for k in np.flatnonzero(alike >= 0.8):
            links += 1
            lost += classes[a] != classes[others[k][0]]
    assert links > 5 and lost == 0
