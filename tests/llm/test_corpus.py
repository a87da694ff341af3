"""Operations on whole corpora: classes, mixes, and files that are read back.
All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortcast.llm import mixing, near_duplicates, shingles, token_files, web_archive
from cohortcast.llm.components import connected_components
from cohortcast.llm.queries import tokenizer_file
from tests.llm.test_texts import documents, prose


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 30)] + [(40, 41), (42, 41), (50, 50), (None, 3)]
    random.Random(1).shuffle(chain)
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(1, 31), 1), 40: 40, 41: 40, 42: 40}


def test_samples_agree_as_often_as_texts_are_alike():
    words = prose(1, 400).split()
    texts = [" ".join(words).encode(), " ".join([*words[:300], *prose(2, 100).split()]).encode()]
    sets = shingles.shingles(texts, np.ones(shingles.WORD_BUCKETS, np.float32))
    a, b = shingles.ConsistentSampler(4000).samples(sets)
    alike = shingles.weighted_jaccard(sets)[0]
    assert alike == pytest.approx(296 / 496, abs=1e-6) and (a == b).mean() == pytest.approx(alike, abs=0.04)


def test_near_duplicates_share_a_class(spark):
    words = prose(1, 300).split()
    changed = [" ".join([*words[:k], "new", *words[k + 1:]]) for k in range(0, 300, 30)]
    half = " ".join([*words[:150], *prose(3, 150).split()])
    rows = [(10 + i, t, None) for i, t in enumerate(changed)] + [(5, changed[0], None), (6, half, None)]
    rows += [(7, None, None), (8, "", None), (9, "", None), (None, changed[0], None), (50, "two words", None),
             (51, "two words", None)]
    docs = documents(spark, rows)
    classes = dict(near_duplicates.near_duplicate_classes(docs).filter("doc_id IS NOT NULL").collect())
    assert classes == {**dict.fromkeys([5, *range(10, 20)], 5), 6: 6, 7: 7, 8: 8, 9: 9, 50: 50, 51: 50}
    assert near_duplicates.near_duplicate_classes(docs).filter("doc_id IS NULL").first().class_id is None
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == 7
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_edits_of_edits_join_their_class(spark, monkeypatch):
    pick = random.Random(2)

    def edited(words):
        at = set(pick.sample(range(len(words)), 3))
        return [f"new{pick.randrange(10**6)}" if k in at else w for k, w in enumerate(words)]

    original = prose(1, 300).split()
    once = [edited(original) for _ in range(150)]
    texts = [original, *once, *map(edited, once)]  # the last are alike to their parent only
    docs = documents(spark, [(i, " ".join(words), None) for i, words in enumerate(texts)])
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)  # so that several blocks of a bucket meet
    classes = dict(near_duplicates.near_duplicate_classes(docs).collect())
    assert classes == dict.fromkeys(range(len(texts)), 0)


def test_mix_meets_its_targets(spark):
    sizes = {"a": 40, "b": 3, "c": 12, None: 25}
    rows = [(100 * k + i, prose(i, i % 7 * 10), source) for k, (source, n) in enumerate(sizes.items())
            for i in range(n)] + [(999, None, "a")]
    docs = documents(spark, rows)
    out = mixing.mix_sources(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    by = out.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first",
                                                  "taken": "sum"})
    assert len(out) == len(rows) and (by["size"] == by.source_size).all()
    assert ((by.taken - by.target).abs() <= 1).all() and (out.taken <= 3 * out["size"]).all()
    assert by.target.sum() == pytest.approx(by["size"].sum())
    assert by.target["b"] == 3 * by["size"]["b"]
    out, again = out.fillna({"first_slot": -1}), mixing.mix_sources(docs.repartition(5)).toPandas().fillna(-1)
    assert sorted(map(tuple, again.to_numpy())) == sorted(map(tuple, out.drop(columns="source").to_numpy()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_sources_smaller_than_a_block_are_repeated_to_their_targets(spark):
    sizes = {"a": 30_000, "b": 300, "c": 1000, "d": 5000}
    docs = documents(spark, [(1000 * k + i, prose(i, 100), source) for k, (source, n) in enumerate(sizes.items())
                             for i in range(n // 100)])
    out = mixing.mix_sources(docs, block=4096).groupBy("source_size", "target").agg({"taken": "sum"}).collect()
    assert len(out) == 4 and all(abs(taken - target) <= 1 for _, target, taken in out)


@pytest.mark.parametrize("ids", [[7], [5] * 5000, list(range(4096)), [2**32 - 1, 0, 3] * 50])
def test_packed_blocks_give_back_their_ids(ids):
    ids = np.array(ids[:token_files.BLOCK], np.uint32)
    assert (token_files.unpack_block(memoryview(token_files.pack_block(ids)), len(ids)) == ids).all()


def test_token_files_equal_the_tokenizer(spark):
    texts = ["", "Don't  stop\n\n now.", "x <|endoftext|> y", "été ½3 a_b 'sam", prose(1, 9000), " ", None]
    docs = documents(spark, [(50 - i, t, None) for i, t in enumerate(texts)])
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    out = token_files.token_table(docs, tokenizer_file()).orderBy("doc_id").collect()
    assert len(out) == len(texts)
    for row, text in zip(out, reversed(texts)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_table(docs.limit(0), tokenizer_file()).count() == 0


def test_hadoop_addresses_of_buckets():
    assert token_files.arrow_uri("s3a://bucket/s3a://x") == "s3://bucket/s3a://x"
    assert token_files.arrow_uri("file:///tmp/s3a") == "file:///tmp/s3a"


def test_archives_give_back_their_pages(spark):
    long = "é\r\n\r\n" * 300
    pages = [(1, "http://b.example/x", long), (2, "http://a.example/", long), (3, None, None),
             (4, "http://a.example/?q=1", "short"), (5, "http://a.example/?q=1", "short"), (6, "http://b.example/x", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = web_archive.archive_pages(table).collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    out = {r.page_id: r for r in rows}
    for i, _, html in pages:
        payload, revisit = (html or "").encode(), i in (1, 2)
        assert tuple(out[i])[1:5] == (len(payload), hashlib.sha1(payload).hexdigest(),
                                      "revisit" if revisit else "response", 6 if revisit else None)


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8])
def test_loser_tree_merges_runs(runs):
    pick = random.Random(runs)
    rows = [sorted((pick.choice("abc"), pick.randrange(5), k) for k in range(pick.randrange(20)))
            for _ in range(runs)]
    assert list(web_archive.merge_runs(rows)) == sorted(r for run in rows for r in run)


def test_tokenizer_folder_is_named_by_the_environment():
    assert tokenizer_file().startswith(os.environ["TOKENIZER_DIR"])
