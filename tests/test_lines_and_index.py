"""Metadata line parsing, data-quality kinds and dense indexing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortcast.operators import indexing as ix
from cohortcast.operators.cohorts import cohort_agreement
from cohortcast.operators import songs as sg


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_parse_song_lines_job_reading(spark):
    got = {r["song_id"]: r["artist_ids"] for r in sg.parse_song_lines(
        lines_df(spark, ["s,a,b", "t,a,,", "u,,a", "v", "", ",,", "w, a"])).collect()}
    assert got == {"s": ["a", "b"], "t": ["a"], "u": ["", "a"], "v": [], "w": [" a"]}


def test_documented_pairs_drop_empty_fields(spark):
    pairs = sg.song_artist_pairs(lines_df(spark, ["u,,a", "s,a,b", "s,a,b", "v", ",x", ",,"]))
    assert sorted((r["song_id"], r["artist_id"]) for r in pairs.collect()) == [
        ("s", "a"), ("s", "a"), ("s", "b"), ("s", "b"), ("u", "a")]


def test_compat_pairs_keep_inner_empty_ids(spark):
    pairs = sg.compat_pairs(lines_df(spark, ["u,,a", "t,a,,"]))
    assert sorted((r["song_id"], r["artist_id"]) for r in pairs.collect()) == [
        ("t", "a"), ("u", ""), ("u", "a")]


def test_metadata_issue_kinds(spark):
    lines = ["s1,a", "s1,a",       # repeated
             "s2,a", "s2,b",       # conflict
             "", ",,",             # blank
             "s3",                 # no artist
             "s4,,a",              # empty field
             "s5,a,",              # trailing comma
             "s6, a"]              # space
    got = {r["kind"]: r["lines"] for r in sg.song_metadata_issues(lines_df(spark, lines)).collect()}
    assert got == {"repeated": 1, "conflict": 2, "blank": 2, "no_artist": 1,
                   "empty_field": 1, "trailing_comma": 1, "space": 1}


def test_dense_index_orders_like_a_string_indexer(spark):
    counts = spark.createDataFrame(
        [("b", "x", 1), ("a", "x", 1), ("c", "x", 1), ("c", "y", 1), ("a", "y", 1), ("c", "z", 1)],
        "user_id string, song_id string, play_count long")
    got = {r["user_id"]: r["user_index"] for r in ix.user_index(counts).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_dense_index_is_a_bijection_across_many_partitions(spark):
    rng = random.Random(7)
    # made-up ids with many ties in the count and a few odd strings
    users = [(f"u{rng.randrange(10**6):06d}", rng.randrange(5)) for _ in range(3000)]
    users += [(" spaced ", 2), ("UPPER", 2), ("é-accent", 2), ("", 4)]
    users = list(dict(users).items())
    df = spark.createDataFrame(users, "user_id string, distinct_songs long")
    indexed = ix.dense_index(df, [F.desc("distinct_songs"), F.asc("user_id")], "i",
                             num_partitions=13).collect()
    expected = sorted(users, key=lambda t: (-t[1], t[0].encode("utf-8")))
    got = sorted(indexed, key=lambda r: r["i"])
    assert [r["i"] for r in got] == list(range(len(users)))
    assert [(r["user_id"], r["distinct_songs"]) for r in got] == expected


def brute_force_rand(a: dict, b: dict):
    users = sorted(set(a) & set(b))
    agree = together_a = together_b = together_both = total = 0
    for i, u in enumerate(users):
        for v in users[i + 1:]:
            same_a, same_b = a[u] == a[v], b[u] == b[v]
            total += 1
            agree += same_a == same_b
            together_a += same_a
            together_b += same_b
            together_both += same_a and same_b
    expected = together_a * together_b / total
    adjusted = (together_both - expected) / ((together_a + together_b) / 2 - expected)
    return agree / total, adjusted


def test_cohort_agreement_matches_brute_force(spark):
    rng = random.Random(11)
    # made-up cohort labels for two groupings, plus users only one side knows
    a = {f"u{i}": rng.randrange(4) for i in range(60)}
    b = {u: (c if rng.random() < 0.7 else rng.randrange(5)) for u, c in a.items()}
    b["extra"] = 1
    da = spark.createDataFrame(list(a.items()), "user_id string, cohort_id int")
    db = spark.createDataFrame(list(b.items()), "user_id string, cohort_id int")
    row = cohort_agreement(da, db).first()
    rand, adjusted = brute_force_rand(a, b)
    assert row["users"] == 60
    assert abs(row["rand_index"] - rand) < 1e-12
    assert abs(row["adjusted_rand_index"] - adjusted) < 1e-12
    same = cohort_agreement(da, da).first()
    assert same["rand_index"] == 1.0 and abs(same["adjusted_rand_index"] - 1.0) < 1e-12
