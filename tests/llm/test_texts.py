"""Operations on texts, against results worked out by hand or brute force.
All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cohortcast.llm import (additive_model, boilerplate, chat, contamination, licences, quality_model,
                            quality_rules)

DOCS = "doc_id long, text string, source string, hits string"
WORDS = ["alpha", "beta", "gamma", "delta", "été", "#tag", "x*y", "12"]


def documents(spark, rows):
    """``hits`` is a column of the caller's whose name an operation uses too."""
    return spark.createDataFrame([(i, text, source, "own") for i, text, source in rows], DOCS)


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('bdfgk')}{pick.randrange(10**5)}" for _ in range(n))


def test_snapshots_of_a_longer_conversation_are_left_out(spark):
    said = [("user", "hi"), ("assistant", "yes <|im_end|>"), ("user", None)]
    rows = [(1, k, *said[k]) for k in range(2)] + [(2, k, *said[k]) for k in range(3)]
    rows += [(3, k, *said[k]) for k in range(3)] + [(2, 0, *said[0])]       # a copy, a repeated row
    rows += [(4, 0, "user", "other"), (5, None, None, "no turn"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.format_chats(turns).collect()}
    assert sorted(out) == [2, 4, 5]
    assert (out[2].n_turns, out[2].copies) == (3, 2)
    assert out[2].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes < |im_end|>"
                           "<|im_end|>\n<|im_start|>user\n<|im_end|>")
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_lines_of_many_pages_of_a_site_are_dropped(spark):
    pages = [(i, f"https://A.example/{i}", f"<p>Menu {i % 3}</p><script>x<p></script><p>own &amp; {prose(i, 3)}</p>")
             for i in range(9)] + [(20, None, None), (21, "https://b.example/", "<p>Menu 1</p>")]
    out = {r.page_id: r for r in boilerplate.drop_site_lines(
        spark.createDataFrame(pages, "page_id long, url string, html string"), 0.5).collect()}
    assert len(out) == 11 and out[0].host == "a.example"
    assert all(out[i].n_dropped == 1 and "own & " in out[i].text and "Menu" not in out[i].text for i in range(9))
    assert "Menu" in out[21].text and out[20].text == ""


def measured(text):
    """The rules' measures of a text, by brute force."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_text_measures_equal_brute_force(spark):
    pick = random.Random(5)
    texts = ["", " \n\t", "one", prose(1, 3000) + " " + prose(1, 3000)] + [
        "".join(pick.choice(WORDS) + pick.choice([" ", "  ", "\n", "\t", "\x0b"])
                for _ in range(pick.randrange(60))) for _ in range(60)]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(99, None, "s")]
    out = {r.doc_id: r for r in quality_rules.quality_verdicts(documents(spark, rows)).collect()}
    for i, text, _ in rows:
        r, expected = out[i], measured(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_documents_of_shared_lines_are_rejected_and_copies_are_not(spark):
    notice = "\n".join(prose(100 + k, 10) for k in range(3))
    rows = [(i, f"{notice}\n{prose(i, 4)}", "s") for i in range(150)]         # little of their own
    rows += [(1000 + i, f"{notice}\n{prose(i, 60)}", "s") for i in range(5)]   # much of their own
    rows += [(2000 + i, prose(9, 50), "s") for i in range(30)]                # copies of one text
    docs = documents(spark, rows)
    kept = {r.doc_id: r.text for r in quality_rules.keep_good_documents(docs).collect()}
    assert sorted(kept) == [*range(1000, 1005), *range(2000, 2030)]
    assert kept[1000] == prose(0, 60)
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_documents_that_are_mostly_one_notice_count_each(spark):
    notice = "\n".join(prose(500 + k, 15) for k in range(6))
    rows = [(i, f"{notice}\n{prose(i, 10)}", "s") for i in range(40)]
    rows += [(1000 + i, prose(1000 + i, 60), "s") for i in range(400)]
    kept = quality_rules.keep_good_documents(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(1000, 1400)]


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = additive_model.fit_additive_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert additive_model.fit_additive_model(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_of_documents_kept_out_of_training(spark):
    rows = [(i, prose(i, 80) if i % 2 else " | ".join(["Buy!!"] * 40), None) for i in range(200)]
    docs = documents(spark, rows + [(500, None, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    out = quality_model.score_held_out(docs, labels).toPandas().set_index("doc_id")
    held = out[out.held_out & (out.index < 200)]
    assert len(held) > 20 and (held.predicted == held.index % 2).all() and 0 <= out.score[500] <= 1


def test_licence_notices(spark):
    text = licences.TEXTS["MIT"].split()
    wrapped = "\n".join(" ".join(text[i:i + 9]) for i in range(0, len(text), 9))
    rows = [(1, "words\nReleased under the MIT License.\nmore", None), (2, wrapped, None), (3, None, None),
            (4, "This work is licensed under the GNU General Public License, version 2.", None),
            (5, "They licensed the song to a film.", None), (6, "SPDX-License-Identifier: ISC", None)]
    found = {(r.doc_id, r.line, r.licence) for r in licences.licence_notices(documents(spark, rows)).collect()}
    assert found == {(1, 1, "MIT"), (2, 0, "MIT"), (4, 0, "GPL-2.0"), (6, 0, "ISC")}


@pytest.mark.parametrize("max_bytes", [1 << 20, 150])
def test_contamination_equals_brute_force(spark, max_bytes):
    pick = random.Random(3)

    def text(n):
        return " ".join(pick.choice(["a", "b", "É", "c-d"]) for _ in range(n))

    items = [(k, text(pick.choice([1, 5, 13, 16]) if k else 6)) for k in range(1, 20)] + [(30, None), (None, "a b")]
    items = [(k, t) for k, t in items if t is None or len(t.split()) > 4 or k is None]
    rows = [(i, text(pick.randrange(80)), None) for i in range(60)] + [(98, None, None), (99, "A B", None)]
    docs = documents(spark, rows).select("doc_id", "text")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = {r.doc_id: r for r in contamination.benchmark_hits(docs, benchmark, max_bytes).collect()}
    judged = {r.doc_id: r for r in contamination.contamination(docs, benchmark, max_bytes).collect()}
    for i, document, _ in rows:
        words, hit, found = contamination.plain_words(document), set(), set()
        for item, pattern in items:
            pattern = contamination.plain_words(pattern)
            size = min(13, len(pattern))
            for k in range(len(pattern) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == pattern[k:k + size]:
                        hit.update(range(at, at + size))
                        found |= {str(item)} - {"None"}
        r = out[i]
        assert (r.n_words, sum(h.stop - h.start for h in r.hits), set(r["items"])) == (len(words), len(hit), found)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(judged[i]) == (i, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))


def test_contamination_of_empty_tables(spark):
    docs = documents(spark, [(1, "some words", None)])
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert contamination.contamination(docs.limit(0), items).count() == 0
    alone = contamination.contamination(docs, items.limit(0)).first()
    assert (alone.n_words, alone.n_hit, alone.n_items, alone.contaminated) == (2, 0, 0, False)


def test_contaminated_documents_go_and_columns_stay(spark):
    passage = prose(4, 20)
    docs = documents(spark, [(1, f"{prose(1, 50)} {passage}", None), (2, prose(2, 50), None), (3, None, None)])
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = contamination.keep_uncontaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
