"""Vector codes, token alignment and toxicity scores against plain versions.
All vectors and texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortcast.llm import token_alignment, toxicity, vector_codes
from cohortcast.llm.cover_tree import cover_tree, nearest_entries
from cohortcast.llm.example_index import ExampleIndex
from cohortcast.llm.queries import tokenizer_file
from tests.llm.test_texts import prose


# ------------------------------------------------------------ vector codes

@pytest.mark.parametrize("spread", [3, 400, 10**6])
def test_cover_tree_finds_nearest_entries(spread):
    random = np.random.default_rng(spread)
    points = random.integers(-spread, spread, (1500, 4)) // random.integers(1, 9, (1500, 1))
    points[100:700] = points[0]  # a vector that many rows repeat
    entries = np.concatenate([points[:9], points[3:5], random.integers(-spread, spread, (3, 4))])
    tree = cover_tree(points)
    assert sorted(tree.order) == list(range(1500)) and (tree.children > 0).any()
    for node in range(len(tree.first)):
        own = points[tree.order[tree.first[node]:tree.last[node]]]
        assert np.linalg.norm(own - own[0], axis=1).max() == pytest.approx(tree.radius[node])
        assert (own.sum(axis=0) == tree.sums[node]).all()
    distance = ((points[:, None] - entries) ** 2).sum(axis=2)
    found, counts, sums = nearest_entries(points, tree, entries)
    assert (found == distance.argmin(axis=1)).all()
    assert (counts == np.bincount(found, minlength=len(entries))).all()
    assert all((sums[k] == points[found == k].sum(axis=0)).all() for k in range(len(entries)))


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted(rows, key=lambda row: row[0])
    whole = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 4096).astype(int)
    points = whole.reshape(len(rows), parts, -1)
    books = [points[:entries, p].copy() for p in range(parts)]

    def nearest(p):
        return ((points[:, p, None] - books[p]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for p in range(parts):
            found = nearest(p).argmin(axis=1)
            for k in set(found):
                own = points[found == k, p]
                books[p][k] = [int(x) // len(own) for x in own.sum(axis=0)]
    codes = np.stack([nearest(p).argmin(axis=1) for p in range(parts)], axis=1)
    errors = sum(nearest(p).min(axis=1) for p in range(parts))
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {row[0]: ("".join(f"{c:02x}" for c in code), int(error)) for row, code, error in
            zip(rows, codes, errors)}, hashlib.sha256(numbers.encode()).hexdigest()


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "vec_id long, embedding array<float>, label int, code string, error int")


@pytest.mark.parametrize("n", [5, 300])
def test_vector_codes_equal_plain_ones(spark, n):
    random = np.random.default_rng(n)
    good = [(i * 3, random.normal(size=16).tolist(), int(i % 3) or None) for i in range(n)]
    good += [(1000 + i, good[0][1], 7) for i in range(n)]  # copies of one vector
    odd = [(-1, None, 1), (-2, [1.0, None] * 8, 1), (-3, [float("nan")] * 16, 1), (-4, [float("inf")] * 16, 1),
           (-5, [], 1), (-6, [1.0] * 5, 1)]
    found = vector_codes.compress_vectors(vectors(spark, good + odd).repartition(3)).collect()
    expected, digest = plain_codes(good)
    assert {row.vec_id: (row.code, row.error) for row in found} == expected
    assert {row.codebooks_sha256 for row in found} == {digest}
    labels, totals = {i: label for i, _, label in good}, Counter()
    for i, (_, error) in expected.items():
        totals[labels[i]] += error
    assert all(row.label_error == totals[labels[row.vec_id]] for row in found)


def test_vector_codes_of_odd_tables(spark):
    assert vector_codes.compress_vectors(vectors(spark, []).limit(0)).count() == 0
    huge = [(i, [3e38, -3e38, 0.0], None) for i in (1, 1, None)]  # repeated and missing ids, uneven parts
    assert [row.error for row in vector_codes.compress_vectors(vectors(spark, huge)).collect()] == [0] * 3


# --------------------------------------------------------- token alignment

@pytest.fixture(scope="module")
def tokenizer_files():
    with open(tokenizer_file(), encoding="utf-8") as a, open(
            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_alignment(text, a, b):
    """Ids and linked pairs of a text whose whole was tokenized at once."""
    whole = (" " + (text or "")).encode()
    ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
    tables = token_alignment.byte_level_bytes(a), token_alignment.piece_bytes(b)
    tokens = [[table[i] for i in found] for table, found in zip(tables, ids)]
    if not text or any(b"".join(found) != whole for found in tokens):
        return [], [], [], ""
    ends = [np.cumsum([len(t) for t in found]).tolist() for found in tokens]
    spans = [list(zip([0, *e], e)) for e in ends]
    links = [(ids[0][i], ids[1][j]) for i, (s, e) in enumerate(spans[0]) for j, (u, v) in enumerate(spans[1])
             if s < v and u < e]
    groups, last = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids[k], ends[k]) if last < e <= end)
                               for k in (0, 1)))
        last = end
    return ids[0], ids[1], links, ";".join(groups)


def test_alignment_equals_that_of_whole_texts(spark, tokenizer_files, monkeypatch):
    monkeypatch.setattr(token_alignment, "STRETCH", 7)
    a, b = Tokenizer.from_str(tokenizer_files[0]), SentencePieceProcessor(model_proto=tokenizer_files[1])
    a.encode_special_tokens = True
    texts = [None, "", " ", "   ", "a", " a", "a ", "two  spaces   here ", "line\n  next\n\n end\t tab \n", "\n",
             "naïve café 東京 🙂 don't", "<|endoftext|> </s> <s> <unk>", "a▁b", "\xa0hard\xa0 space", "x" * 3000,
             "\x00 \x1c y", "1234567 == {}[]", "a   b", *(prose(k, 90) for k in range(4)), prose(1, 90)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    plain = [plain_alignment(t, a, b) for t in texts]
    count = Counter(pair for *_, links, _ in plain for pair in links)
    best = Counter()
    for (_, of), n in count.items():
        best[of] = max(best[of], n)
    expected = {i: (len(x), len(y), g.count(";") + 1 if g else 0, len(links),
                    sum(count[pair] == best[pair[1]] for pair in links), sum(count[pair] for pair in links),
                    hashlib.sha256(g.encode()).hexdigest() if g else "")
                for i, (x, y, links, g) in enumerate(plain)}
    for max_shipped in (0, 10**6):
        found = token_alignment.alignment_strength(docs.repartition(3), *tokenizer_files, max_shipped)
        assert {row[0]: tuple(row[1:]) for row in found.collect()} == expected
    assert expected[12][0] == 0 and expected[14][0] > 0
    assert token_alignment.alignment_strength(docs.limit(0), *tokenizer_files).count() == 0


# ---------------------------------------------------------------- toxicity

def test_index_finds_the_most_similar_examples():
    random = np.random.default_rng(4)
    full = random.random((700, 40)) * (random.random((700, 40)) < 0.1)
    full[50:90] = full[50]  # equal examples
    full /= np.maximum(np.linalg.norm(full, axis=1), 1e-9)[:, None]
    example, term = np.nonzero(full)
    index = ExampleIndex(example, term, full[example, term], *full.shape)
    for query in full[::35]:
        terms = np.flatnonzero(query)
        found, similar = index.nearest(terms, query[terms], 12)
        exact = full @ query
        assert similar == pytest.approx(np.sort(exact[exact > 0])[::-1][:12])
        assert exact[found] == pytest.approx(similar) and len(set(found)) == len(found)


def test_terms_are_words_and_stems():
    def terms(text):
        return set((toxicity.text_terms(["other", text]) & toxicity._TERM)[
            toxicity.text_terms(["other", text]) >> toxicity._TERM_BITS == 1].tolist())

    assert terms("Ab, ab!") == terms("ab") and len(terms("ab")) == 1
    assert len(terms("señores")) == 3 and terms("seño") < terms("señores")
    assert not len(toxicity.text_terms([None, "", " .,"]))


def test_toxic_documents_are_found(spark):
    random = np.random.default_rng(6)
    # Invented insults: a word, and a stem with changing ends.
    rows = []
    for i in range(1200):
        words, toxic = prose(i, 60).split(), i % 6 == 0
        for k in range(3 if toxic else 0):
            words.insert(int(random.integers(60)), "Blorkhead!" if i % 4 else f"zwufk{words[k]}")
        rows.append((i, " ".join(words), int(toxic)))
    odd = [(5000, None, None), (5001, "", None), (5002, "blorkhead", None), (5002, "blorkhead", None), (None, "x", None)]
    docs = spark.createDataFrame([(i, text, 0.0) for i, text, _ in rows + odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] + [(None, 1), (7, None), (5001, 3)],
                                   "doc_id long, toxic int")
    found = toxicity.score_held_out(docs, labels).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= row.score <= 1 for row in found)
    truth = {i: label for i, _, label in rows}
    held = [row for row in found if row.held_out and row.doc_id in truth]
    assert len(held) > 150 and np.mean([row.predicted == truth[row.doc_id] for row in held]) > 0.97
    by_id = {row.doc_id: row for row in found}
    assert by_id[5002].predicted == 1 and {x.toxic for x in by_id[5002].evidence} == {1}
    assert by_id[5000].score == by_id[5001].score < 0.1 and not by_id[5000].evidence
    # Without labels nothing is known; without documents nothing is returned.
    assert {row.score for row in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
