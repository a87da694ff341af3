"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers see a space and the text.  Their tokens are merged by where they
end: whenever two end at the same byte, a group of tokens is complete.  All
texts of a batch are merged in lockstep: one array holds the place of every text
in both token sequences, each step advances all of them by one token, and texts
that are done leave the array.

No token spans a place where a space follows another character, so texts are cut
there: every distinct word is tokenized once per worker, and long texts advance
in several stretches side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortcast.session import materialize

#: Cuts a text before a space that follows no white space and comes before a word.
_CUT = re.compile(r" (?<=\S )(?= *\S)")
#: Words of a text that advance as one stretch.
STRETCH = 256
#: Texts are handled in groups of about so many characters.
GROUP = 1 << 21
#: Distinct words whose tokens are remembered; beyond them the memory starts anew.
_KNOWN_WORDS = 1_000_000
_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
            "pairs array<long>, times array<long>")


def byte_level_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level tokenizer, which writes each
    byte as one printable character."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte[c] for c in name) if all(c in byte for c in name) else b"" for name in names]


def piece_bytes(tokenizer: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece; ``<0x0A>`` is one byte, the mark U+2581 a space."""
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


class WordTokens(dict):
    """Token ids of words under both tokenizers, as bytes; None for a word that
    one of them does not keep as it is."""

    def __init__(self, byte_level: str, pieces: bytes):
        super().__init__()
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True  # their names in a text are plain text
        self.bytes = byte_level_bytes(self.a), piece_bytes(self.b)
        self.sizes = [np.array([len(x) for x in table]) for table in self.bytes]
        # Ids as text, once for each of the characters that may follow.
        n = max(map(len, self.bytes))
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], object)

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        whole = (" " + word).encode()
        ids = self.a.encode(" " + word, add_special_tokens=False).ids, self.b.encode(word)
        same = all(b"".join(map(table.__getitem__, found)) == whole for table, found in zip(self.bytes, ids))
        self[word] = found = tuple(np.array(x, "<i4").tobytes() for x in ids) if same else None
        return found


@lru_cache(maxsize=1)
def shared_words(byte_level: str, pieces: bytes) -> WordTokens:
    """One memory of words for all tasks of a worker process."""
    return WordTokens(byte_level, pieces)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of two sequences per text, in order.

    ``a_ends`` and ``b_ends`` are the places where the tokens of all texts end;
    text t has the tokens from ``a_first[t]`` and ``b_first[t]`` on, up to those
    of the next one, and both its sequences end at the same place.  Returns the
    two tokens of each link and whether both end there.
    """
    room = len(a_ends) + len(b_ends)
    a_of, b_of, cut = np.full(room, -1), np.empty(room, np.int64), np.zeros(room, bool)
    a, b, stop = a_first[:-1].copy(), b_first[:-1].copy(), a_first[1:]
    at = a + b  # a text has fewer links than tokens
    live = a < stop
    while True:
        if not live.all():
            a, b, stop, at = a[live], b[live], stop[live], at[live]
        if not len(a):
            break
        a_of[at], b_of[at] = a, b
        a_end, b_end = a_ends[a], b_ends[b]
        cut[at] = a_end == b_end
        a += a_end <= b_end
        b += b_end <= a_end
        at += 1
        live = a < stop
    filled = a_of >= 0
    return a_of[filled], b_of[filled], cut[filled]


def align(texts: list[str | None], known: WordTokens) -> list[tuple]:
    """For each text the values that :func:`aligned_tokens` describes."""
    stretches, texts_of = [], []
    for number, text in enumerate(texts):
        words = list(map(known.__getitem__, _CUT.split(text))) if text else []
        if None in words:
            words = []
        for start in range(0, len(words), STRETCH):
            stretches.append([b"".join(ids) for ids in zip(*words[start:start + STRETCH])])
            texts_of.append(number)
        if len(known) > _KNOWN_WORDS:
            known.clear()
    sides = []
    for side, sizes in zip(zip(*stretches) if stretches else ((), ()), known.sizes):
        ids = np.frombuffer(b"".join(side), "<i4").astype(np.int64)
        starts = np.cumsum([0, *(len(x) // 4 for x in side)])
        sides.append((ids, np.cumsum(sizes[ids]), starts, np.repeat(np.array(texts_of, np.int64), np.diff(starts))))
    (a_ids, a_ends, a_first, a_text), (b_ids, b_ends, b_first, b_text) = sides
    a_of, b_of, cut = lockstep(a_ends, b_ends, a_first, b_first)

    def per_text(text: np.ndarray) -> np.ndarray:
        return np.bincount(text, minlength=len(texts))

    n_a, n_b, n_links = per_text(a_text), per_text(b_text), per_text(a_text[a_of])
    n_groups = per_text(a_text[a_of[cut]])
    group = np.cumsum(cut) - cut
    named = _named_groups(a_ids, b_ids, a_of, b_of, group, int(cut.sum()), known.names)
    ends = np.cumsum(n_a + n_b)
    # Equal links of a text are counted together.
    n_codes = len(known.bytes[0]) * len(known.bytes[1])
    keys, times = np.unique(a_text[a_of] * n_codes + a_ids[a_of] * len(known.bytes[1]) + b_ids[b_of],
                            return_counts=True)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * n_codes)
    return [(int(n_a[t]), int(n_b[t]), int(n_groups[t]), int(n_links[t]),
             "".join(named[ends[t] - n_a[t] - n_b[t]:ends[t]])[:-1],
             keys[bounds[t]:bounds[t + 1]] - t * n_codes, times[bounds[t]:bounds[t + 1]])
            for t in range(len(texts))]


def _named_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_of: np.ndarray, b_of: np.ndarray,
                  group: np.ndarray, n_groups: int, names: np.ndarray) -> list[str]:
    """All ids as text in the order of groups, first those of A, each with the
    mark that follows it."""
    placed = np.empty(len(a_ids) + len(b_ids), np.int64)
    sides = []
    for ids, of in ((a_ids, a_of), (b_ids, b_of)):
        own = np.empty(len(ids), np.int64)
        own[of] = group
        sides.append((own, np.cumsum(np.bincount(own, minlength=n_groups))))
    (a_group, a_upto), (b_group, b_upto) = sides
    n = len(names) // 3
    a_last = np.append(a_group[1:] != a_group[:-1], True)[:len(a_ids)]
    b_last = np.append(b_group[1:] != b_group[:-1], True)[:len(b_ids)]
    placed[np.arange(len(a_ids)) + np.append(0, b_upto)[a_group]] = a_ids + a_last * n
    placed[np.arange(len(b_ids)) + a_upto[b_group]] = b_ids + b_last * 2 * n
    return names[placed].tolist()


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) aligned under two tokenizers, given as the
    contents of their files; other columns are ignored.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the smallest groups of tokens
    that cover the same bytes, ``n_links`` the pairs of tokens that share bytes.
    ``groups`` has the ids (``a1,a2|b1;a3|b2,b3``).  ``pairs`` has each distinct
    linked pair, as A's id times the size of B's vocabulary plus B's id, and
    ``times`` how many links it has.  Null and empty texts, and texts that one of
    the tokenizers does not keep byte for byte, have no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared_words(byte_level, pieces)
        for batch in batches:
            texts, start = batch.column("text").to_pylist(), 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and size < GROUP:
                    size += len(texts[stop] or "")
                    stop += 1
                found = zip(*align(texts[start:stop], known))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start),
                     *(pa.array(list(values), kind) for values, kind in zip(found, kinds))], names)
                start = stop

    names = ["doc_id", *(column.split()[0] for column in _ALIGNED.split(", "))]
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id long, {_ALIGNED}"))


def alignment_strength(docs: DataFrame, byte_level: str, pieces: bytes,
                       max_shipped: int = 2_000_000) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``
    per document.

    A pair of ids counts as often as it is linked in all documents.  ``n_best``
    is the number of links whose pair has the highest count of all pairs with
    its B id, ``count_sum`` the sum of the counts over all links.  Repeated rows
    are rows of their own.  Without tokens the numbers are 0 and the digest of
    the groups is empty.  Up to ``max_shipped`` distinct pairs go to every task,
    which saves shuffling the links; more are joined.
    """
    n_b = SentencePieceProcessor(model_proto=pieces).get_piece_size()
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned_tokens(docs, byte_level, pieces).select(
        F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups"),
        "alignments")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = materialize(links.groupBy("pair").agg(F.sum("times").alias("count"))
                         .withColumn("b", F.col("pair") % n_b), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = materialize(counts.join(highest, "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-strength")
    if counts.count() <= max_shipped:
        counts = F.broadcast(counts)
    strength = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.join(strength, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
