"""Collocations, shards and vector codes, against direct computations on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from carepath.llm import collocations, sharding, vector_codes

SCHEMA = "doc_id long, text string, lang string, rank string, shard string, phrase int"


def phrase_table(rows: list[tuple], threshold: int, most: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        n, frequent = totals[lang], {p: a for p, a in found.items() if a >= threshold and len(p) > 1}
        needless = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 100 * found[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in needless:
                score, _, left, right = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((" ".join(p), a, left, right, n, score))
        scored.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        out += [(lang, rank, *row) for rank, row in enumerate(scored[:most], 1)]
    return sorted(out)


def made_up_texts() -> list[tuple]:
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(40)] + ["café", "naïve", "x\x1cy"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    phrases = ["New York City", "in spite of the weather", "café au lait"]
    rows = []
    for doc in range(400):
        words = draw.choices(vocabulary, weights, k=draw.randrange(0, 60))
        for _ in range(draw.randrange(3)):
            words.insert(draw.randrange(len(words) + 1), draw.choice(phrases))
        text = "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]) for w in words)
        rows.append((text, draw.choice(["en", "en", "fr", None])))
    # Rare until the last shards, nulls, empty and very long texts, and copies.
    rows += [(f"late bloomer number nine {k % 2}", "en") for k in range(60)]
    rows += [(None, "en"), ("", None), (" \t.,;\n", "xx"), ("a b " * 30_000, "long"), ("y" * 100_000, "en")] + [("same old story told again", "de")] * 50
    return rows


def test_collocations_equal_a_direct_count(spark):
    rows = made_up_texts()
    documents = spark.createDataFrame([(k % 7, text, lang, "r", "s", 1) for k, (text, lang) in enumerate(rows)], SCHEMA).repartition(5)
    found = collocations.collocations(documents, threshold=20, most=30)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == phrase_table(rows, 20, 30)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 50)
    texts = ["One two, three. " * 40, "no end " * 30, None, "four"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "text": texts})
    found = [data for _, data in collocations.slices(iter([batch]))]
    assert len(found) > 10 and b"".join(found) == texts[0].lower().encode() + texts[1].encode() + b"\nfour"


def test_a_phrase_is_new_until_all_its_words_were_known():
    codes = np.array([5, 6, 7], np.uint32)
    everything = np.full(1 << (collocations.FILTER_BITS - 3), 255, np.uint8)
    pairs = next(hashes for size, _, hashes, _ in collocations.phrases(codes, "en", everything) if size == 2)
    before = np.zeros_like(everything)  # holds both pairs, as chance matches do, but none of the words
    for place in (pairs >> np.uint64(64 - collocations.FILTER_BITS)).tolist():
        before[place >> 3] |= 1 << (place & 7)
    assert [done.tolist() for *_, done in collocations.phrases(codes, "en", everything, before)][:3] == [[True] * 3, [False] * 2, [False]]


def test_collocation_scores_pass_64_bits(spark):
    big = 3 * 10**14
    counts = [("en", None, 0, 10**16 + 7), ("en", "a", 1, big + 1), ("en", "b", 1, big + 3), ("en", "a b", 2, big)]
    found = collocations.scored(spark.createDataFrame(counts, "lang string, phrase string, size int, n long")).first()
    assert found["score"] == 1000 * big * (10**16 + 7) // ((big + 1) * (big + 3))


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()


def dealt(spark, rows: list[tuple], shards: int) -> list:
    documents = spark.createDataFrame([(i, text, "en", "r", "s", 1) for i, text in rows], SCHEMA)
    return sharding.shard_documents(documents, shards).collect()


@pytest.mark.parametrize("rows", [
    [(k, f"text {k % 50}" * (k % 9)) for k in range(1003)],
    [(7, "copy")] * 500 + [(None, None)] * 300 + [(None, "é"), (1, "")] + [(k, "copy") for k in range(203)],
    [(k, None) for k in range(5)],
    [],
])
def test_shards_hold_every_row_once_and_equal_counts(spark, rows):
    found = dealt(spark, rows, 16)
    expected = Counter((i, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.law == "rows" and r.grown_shard is None and 0 <= r.shard < 16
    counts = [len(slots[k]) for k in range(16)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_one_more_shard_moves_few_rows(spark):
    rows = [(k, "x") for k in range(20_000)]
    before, after = ({r.doc_id: r.shard for r in dealt(spark, rows, n)} for n in (16, 17))
    moved = sum(before[k] != after[k] for k in before)
    assert 20_000 // 17 <= moved < 20_000 // 6  # dealing by remainder would move sixteen of seventeen


def coded(rows: list[tuple]) -> tuple[dict, str]:
    kept = [(i, [math.floor(1024 * float(x)) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    length = 4 * max(1, -(-max((len(v) for _, v, _ in kept), default=0) // 4))
    kept = sorted((i, v + [0] * (length - len(v)), label) for i, v, label in kept)
    width = length // 4
    parts = [[v[width * p : width * (p + 1)] for _, v, _ in kept] for p in range(4)]
    books = [list(x[:256]) for x in parts]

    def match(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for x in parts[p]:
                members[match(x, book)[1]].append(x)
            for k, xs in members.items():
                book[k] = [sum(column) // len(xs) for column in zip(*xs)]
    found, errors = {}, Counter()
    for at, (i, _, label) in enumerate(kept):
        best = [match(parts[p][at], books[p]) for p in range(4)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label)
        errors[label] += found[i][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (code, error, errors[label]) for i, (code, error, label) in found.items()}, digest


@pytest.mark.parametrize("length, count", [(12, 700), (10, 40), (1, 300), (4, 0)])
def test_vector_codes_equal_all_distances(spark, length, count):
    draw = random.Random(length)
    # Few distinct values, so that distances tie.
    rows = [(k, [draw.randrange(-4, 5) / 8 + (0.0003 if k % 3 else 0) for _ in range(length)], draw.choice([None, 1, 2])) for k in range(count)]
    rows += [(9001, None, 1), (9002, [None] * length, 1), (9003, [float("nan")] * length, None), (9004, [float("-inf")] * length, 1)]
    if count == 40:
        rows += [(9005, [0.5], 1), (9006, [], None)]
    vectors = spark.createDataFrame([(*row, "c", 5) for row in rows], "vec_id long, embedding array<double>, label int, code string, error int")
    found = vector_codes.compress(vectors).collect()
    expected, digest = coded(rows)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == expected and len(found) == len(expected)
    assert {r.codebooks_sha256 for r in found} <= {digest}


def test_transform_keeps_distances_and_orders_by_sign_changes():
    basis = vector_codes.transformed(np.eye(16, dtype=np.int64)).T
    assert [int((np.diff(row) != 0).sum()) for row in basis] == list(range(16))
    a, b = np.random.default_rng(1).integers(-999, 999, (2, 5, 11))
    assert (((vector_codes.transformed(a) - vector_codes.transformed(b)) ** 2).sum(axis=1) == 16 * ((a - b) ** 2).sum(axis=1)).all()


def test_components_too_large_for_exact_distances_are_an_error(spark):
    vectors = spark.createDataFrame([(1, [1e9, 0.0, 0.0, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError, match="too large"):
        vector_codes.compress(vectors)
