"""Training-data jobs over documents, against direct computations on small tables."""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepath.llm import near_dedup, packing, quality_classifier, quality_rules, source_mixing, substring_dedup, text_stats
from carepath.llm.tokens import Encoder, tokenizer_file
from carepath.llm.words import PIECE_BYTES, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, epoch string, label int"
PASSAGE = " ".join(f"shared{k}" for k in range(60))


def words(n: int, name: str) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


def odd_rows() -> list[tuple]:
    """Made up for the test: nulls, empty, very long and repeated texts, and columns named like results."""
    texts = [
        (1, words(80, "a")), (2, words(80, "a")), (2, words(80, "a")), (3, None), (4, ""), (5, " \n\t "), (6, "one two"), (7, "ONE Two"),
        (8, words(79, "a") + " other"), (9, words(40_000, "long")), (10, "x" * 50_000), (None, words(80, "a")), (None, words(70, "n")),
        (11, words(30, "b") + "\n" + PASSAGE + "\n" + words(30, "c")), (12, words(30, "d") + " " + PASSAGE), (13, "naïve café 　 ok\r\n\r\n" + words(55, "é")),
    ]
    return [(i, t, None if i == 4 else "en", None if i == 6 else "s1", 1, "d", "e", 0) for i, t in texts]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark, sf01):
    return spark.read.parquet(f"{sf01}/labels.parquet")


def shingle_set(text: str | None, width: int) -> set:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()


def components(rows: list[tuple], width: int) -> dict[int, int]:
    sets = {i: shingle_set(t, width) for i, t in rows}
    holders, common = defaultdict(list), Counter()
    for i, found in sets.items():
        for x in found:
            common.update((j, i) for j in holders[x])
            holders[x].append(i)
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, j), n in common.items():
        if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
            a, b = sorted((top(i), top(j)))
            root[b] = a
    return {i: top(i) for i in sets}


def test_near_duplicates_match_all_pairs(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    found = {r.doc_id: r for r in near_dedup.near_duplicates(documents, width=4).collect()}
    expected = components(rows, 4)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.n_shingles == len(shingle_set(t, 4)) and r.kept == (expected[i] == i) for i, t in rows for r in [found[i]])


def test_links_hold_when_groups_are_split(spark, monkeypatch):
    """A chain of near copies stays one group where few documents may meet in one task."""
    monkeypatch.setattr(near_dedup, "MEETING_DOCUMENTS", 8)
    monkeypatch.setattr(near_dedup, "FAMILY_SHINGLES", 900)
    rows = [(i, " ".join(f"w{k}" for k in range(i, i + 100))) for i in range(60)] + [(100, words(100, "z"))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 for i in range(60)} | {100: 100}


def test_near_duplicates_of_odd_rows(odd_documents, empty_documents):
    found = near_dedup.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert [groups[i] for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 3, 4, 5, 6, 6, 1]
    assert sorted((r.component_id is None, r.kept) for r in found if r.doc_id is None) == [(False, False), (True, True)]
    assert near_dedup.near_duplicates(empty_documents).count() == 0


def test_word_hashes_follow_words():
    text = ("Ab cd ab\tcd  ef " * (PIECE_BYTES // 15)).encode()
    found = word_hashes(text)
    expected = WORD.findall(text.decode())
    codes = {w: set(found[np.array(expected) == w].tolist()) for w in set(expected)}
    assert len(found) == len(expected) and all(len(c) == 1 for c in codes.values()) and len(set.union(*codes.values())) == 4


def direct_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = WORD.findall(text)
    windows = Counter(zip(found, found[1:], found[2:]))
    inside = {k + j for k in range(len(found) - 2) if windows[tuple(found[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_match_direct_counts(documents, odd_documents):
    for df in (documents, odd_documents):
        got = sorted(tuple(r)[1:6] for r in text_stats.text_counts(df).collect())
        assert got == sorted(direct_counts(r.text) for r in df.select("text").collect())


def test_rules_reject_held_out_low_quality(documents, labels):
    judged = quality_rules.judge(documents, labels).join(labels, "doc_id")
    aside = judged.where(text_stats.held_out(F.col("doc_id")) & ~F.col("base_failed")).toPandas()
    assert (aside.kept == (aside.quality == 1)).mean() > 0.95


def test_rules_of_odd_rows(spark, odd_documents, empty_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = quality_rules.judge(odd_documents, none).collect()
    assert {r.doc_id for r in found if r.kept} == {None, 1, 2, 8, 9, 11, 12, 13}
    assert quality_rules.judge(empty_documents, none).count() == 0


def test_rule_threshold_lies_between_classes():
    value = np.concatenate([np.zeros(300), np.full(60, 0.02), np.full(90, 1.0)])
    order = np.random.default_rng(3).permutation(len(value))
    rules = quality_rules.learn_rules({"symbols_per_word": value[order]}, value[order] == 1)
    assert len(rules) == 1 and 0.3 < rules[0][0].threshold < 0.7


def test_scores_separate_held_out_labels(documents, labels):
    scored = quality_classifier.score_quality(documents, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert len(scored) > 50 and (scored.predicted == scored.quality).mean() > 0.95
    assert scored.score.between(0, 1).all()


def test_every_labelled_document_is_learned_from(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 3 == 0).cast("int").alias("quality"),
                                      F.array(F.col("id").cast("double")).alias("x"))
    numbers = quality_classifier.numbered_by_quality(rows).groupBy("quality").agg(F.min("no"), F.max("no"), F.count_distinct("no"))
    assert sorted(map(tuple, numbers.collect())) == [(0, 0, 19_999, 20_000), (1, 0, 9_999, 10_000)]
    assert quality_classifier.preference_pairs(rows).count() == 20_000
    counts = rows.select("doc_id")
    learned = text_stats.labelled_rows(counts, rows)
    assert learned.count() == counts.where(~text_stats.held_out(F.col("doc_id"))).count() > 20_000


def test_scores_of_odd_rows(spark, odd_documents, empty_documents):
    labels = spark.createDataFrame([(1, 1), (1, None), (999, 0)], "doc_id long, quality int")
    found = quality_classifier.score_quality(odd_documents, labels).collect()
    assert len(found) == odd_documents.count() and {r.score for r in found} == {quality_classifier.GOOD}
    assert quality_classifier.score_quality(empty_documents, labels).count() == 0


def test_repeated_passage_stays_once(odd_documents):
    cleaned = {r.doc_id: r for r in substring_dedup.without_repeats(odd_documents).collect()}
    assert "shared30" in cleaned[11].text and "shared30" not in cleaned[12].text
    assert words(25, "d") in cleaned[12].text and cleaned[9].text == words(40_000, "long") and cleaned[13].removed_words == 0
    assert cleaned[3].text is None and cleaned[4].text == "" and cleaned[10].text == "x" * 50_000
    assert set(odd_documents.columns) <= set(cleaned[1].asDict())


def test_clean_documents_keep_their_text(spark, empty_documents):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"w{k}" for k in rng.integers(0, 3000, 120))) for i in range(200)]
    planted = [(1000 + i, " ".join([words(20, f"p{i}x"), PASSAGE, words(20, f"q{i}x")])) for i in range(30)]
    cleaned = {r.doc_id: r for r in substring_dedup.without_repeats(spark.createDataFrame(rows + planted, "doc_id long, text string")).collect()}
    assert all(cleaned[i].text == text for i, text in rows)
    assert sum(r.text.count("shared") for r in cleaned.values()) < 60 + 29 * 25
    assert substring_dedup.without_repeats(empty_documents).count() == 0


def test_filters_judge_each_row_by_its_own_text(spark, labels):
    good, bad = " ".join(f"{chr(97 + k % 26)}word{k}" for k in range(120)), "spam " * 120
    rows = [(None, good), (None, bad), (7, good + " more"), (7, bad), (7, good + " more"), (8, None), (None, words(90, "other")), (None, words(90, "other"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert not [r for r in quality_rules.accepted(df, labels.limit(0)).collect() if r.text in (None, bad)]
    assert quality_rules.accepted(df, labels.limit(0)).count() == 5
    single = near_dedup.without_near_duplicates(df).collect()  # a row without doc_id has no near duplicates, only copies
    assert sorted(map(str, map(tuple, single))) == sorted(map(str, {(None, good), (7, good + " more"), (7, bad), (8, None), (None, words(90, "other"))}))


def test_repeated_passages_go_whole(spark):
    rng = np.random.default_rng(11)
    vocabulary = np.array([f"{chr(97 + k % 26)}{k}" * (1 + k % 3) for k in range(5000)])
    passages = [" ".join(rng.choice(vocabulary, 50)) for _ in range(400)]
    own = [(" ".join(rng.choice(vocabulary, 40)), " ".join(rng.choice(vocabulary, 40))) for _ in range(1200)]
    rows = [(i, f"{a} {passages[i % 400]}\n{b}") for i, (a, b) in enumerate(own)]
    cleaned = {r.doc_id: r for r in substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(cleaned[i].text == rows[i][1] for i in range(400))
    # A word beside a passage may have the same 8-bit code as the one beside its first copy, and then goes too.
    extra = [cleaned[i].removed_words - 50 for i in range(400, 1200)]
    assert min(extra) == 0 and sum(extra) <= 20
    assert all(cleaned[i].text == f"{own[i][0]} {own[i][1]}" for i, more in enumerate(extra, 400) if not more)


def test_short_lines_and_scripts_without_spaces(spark):
    rng = np.random.default_rng(12)
    chinese = ["".join(chr(k) for k in rng.integers(0x4E00, 0x9000, 100)) for _ in range(3)]
    line = words(13, "notice")
    rows = [(1, chinese[0] + chinese[1]), (2, chinese[2] + chinese[1]), (3, f"{words(40, 'a')}\n{line}"), (4, f"{words(40, 'b')}\n{line}"), (5, f"{PASSAGE} {words(9, 'c')} {PASSAGE}")]
    cleaned = {r.doc_id: r.text for r in substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned == dict(rows) | {2: chinese[2], 5: f"{PASSAGE} {words(9, 'c')} "}


def test_shares_fill_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 10.0), ("a", "x", "2", 100.0), ("a", "y", "1", 100.0), ("b", "x", "1", 500.0)], "domain string, language string, source string, capacity double"
    )
    found = source_mixing.leaf_budgets(leaves, {("a",): 1.0, ("b",): 1.0}, F.lit(200.0)).collect()
    assert {(r.domain, r.language, r.source): round(r.budget, 6) for r in found} == {("a", "x", "1"): 10, ("a", "x", "2"): 40, ("a", "y", "1"): 50, ("b", "x", "1"): 100}


def direct_shares(leaves: dict[tuple, float], weights: dict[tuple, float], budget: float, path: tuple = ()) -> dict[tuple, float]:
    """Budget of each leaf below ``path``: siblings fill up one by one, then the others share what is left."""
    if path in leaves:
        return {path: budget}
    room = {}
    for leaf, capacity in leaves.items():
        if leaf[: len(path)] == path:
            room[leaf[: len(path) + 1]] = room.get(leaf[: len(path) + 1], 0) + capacity
    weight = {node: weights.get(node, 1.0) for node in room}
    shares, open_nodes = {}, set(room)
    while open_nodes:
        level = (budget - sum(shares.values())) / sum(weight[n] for n in open_nodes)
        full = {n for n in open_nodes if room[n] <= level * weight[n]}
        shares |= {n: room[n] if full else level * weight[n] for n in full or open_nodes}
        open_nodes = open_nodes - full if full else set()
    return {leaf: x for node, part in shares.items() for leaf, x in direct_shares(leaves, weights, part, node).items()}


@pytest.mark.parametrize("share, epochs", [(0.3, 1), (0.9, 3)])
def test_mix_equals_direct_prefixes(documents, share, epochs):
    weights = {("all", "en"): 3.0, ("all", "de"): 1.0, ("all", "fr"): 2.0}
    mixed = source_mixing.mix(documents, F.lit("all"), weights, share, epochs, tokenizer_file())
    assert mixed.columns == [*documents.columns, "epoch"]
    rows = documents.select("doc_id", "text", "lang", "source", F.xxhash64(F.lit(17), "doc_id", "text").alias("place")).collect()
    sources = {}
    for r in sorted(rows, key=lambda r: r.place):
        sources.setdefault(("all", r.lang or "", r.source or ""), []).append((r.doc_id, len(encoded(r.text))))
    sizes = {leaf: sum(n for _, n in docs) for leaf, docs in sources.items()}
    budgets = direct_shares({leaf: n * epochs for leaf, n in sizes.items()}, weights, share * sum(sizes.values()))
    want = set()
    for leaf, docs in sources.items():
        drawn = 0
        for epoch, (doc_id, tokens) in ((e, d) for e in range(epochs) for d in docs):
            if drawn >= budgets[leaf] - 1e-3:
                break
            want.add((doc_id, epoch))
            drawn += tokens
    assert sorted((r.doc_id, r.epoch) for r in mixed.collect()) == sorted(want)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_prefix_ends_with_the_document_that_reaches_the_budget(spark, seed):
    rows = [(i, words(10 + i, "s"), "en", "small") for i in range(20)] + [(20, words(5000, "l"), "en", "small")] + [(100 + i, words(100, "b"), "en", "big") for i in range(100)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    drawn = {r.doc_id for r in source_mixing.mix(frame, F.lit("d"), {}, 0.5, 1, tokenizer_file(), seed).collect()}
    size = {i: len(encoded(text)) for i, text, *_ in rows}
    budget = sum(size.values()) / 4
    for ids in (range(21), range(100, 200)):
        assert budget <= sum(size[i] for i in ids if i in drawn) < budget + max(size[i] for i in ids)


def test_mix_of_odd_rows(odd_documents, empty_documents):
    whole = source_mixing.mix(odd_documents, F.lit(None), {}, 2.0, 2, tokenizer_file())
    assert whole.count() == 2 * odd_documents.count()
    assert whole.columns == [*(c for c in odd_documents.columns if c != "epoch"), "epoch"]
    assert source_mixing.mix(empty_documents, F.lit("d"), {}, 0.5, 1, tokenizer_file()).count() == 0


@lru_cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def encoded(text: str | None) -> np.ndarray:
    return np.array([*tokenizer().encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_pieces_encode_like_whole_texts(documents):
    texts = [r.text for r in documents.limit(100).collect()] + [r[1] for r in odd_rows()]
    texts += ["a  b\n\n\nc \n d\t\tx\x1c.\x1c. end ", " lead　\xa0x", "it's  I'm 12 3's", "!!\n!! \n", "\0 \0"]
    assert all(np.array_equal(np.frombuffer(got, "<u4"), encoded(text)[:-1]) for got, text in zip(Encoder(tokenizer_file()).encode(texts), texts))


@pytest.mark.parametrize("group_items", [50_000, 60])
def test_sequences_are_gapless_and_full(documents, monkeypatch, group_items):
    monkeypatch.setattr(packing, "GROUP_ITEMS", group_items)
    packed = packing.pack_documents(documents, tokenizer_file()).toPandas()
    for doc_id, text in documents.limit(40).select("doc_id", "text").collect():
        ids, own = encoded(text), packed[packed.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 2048).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset == ends - packed.length).all() and ends.max() <= 2048
    assert packed.sequence_id.nunique() <= 1.02 * packed.length.sum() / 2048 + 1


def test_packing_of_odd_rows(odd_documents, empty_documents):
    packed = packing.pack_documents(odd_documents, tokenizer_file()).toPandas()
    assert packed.length.sum() == sum(len(encoded(r[1])) for r in odd_rows())
    assert not packed.duplicated(["sequence_id", "offset"]).any()
    assert packing.pack_documents(empty_documents, tokenizer_file()).count() == 0
