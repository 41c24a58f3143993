"""Operators on training text against plain re-statements of what they compute, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import uuid
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keepsake.llm import anomalies, bpe, digests, packing, passages, queries, ranking, rollup, rules, shards, simhash, toxicity, traits

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, row string, key string, label int, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with shared passages, copies, odd white space, NULLs, repeated rows and a very long text."""
    rng = random.Random(4)
    pool = [[rng.choice(["the", "é", "Of", "run", "a,", "tie", "x"]) for _ in range(70)] for _ in range(4)]
    texts = [None, "", "  \n", "A b", "a B", "a B", "<|endoftext|> 'll  x\x1cy", "w" * 70_000, "long text here " * 9_000]
    for _ in range(230):
        out = []
        for _ in range(rng.randrange(4)):
            part, at = rng.choice(pool), rng.randrange(55)
            out += part[at : at + rng.randrange(34)] + [str(rng.randrange(900)) for _ in range(rng.randrange(7))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(out))
    made = [(k, t, "en" if k % 3 else None, "hot" if k % 3 else rng.choice(["s1", "s2", None]), None, 7, "r", "k", k % 2, 0.5) for k, t in enumerate(texts)]
    return [*made, made[20], made[3], (None, texts[30], None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_of_earlier_documents_are_cut(docs, rows):
    first = {}
    for r in rows:
        w = words(r[1])
        for k in range(len(w) - 12 if r[0] is not None else 0):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), 1 << 62), r[0])
    want = collections.Counter()
    for r in rows:
        w = words(r[1])
        gone = [False] * len(w)
        for k in range(len(w) - 12 if r[0] is not None else 0):
            if first[tuple(w[k : k + 13])] < r[0]:
                gone[k : k + 13] = [True] * 13
        want[(r[0], " ".join(x for x, g in zip(w, gone, strict=True) if not g), len(w), sum(gone))] += 1
    got = passages.cut_repeats(docs, 13).select("doc", "kept", "n_words", "n_removed").collect()
    assert collections.Counter(map(tuple, got)) == want
    assert sum(n for *_, n in want) > 500


def test_near_duplicates_are_linked_through_chains(docs, rows):
    def fingerprint(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([fingerprint(r[1]) for r in rows], dtype=np.uint64)
    groups, want = list(range(len(rows))), []
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3):
            groups = [groups[i] if g == groups[j] else g for g in groups]
    for r, p, g in zip(rows, prints, groups, strict=True):
        want.append((r[0], int(p.astype(np.int64)), min(x[0] for x, h in zip(rows, groups, strict=True) if h == g and x[0] is not None)))
    got = simhash.near_duplicates(docs).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)


def test_every_bit_of_a_fingerprint_counts(spark):
    made = [0, 1 << 63, 1 << 63 | 7, 0b11111 << 20, (1 << 64) - 1]
    prints = spark.createDataFrame([(int(np.uint64(x).astype(np.int64)),) for x in made], "print bigint")
    found = {frozenset(int(np.int64(x).astype(np.uint64)) for x in r) for r in simhash.link(prints, 3).collect()}
    assert found == {frozenset((0, 1 << 63)), frozenset((1 << 63, 1 << 63 | 7))}


def test_one_row_of_each_text_stays_and_later_loads_meet_the_index(spark, docs, rows):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    index = f"digests_{uuid.uuid4().hex}"
    got = digests.mark_copies(docs, index, buckets=4, carry=True).collect()
    by_text = collections.defaultdict(list)
    for r in rows:
        by_text[hashlib.sha256(lower(r[1]).encode()).digest()].append(r[0])
    assert len(got) == len(rows)
    for r in got:
        ids = by_text[bytes(r.digest)]
        assert (r.group_size, r.keep_id) == (len(ids), max((x for x in ids if x is not None), default=None))
    assert collections.Counter(bytes(r.digest) for r in got if r.kept) == dict.fromkeys(by_text, 1)
    more = spark.createDataFrame([(9000, "A B"), (9001, "new"), (9002, "NEW")], "doc_id bigint, text string")
    again = {r.id: (r.kept, r.keep_id) for r in digests.mark_copies(more, index, buckets=4).collect()}
    assert again == {9000: (False, 5), 9001: (False, 9002), 9002: (True, 9002)}
    assert spark.table(index).count() == len(by_text) + 1


def test_a_repeated_load_keeps_the_same_rows(spark, docs):
    index = f"digests_{uuid.uuid4().hex}"
    kept = [{(r.id, bytes(r.digest), r.kept, r.keep_id, r.group_size) for r in digests.mark_copies(docs, index, buckets=4, load="monday").collect()} for _ in range(2)]
    assert kept[0] == kept[1] and any(r[2] for r in kept[0])
    assert spark.table(index).count() == len({r[1] for r in kept[0]})
    assert not any(r.kept for r in digests.mark_copies(docs, index, buckets=4, load="tuesday").collect())


def test_a_first_load_meets_the_index_too(docs, monkeypatch):
    kinds, join = [], type(docs).join
    monkeypatch.setattr(type(docs), "join", lambda self, other, on=None, how=None: kinds.append(how) or join(self, other, on, how))
    digests.mark_copies(docs, f"digests_{uuid.uuid4().hex}", buckets=4)
    assert "left_anti" in kinds


def test_counts_of_a_text(docs, rows):
    def count(text):
        w, lines, copies = words(text), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                copies += line in lines
                lines.add(line)
        runs = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), copies, len(again)

    got = traits.text_counts(docs).select("id", *traits.COUNTS[:5]).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter((r[0], *count(r[1])) for r in rows)


def test_tokens_equal_the_library_and_decode_to_the_text(docs, rows):
    from tokenizers import Tokenizer

    file = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(str(file))
    got = bpe.decode(bpe.encode(docs, file.read_text()), file.read_text()).collect()
    want = [(r[0], np.array(library.encode(r[1] or "", add_special_tokens=False).ids, "<u4").tobytes(), r[1] or "") for r in rows]
    assert collections.Counter((r.id, bytes(r.tokens), r.text) for r in got) == collections.Counter(want)


def test_parts_of_odd_words_have_the_tokens_of_the_whole(spark):
    """Accents that combine, letters of other scripts, special tokens and contractions, all made up."""
    from tokenizers import Tokenizer

    file, rng = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(5)
    library = Tokenizer.from_file(str(file))
    signs = [*"abCs'TéÉİßÆ×÷Σς.,!<|>=\u0338\u0301\t\x85²٣中 1_-", "<|endoftext|>", "'LL", "ΑΣ", "e\u0301"]
    made = [(k, "".join(rng.choices(signs, k=rng.randrange(12)))) for k in range(3000)]
    got = packing.pack(spark.createDataFrame(made, "doc_id long, text string"), file.read_text(), capacity=256).collect()
    ids = {k: np.array([*library.encode(x, add_special_tokens=False).ids, 0], "<u4") for k, x in made}
    assert {r.id: r.crc for r in got} == {k: zlib.crc32(x) for k, x in ids.items()}


def test_packed_pieces_fill_sequences_without_gaps(docs, rows):
    from tokenizers import Tokenizer

    file = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(str(file))
    got = packing.pack(docs, file.read_text(), capacity=256).toPandas()
    want = collections.Counter()
    for r in rows:
        ids = np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((r[0], k // 256, k, len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256])) for k in range(0, len(ids), 256))
    plain = lambda r: (None if np.isnan(r[0]) else int(r[0]), *map(int, r[1:]))
    assert collections.Counter(plain(r) for r in got[["id", "piece", "start", "length", "crc"]].to_numpy(float)) == want
    total = sum(len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    assert got.length.sum() == total
    placed = got.sort_values(["sequence", "offset"])
    assert (placed.offset == placed.groupby("sequence").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence").length.sum().max() <= 256
    assert got.sequence.nunique() <= -(-total // 256) * 1.02 + 1


def test_shards_have_equal_counts_and_the_same_mixture(docs, rows):
    got = shards.interleave(docs, 7, seed=3).toPandas()
    counts = got.groupby("shard").size()
    assert len(got) == len(rows) and counts.max() - counts.min() <= 1 and len(counts) == 7
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in got.groupby("shard"))
    source = {r[0]: r[3] for r in rows}
    hot = got[got.id.map(source) == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2


def test_token_totals_follow_changes_once_per_batch(spark, tmp_path):
    store = rollup.TokenTotals(spark, str(tmp_path / "totals"))
    change = lambda *r: spark.createDataFrame(r, "source string, lang string, tokenizer string, sign int, tokens bigint")
    assert store.totals().count() == 0
    assert store.commit("1", change(("a", "en", "v1", 1, 10), ("a", "en", "v1", 1, 5), (None, "en", "v1", 1, 0)))
    assert not store.commit("1", change(("a", "en", "v1", 1, 99)))
    assert store.commit("2", change(("a", "en", "v1", -1, 10), ("a", "en", "v1", 1, 12), (None, "en", "v1", -1, 0)))
    assert [tuple(r) for r in store.totals().collect()] == [("a", "en", "v1", 2, 17)]


def test_token_totals_of_a_history_equal_a_count_of_what_stands(spark, tmp_path):
    """Made-up texts that come, change and go; a batch that failed halfway is sent again."""
    from tokenizers import Tokenizer

    file = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(str(file))
    rows = [
        ("a", "en", "one two", 1, None), ("a", "en", "old words here", 1, 2), ("a", "en", "new words", 2, None), ("b", None, "all gone", 1, 3), (None, "en", None, 2, None),
        ("a", "en", "never seen", 2, 2), ("c", "en", "not added", None, 2), ("a", "en", "one two", 3, None), ("b", "tr", "", 3, None),
    ]
    counted = rollup.count_tokens(spark.createDataFrame(rows, "source string, lang string, text string, added int, removed int"), file.read_text(), "v1")
    store = rollup.TokenTotals(spark, str(tmp_path / "totals"))
    assert store.follow(counted.where("added = 1").withColumn("removed", F.lit(None).cast("int"))) == 1
    assert store.follow(counted) == 2 and store.follow(counted) == 0
    want = collections.defaultdict(lambda: [0, 0])
    for source, lang, text, added, removed in rows:
        if added and not removed:
            want[source, lang, "v1"][0] += 1
            want[source, lang, "v1"][1] += len(library.encode(text or "", add_special_tokens=False).ids)
    assert {tuple(r[:3]): list(r[3:]) for r in store.totals().collect()} == want
    assert rollup.TokenTotals(spark, str(tmp_path / "none")).follow(counted.limit(0)) == 0


def test_toxic_words_are_learned(spark):
    rng = random.Random(1)
    text = lambda bad: " ".join([rng.choice("one two three four five six".split()) for _ in range(30)] + ["vile"] * bad)
    made = spark.createDataFrame([(text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)], "text string, label int")
    model = toxicity.learn(made)
    seen = spark.createDataFrame([(text(1), 1.0), (text(0), 0.0), (None, 0.0), ("", 0.0)], "text string, score double")
    scored = [(r.row.score, r.score >= 0.7) for r in toxicity.score(seen, model).collect()]
    assert scored == [(1.0, True), (0.0, False), (0.0, False), (0.0, False)]


def test_rules_part_unseen_rows(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 1, (3000, 3))
    y = ~((x[:, 0] > 0.6) & (x[:, 1] < 0.5))
    made = spark.createDataFrame([(*map(float, a), int(b)) for a, b in zip(x, y, strict=True)], "a double, b double, c double, label int")
    model = rules.learn(made.limit(2000), ["a", "b", "c"])
    right = made.where(F.col("label") == (model.score() >= 0.5).cast("int")).count()
    assert right > 2850 and len(model.rules) < 60


def test_odd_rows_stand_out_in_the_forest(spark):
    rng = np.random.default_rng(2)
    made = spark.createDataFrame([(float(a), float(b), 1) for a, b in rng.normal(0, 1, (2000, 2))] + [(9.0, 9.0, 0)] * 5 + [(None, None, 1)], "a double, b double, label int")
    scored = anomalies.score(made, anomalies.fit(made, ["a", "b"])).select("row.*", "oddness")
    limit = anomalies.threshold(scored)
    assert scored.where(F.col("oddness") >= limit).where("label = 0").count() == 5
    assert scored.where(F.col("oddness") >= limit).where("label = 1").count() <= 4


def test_texts_that_are_odd_in_any_way_are_dropped(spark, tmp_path):
    rng = random.Random(7)
    pool = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(300)]
    lines = lambda n: [" ".join(rng.choices(pool, k=9)) for _ in range(n)]
    # Made-up faults: stuttered words, a short line again and again, and symbols between words.
    faults = [lambda: " ".join(w for w in rng.sample(pool, 12) for _ in range(5)), lambda: "\n".join(x for line in lines(6) for x in (line, "so it goes")), lambda: " # ".join(rng.sample(pool, 40))]
    made = [(k, "\n".join(lines(rng.randrange(4, 12))), 1) for k in range(600)] + [(600 + k, faults[k % 3](), 0) for k in range(30)]
    table = spark.createDataFrame(made, "doc_id bigint, text string, quality int")
    table.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    table.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    got = queries.quality_anomalies(spark, str(tmp_path)).where("not base_failed").collect()
    assert sum(r.doc_id >= 600 for r in got) == 30
    assert not [r.doc_id for r in got if r.kept and r.doc_id >= 600]
    assert sum(r.kept for r in got) >= 598


def test_the_threshold_counts_every_labelled_row(spark):
    made = spark.range(120_000).select((F.col("id") % 2).cast("int").alias("label"), F.when(F.col("id") % 2 == 1, 0.4).otherwise(0.6).cast("double").alias("oddness"))
    assert anomalies.threshold(made) == np.nextafter(0.4, 1)
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, 1).otherwise(0).alias("label"), (F.col("id") / 4000).alias("oddness"))
    assert anomalies.threshold(rows) == np.nextafter(2997 / 4000, 1)


def test_the_least_hashes_are_drawn(spark):
    rows = spark.range(30_000).select(F.xxhash64("id").alias("draw"), "id")
    for n in (0, 1, 900, 29_990, 30_000, 99_999):
        assert {r.id for r in ranking.least(rows, "draw", n).collect()} == {r.id for r in rows.orderBy("draw").limit(n).collect()}


def test_samples_draw_equal_rows_one_by_one(spark):
    made = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("double").alias("a"), (F.col("id") % 2).cast("int").alias("label"))
    assert (anomalies.fit(made, ["a"], sample=400).trees[0].feature >= 0).any()
    assert rules.learn(made, ["a"], settings=rules.Settings(rows=400)).rules
    texts = made.withColumn("text", F.when(F.col("label") == 1, "so vile").otherwise("so fine"))
    model = toxicity.learn(texts, toxicity.Settings(rows=400))
    assert [r.score >= 0.7 for r in toxicity.score(texts.where("doc_id < 2").orderBy("doc_id"), model).collect()] == [False, True]


def test_empty_tables_give_empty_results(empty):
    folder = Path(os.environ["TOKENIZER_DIR"])
    vocabulary = (folder / "byte_bpe_50k.json").read_text()
    model = toxicity.learn(empty)
    for found in (
        passages.cut_repeats(empty), simhash.near_duplicates(empty), digests.mark_copies(empty, f"digests_{uuid.uuid4().hex}"), traits.text_counts(empty),
        bpe.decode(bpe.encode(empty, vocabulary), vocabulary), packing.pack(empty, (folder / "word_bpe_49k.json").read_text()), shards.interleave(empty, 3),
        toxicity.score(empty, model), anomalies.score(empty, anomalies.fit(empty, ["score"])), empty.select(rules.learn(empty, ["score"]).score()),
    ):
        assert found.count() == 0
