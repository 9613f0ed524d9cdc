"""Text and vector jobs against brute force and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import language_model, mixing, near_duplicates, neighbours, packing, personal_data, preferences, quality, token_files, toxicity
from sluice.llm.common import tokenizer_file
from sluice.llm.components import components

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "rd", "st", "va", "x")]


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, short and long texts, copies, near copies, a repeated row and columns with clashing names."""
    long = prose(1, 400)
    texts = [None, "", " \n\t", "one two", "One  TWO", long, long.upper(), long + " end", prose(2, 3000), "x" * 50_000, "é😀 " * 60, prose(3, 80)]
    rows = [(i, text, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", i, i) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, score int, row int").repartition(3)


def test_components_match_union_find(spark):
    chosen = random.Random(4)
    links = [(chosen.randrange(300), chosen.randrange(300)) for _ in range(200)]
    parent = list(range(300))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: root(x) for a, b in links if a != b for x in (a, b)}


def test_near_duplicates_match_all_pairs(spark):
    chosen = random.Random(5)
    texts = []
    for seed in range(25):
        words = prose(seed, 200).split()
        for _ in range(4):
            changed = list(words)
            for _ in range(chosen.randrange(8)):
                changed[chosen.randrange(200)] = "changed"
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i].n_shingles for i in range(5)] == [0, 0, 0, 1, 1]
    assert [found[i].component_id for i in range(8)] == [0, 1, 2, 3, 3, 5, 5, 5]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 5, 8, 9, 10, 11]


def test_packing_is_whole_and_tight(docs):
    cut = packing.pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=True)
    rows = packing.pack(cut).collect()
    tokens = {r.doc_id: r.doc_tokens for r in rows}
    assert tokens[0] == tokens[1] == 1 and len(tokens) == 12
    assert sum(r.length for r in rows) == sum(tokens.values()) + tokens[5]
    windows = defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
    for parts in windows.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1].tolist()]
    assert len(windows) <= math.ceil(sum(r.length for r in rows) / packing.WINDOW) + 1
    assert {len(r.ids) for r in packing.windows(packing.pack(cut)).collect()} == {sum(n for _, n in parts) for parts in windows.values()}


def test_prepared_corpus_holds_its_token_ids(spark, docs):
    rows = corpus_pipeline.pack_windows(spark, docs, "").collect()
    assert sum(r.length for r in rows) == sum(len(r.ids) for r in rows) > 0
    assert all(zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 for r in rows)


def test_fullest_window_matches_brute_force():
    chosen = random.Random(6)
    for _ in range(50):
        counts = {chosen.randrange(2, 30): chosen.randrange(1, 4) for _ in range(4)}
        totals = {0}
        for length, n in counts.items():
            totals = {t + k * length for t in totals for k in range(n + 1)}
        found = packing.fullest(counts, 50)
        assert all(found[k] <= counts[k] for k in found)
        assert sum(k * n for k, n in found.items()) == max(t for t in totals if t <= 50)


def test_words_have_the_ids_of_the_whole_text():
    encoder = token_files.WordEncoder(tokenizer_file("word_bpe_49k.json"))
    whole = encoder.known.tokenizer
    text = "It's 'so'. Don'T, don't... (yes). a.b,c;; 12.5%! e\u0301te\u0301, caf\u00e9## x<|endoftext|>. \u0130 $$ a= a=\u0338"
    assert encoder.encode([text.encode(), None]) == [np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), b""]
    # Plain words need no more than the model.
    encoder.known.tokenizer = None
    plain = prose(8, 50)
    assert encoder.encode([plain.encode()]) == [np.array(whole.encode(plain, add_special_tokens=False).ids, "<u4").tobytes()]


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    values = np.sort(np.random.default_rng(1).integers(0, 10**9, 2000))
    coded = token_files.EliasFano.from_bytes(token_files.EliasFano.encode(values).to_bytes())
    assert (coded.values() == values).all() and all(coded.select(i) == values[i] for i in range(0, 2000, 41))
    path, folder = tokenizer_file("word_bpe_49k.json"), tempfile.mkdtemp(prefix="ids-")
    token_files.write_files(docs, folder, path).collect()
    found = sorted((r.doc_id, r.ids_crc32) for r in token_files.read_files(spark, folder).collect())
    encode = Tokenizer.from_file(path).encode
    want = [(r.doc_id, zlib.crc32(np.array([*encode(r.text or "", add_special_tokens=False).ids, 1], "<u4"))) for r in docs.collect()]
    assert found == sorted(want)


def test_likelihoods_match_the_unigram_rule_and_improve_on_it(spark):
    texts = {i: prose(i % 40, 60) for i in range(200)} | {200: None, 201: "unseen"}
    found = {r.doc_id: r for r in language_model.likelihoods(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    tokens = {i: [*(t or "").split(), "<end>"] for i, t in texts.items()}
    count = Counter(w for i, words in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in words)
    floor = sum(count.values()) + 0.1 * (len(count) + 1)
    for i, words in tokens.items():
        assert found[i].base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / floor) for w in words))
        assert found[i].n_known == sum(count[w] > 0 for w in words)
        assert found[i].score < 0


def test_forward_recursion_sums_over_all_paths():
    move, emit = np.array([[0.7, 0.3], [0.4, 0.6]]), np.array([[0.5, 0.1], [0.5, 0.9]])
    model = language_model.HiddenStates(move, emit, np.array([0.6, 0.4]))
    text, total = [0, 1, 1], 0.0
    for path in np.ndindex(2, 2, 2):
        total += model.start[path[0]] * np.prod([emit[x, s] for x, s in zip(text, path)]) * move[path[0], path[1]] * move[path[1], path[2]]
    assert model.log10([np.array([1]), np.array(text)])[1] == pytest.approx(math.log10(total))


def test_personal_data_matches_plain_patterns(spark):
    texts = ["a@b.c_d@e.fr x@@y.z", "1.2.3.4.5 300.1.1.1", "4111 1111 1111 1111, 4111 1111 1111 1112", "😀 +1 (743) 555-3824", "a@" * 5000, "", None]
    found = personal_data.with_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("strict", F.lit(1)))
    found = {r.doc_id: r.spans for r in found.collect()}
    assert [(x.start, x.end) for x in found[0].email] == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[0])]
    assert [x.value for x in found[1].ip] == ["1.2.3.4"]
    assert [x.start for x in found[3].phone] == [2]
    assert not any(found[i][kind] for i in (4, 5, 6) for kind in personal_data.STRICT)


def test_redaction_keeps_columns(docs):
    marked = docs.withColumn("text", F.concat(F.lit("write to a@b.org "), "text"))
    clean = personal_data.redacted(marked)
    assert clean.columns == docs.columns
    assert all(r.text is None or r.text.startswith("write to [EMAIL] ") for r in clean.collect())


def test_toxicity_learns_and_survives_missing_labels(spark, docs):
    rows = [(i, prose(i, 80) + (" vilebad" * 4 if i % 5 == 0 else "")) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    kept = {r.doc_id for r in toxicity.without_toxic(texts, labels).collect()}
    assert len(kept ^ {i for i in range(400) if i % 5}) <= 4
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()


def test_mixture_keeps_all_documents_within_the_limit(spark, docs):
    assert {r.row.doc_id for r in mixing.mixed(docs, mixing.document_tokens()).collect()} == set(range(12))
    rows = spark.range(3000).selectExpr("id as doc_id", "case when id < 2700 then 'a' when id < 2900 then 'b' else 'c' end as source", "10 as n")
    laid = mixing.mixed(rows, F.col("n"), max_passes=3).groupBy("row.source").agg(F.count("*").alias("n"), F.countDistinct("row.doc_id").alias("own"))
    times = {r.source: r.n / r.own for r in laid.collect()}
    assert times["a"] == 1 and 1 < times["b"] < times["c"] and times["c"] == pytest.approx(3, abs=0.02)
    shares = spark.createDataFrame([("a", 0.9), ("b", 0.1)], "source string, share double")
    power = mixing.exponent(shares, entropy=0.5)
    assert mixing.measured(shares, [power])[0][0] == pytest.approx(0.5, abs=1e-6)


def test_quality_figures(spark, docs):
    found = {r.doc_id: r for r in quality.judged(docs.select("doc_id", "text", "lang")).collect()}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 3)}
        assert (found[r.doc_id].n_words, found[r.doc_id].n_repeat_words) == (len(words), len(repeated))


@pytest.mark.parametrize("sent", [0, 5000])
def test_quality_compares_each_language_with_itself(spark, monkeypatch, sent):
    monkeypatch.setattr(quality, "SENT_LANGUAGES", sent)
    rows = [(i, prose(i, 150), f"l{i // 2}") for i in range(400)] + [(400, prose(400, 150)[::-1], "rare"), (401, prose(401, 150)[::-1], None)]
    kept = {r.doc_id for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert 400 in kept and 401 not in kept


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    values = np.random.default_rng(2).normal(size=(600, 8))
    values[100:400] = values[100]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(set)
    monkeypatch.setattr(neighbours, "PART", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).collect():
        found[r.query_id].add(r.vec_id)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hits = 0
    for i in range(0, 600, 20):
        score = np.round(values @ values[i], 9)
        score[i] = -np.inf
        hits += len(found[i] & set(np.lexsort((np.arange(600), -score))[:5].tolist()))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 5 * 30


def test_nearest_vectors_are_found_where_many_lists_are_near(spark):
    values = np.random.default_rng(7).normal(size=(20_000, 128))
    table = pa.table({"vec_id": np.arange(len(values)), "embedding": pa.FixedSizeListArray.from_arrays(values.ravel(), 128).cast(pa.list_(pa.float64()))})
    vectors = spark.createDataFrame(table)
    found = defaultdict(set)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10).collect():
        found[r.query_id].add(r.vec_id)
    hits = sum(len(found[i] & set(np.argsort(-(values @ values[i]))[:11].tolist()) - {i}) for i in range(0, 20_000, 100))
    assert hits >= 0.98 * 10 * 200


def test_preferences_share_the_longest_beginning(spark):
    turns = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "more"), (3, "assistant", "good")]
    rows = [(1, "chosen", *t) for t in turns] + [(1, "rejected", *t) for t in turns[:3]] + [(1, "rejected", 3, "assistant", "bad"), (2, "chosen", 0, None, None)]
    found = {r.pair_id: r for r in preferences.preference_examples(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert found[1].shared_turns == 3 and found[1].prompt.endswith("<|user|>\nmore<|end|>\n")
    assert [(p.text, p.counted) for p in found[1].rejected] == [("<|assistant|>\n", False), ("bad<|end|>\n", True)]
    assert found[1].usable and not found[2].usable
