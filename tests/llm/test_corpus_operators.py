"""Corpus operators against brute force, exact round trips and held-out labels, on rows built here."""

from __future__ import annotations

import os
import re
import time
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import decontaminate, packing, shards, simhash, token_store, tokens, word_hashes
from ledgerlens.llm.decontaminate import find_contamination
from ledgerlens.llm.neighbours import _best, nearest
from ledgerlens.llm.pseudonyms import pseudonymise
from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.toxicity import score_toxicity
from ledgerlens.llm.url_filter import Rule, judge_urls

DOCS = "doc_id long, text string"
RNG = np.random.default_rng(3)
VOCABULARY = ["".join(RNG.choice(list("abcdeinorst"), 5)) for _ in range(300)]
ODD_TEXTS = [None, "", " \n ", "one", "ONE two", "é\x1cb !\x1c x  don't", "tail  \n\n x\t\ty  "]


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n))


@pytest.mark.parametrize("broadcast_bytes", [decontaminate.MAX_BROADCAST_BYTES, 0])
def test_contamination_equals_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = [(1, prose(30)), (2, prose(12)), (3, "alpha beta"), (4, "Gamma"), (5, ""), (6, None), (10, prose(30))]
    shared = items[0][1].split()
    texts = [prose(400) + " " + " ".join(shared[5:n]) + " " + prose(9) for n in (14, 15, 16, 30)]
    texts += ["x Alpha, BETA beta gamma.", items[1][1].upper(), items[0][1] + "; " + items[6][1]] + ODD_TEXTS

    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall((t or "").encode().lower().decode())
    expected = {}
    for n, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            size = min(10, len(w))
            windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        expected[n] = (len(own), len(hit), sorted(found))
    got = find_contamination(spark.createDataFrame(list(enumerate(texts)), DOCS),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == expected
    assert expected[0][1] == 0 and expected[1][1] == 10


def test_no_documents_and_no_benchmark(spark):
    docs, none = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in find_contamination(docs, items).collect()] == [0]
    assert find_contamination(none, items).count() == simhash.near_duplicates(none).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(60) for _ in range(40)]
    texts = base + [b + " " + prose(1) for b in base[:20]] + base[:5] + ODD_TEXTS
    prints = [simhash.fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got} == {
        n: (p, c) for n, (p, c) in enumerate(zip(prints, component))}


def test_golay_keys_meet_within_three_bits():
    words = RNG.integers(0, 2 ** 64, 2000, dtype=np.uint64)
    near = words.copy()
    for _ in range(3):
        near ^= np.uint64(1) << RNG.integers(0, 64, len(near), dtype=np.uint64)
    left, right = simhash.segment_keys(words.view(np.int64))[0], simhash.segment_keys(near.view(np.int64))[1]
    assert all(len(np.intersect1d(a, b)) for a, b in zip(left, right))


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_tokenizer(file):
    definition = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    plain = Tokenizer.from_str(definition)
    texts = [prose(50).replace("e ", "É, "), "ΑΣ ΟΔΟΣ. 12,5!? ab|c", "á b　c", "END <|endoftext|>\n a<|endoftext|>b,"] + ODD_TEXTS
    got = [np.frombuffer(b, "<u4").tolist() for b in tokens.Encoder(definition).encode(texts)]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    plain.encode_special_tokens = True
    got = [np.frombuffer(b, "<u4").tolist() for b in tokens.Encoder(definition, special_as_text=True).encode(texts)]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_store_round_trip_and_random_access(spark, scratch):
    ids = RNG.integers(0, 2 ** 32, 3000, dtype=np.uint64).astype(np.uint32) >> RNG.integers(0, 32, 3000).astype(np.uint32)
    levels = token_store.encode_levels(ids)
    assert (token_store.decode_levels(levels) == ids).all()
    assert [token_store.token_at(levels, i) for i in range(3000)] == ids.tolist()

    definition = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [prose(30) for _ in range(50)] + ODD_TEXTS
    token_store.write_store(spark.createDataFrame(list(enumerate(texts))[::-1], DOCS), f"{scratch}/store", definition, 2)
    start = 0
    for row, own in zip(sorted(token_store.read_store(spark, f"{scratch}/store").collect()), tokens.Encoder(definition).encode(texts)):
        assert row["start"] == start and bytes(row["ids"]) == own + (2).to_bytes(4, "little")
        start += len(row["ids"]) // 4


def test_single_tokens_equal_whole_documents(spark, scratch):
    definition = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [prose(int(n)) for n in RNG.integers(1, 200, 40)] + ODD_TEXTS
    token_store.write_store(spark.createDataFrame(list(enumerate(texts)), DOCS), f"{scratch}/store", definition, 2)
    whole = {r["doc_id"]: np.frombuffer(r["ids"], "<u4") for r in token_store.read_store(spark, f"{scratch}/store").collect()}
    wanted = [(int(d), int(p)) for d, p in zip(RNG.integers(0, 60, 900), RNG.integers(-3, 300, 900))]
    wanted += [(d, len(t) - 1) for d, t in whole.items()] * 2 + [(None, 0), (1, None)]
    rows = token_store.read_tokens(spark, f"{scratch}/store", spark.createDataFrame(wanted, "doc_id long, position int")).collect()
    expected = {(d, p): whole[d][p] for d, p in wanted if d in whole and p is not None and 0 <= p < len(whole[d])}
    assert len(rows) == len(expected) and {(r["doc_id"], r["position"]): r["token"] for r in rows} == expected


def test_packing_is_gapless_and_tight(spark):
    definition = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [prose(int(n)) for n in RNG.integers(1, 90, 200)] + ODD_TEXTS
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), DOCS), definition, 0, 64).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    sums = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == sums.cumsum() - rows["length"]).all() and sums.sum().max() <= 64
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 64 + 1
    for doc, pieces in rows.sort_values("piece").groupby("doc_id"):
        whole = next(tokens.Encoder(definition).encode([texts[doc]])) + bytes(4)
        assert b"".join(map(bytes, pieces["content"])) == whole and (pieces["length"].iloc[1:] == 64).all()


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, scratch):
    texts = [prose(5) for _ in range(300)] + ODD_TEXTS + ["same"] * 100
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    shards.write_shards(docs, f"{scratch}/shards", 4, bucket_bytes=1000)
    rows = shards.read_shards(spark, f"{scratch}/shards").withColumn("grown", shards.shard_of(F.col("doc_id"), 5)).toPandas()
    assert len(rows) == len(texts) and set(rows["shard"]) == {0, 1, 2, 3}
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])
    assert ((rows["grown"] == rows["shard"]) | (rows["grown"] == 4)).all() and (rows["grown"] == 4).any()


def test_shards_keep_columns_with_clashing_names(spark, scratch):
    docs = spark.createDataFrame([(1, "a", 5, "x", "y"), (2, None, None, None, "z")],
                                 f"{DOCS}, Shard int, first string, shard_ string")
    shards.write_shards(docs, f"{scratch}/clashing", 2)
    rows = shards.read_shards(spark, f"{scratch}/clashing").orderBy("doc_id").select("doc_id", "text", "Shard__", "first_", "shard_")
    assert [tuple(r) for r in rows.collect()] == [(1, "a", 5, "x", "y"), (2, None, None, None, "z")]


def test_pseudonyms_keep_formats_links_and_other_text(spark):
    # Made-up personal data.
    texts = ["card 4111 1111 1111 1111, again 4111111111111111", "no card 4111111111111112", "1999-02-28 and 28.02.1999",
             "1999-02-30", "at 10.1.2.3 or 10.1.2.300", "a.b7@mail.example", "(212) 555-0199 or +1 212 555 0199", "clean 12 text", None, "",
             "+1 (017) 555-7713 or 212-055-0199"]
    got = {r["doc_id"]: r for r in pseudonymise(spark.createDataFrame(list(enumerate(texts)), DOCS), "key", count_col="n").collect()}
    assert [got[i]["n"] for i in range(len(texts))] == [2, 0, 2, 0, 1, 1, 2, 0, 0, 0, 2]
    assert all(got[i]["text"] == texts[i] for i in (1, 3, 7, 8, 9))
    local, abroad = (re.sub(r"\D", "", number) for number in got[6]["text"].split(" or "))
    assert abroad == "1" + local != "12125550199"
    first, second = re.findall(r"(?:\d ?){15}\d", got[0]["text"])
    digits = [int(d) for d in second]
    assert first.replace(" ", "") == second != "4111111111111111"
    assert sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2]) in range(0, 200, 10)
    iso, dotted = re.findall(r"[\d.-]+", got[2]["text"])
    assert iso == "-".join(dotted.split(".")[::-1]) != "1999-02-28"


def test_cards_beside_other_numbers(spark):
    # Made-up personal data: a well-known test card number between other numbers.
    card = "4111111111111111"
    spaced = "4111 1111 1111 1111"
    texts = [card, f"{card} 12/27", f"{spaced} 123", f"row 12 {card}", f"1234 5678 9 {spaced} 2027 1", f"{card} {spaced}",
             f"{card} 212-555-0199", f"{card} 2027-01-10", f"{card} 10.1.2.3", "41 11 11 11 11 11 11 11", "3782-822463-10005 4",
             "12 13 14 15 16 17 18 20"]
    got = [(r["text"], r["n"]) for r in pseudonymise(spark.createDataFrame(list(enumerate(texts)), DOCS), "key", count_col="n")
           .orderBy("doc_id").collect()]
    new = got[0][0]
    new_spaced = " ".join(re.findall("....", new))
    assert new != card and [n for _, n in got] == [1, 1, 1, 1, 1, 2, 2, 2, 2, 1, 1, 0]
    assert [t for t, _ in got[:6]] == [t.replace(card, new).replace(spaced, new_spaced) for t in texts[:6]]
    assert all(t.startswith(f"{new} ") and t[17:] != old[17:] for (t, _), old in zip(got[6:9], texts[6:9]))
    assert got[9][0].replace(" ", "") == new and got[10][0].endswith(" 4") and got[11][0] == texts[11]


def test_ordinary_numbers_stay_and_long_texts_take_seconds(spark):
    # Made-up numbers; one test card number stands among them.
    years = "Sales by year: " + " ".join(str(y) for y in range(2001, 2021))
    counts, numbers = " ".join(str(n) for n in range(1000, 1500)), " ".join(str(n * 7919 % 9973) for n in range(100_000))
    texts = [years, counts, f"{numbers} 4111 1111 1111 1111 {numbers}", "-" * 1_000_000, "a-" * 300_000 + "@"]
    begun = time.monotonic()
    rows = pseudonymise(spark.createDataFrame(list(enumerate(texts)), DOCS), "key", count_col="n").orderBy("doc_id").collect()
    assert time.monotonic() - begun < 60
    assert [r["text"] for r in rows[:2] + rows[3:]] == texts[:2] + texts[3:]
    # Of 200,000 random numbers, few begin four that could be a card.
    assert 1 <= rows[2]["n"] < 2000 and "4111 1111 1111 1111" not in rows[2]["text"]


def test_url_rules_and_model(spark):
    rules = [Rule("org/", "allow"), Rule("a.org/x/", "block")]
    urls = [f"http://w{i}.org/good{i}" for i in range(60)] + [f"http://a.org/x/spam{i}" for i in range(60)]
    urls += ["HTTP://B.A.ORG/x/1?q", "http://corg/x", "http://a.org", "no scheme", None, "", "https://a.org/x?u=http://b/"]
    rows = [r.asDict() for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
            .orderBy("page_id").collect()]
    assert [r["rule"] for r in rows[:120]] == ["org/"] * 60 + ["a.org/x/"] * 60
    assert [(r["host"], r["path"], r["rule"]) for r in rows[120:]] == [
        ("b.a.org", "/x/1", "a.org/x/"), ("corg", "/x", None), ("a.org", "", None), ("", "", None), ("", "", None),
        ("", "", None), ("a.org", "/x", "org/")]
    assert all(r["verdict"] in ("allow", "block") for r in rows)


def test_neighbours_reach_most_of_the_exact_ones(spark):
    vectors = RNG.normal(size=(1500, 16))
    vectors[7] = vectors[3]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = nearest(df, F.col("vec_id") % 50 == 0, 5).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    found = sum(len(set(np.argsort(-scores[q])[:5]) & set(g["vec_id"])) for q, g in got.groupby("query_id"))
    assert got["query_id"].nunique() == 30 and found >= 0.9 * 150
    assert all(abs(scores[r.query_id, r.vec_id] - r.score) < 1e-12 for r in got.itertuples())


@pytest.mark.parametrize("longest", [3, 1000])
def test_neighbours_among_vectors_of_mixed_lengths(spark, longest):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 24))
    vectors *= rng.uniform(0.5, 1, (3000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1] *= longest / np.linalg.norm(vectors[1])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest(df, F.col("vec_id") % 20 == 0, 20).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    shares = [len(set(np.argsort(-scores[q])[:20]) & set(g["vec_id"])) / 20 for q, g in got.groupby("query_id")]
    assert len(got) == 150 * 20 and sum(shares) >= 0.9 * 150


def test_neighbours_are_complete_in_small_tables(spark):
    vectors = np.concatenate([np.eye(6), -np.eye(6)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest(df, F.lit(True), 20).toPandas()
    assert len(got) == 12 * 11 and set(got.groupby("query_id")["vec_id"].nunique()) == {11}
    assert (got[got["rank"] == 11]["score"] == -1).all()


def test_tied_neighbours_are_the_ones_with_smaller_ids():
    vectors = np.random.default_rng(4).integers(0, 2, (400, 12)).astype(float)
    vectors[:, 0] = 1
    rows = pd.DataFrame({"id": np.arange(400), "vector": list(vectors), "asks": False})
    got = _best(pd.concat([rows, rows[:50].assign(asks=True)]), 5)
    for query, found in got.groupby("query_id"):
        others = [i for i in np.argsort(-(vectors @ vectors[query]), kind="stable") if i != query]
        assert found["vec_id"].tolist() == others[:5]


@pytest.mark.parametrize("scorer,mark", [(score_quality, " | "), (score_toxicity, " grumble ")])
def test_classifiers_on_held_out_rows(spark, scorer, mark):
    texts = [prose(60) if i % 3 else prose(20) + mark + prose(10) + mark + prose(10) + mark + prose(9) for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts + ODD_TEXTS)), DOCS)
    taught = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900) if zlib.crc32(str(i).encode()) % 5], "doc_id long, y int")
    scores = {r["doc_id"]: r["score"] for r in scorer(docs, taught, label_col="y").collect()}
    held = [i for i in range(900) if not zlib.crc32(str(i).encode()) % 5]
    assert len(scores) == len(texts + ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i in held]) > 0.95
    empty = scorer(docs, taught.filter("y = 0"), label_col="y")
    assert empty.select("score").distinct().count() == 1


def test_pipeline_filters_judge_rows_without_or_with_shared_ids(spark, scratch):
    item, clean, other = prose(30), prose(60), prose(60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leaks = spark.createDataFrame([(None, item), (1, item), (1, clean), (None, other)], DOCS)
    kept = corpus_pipeline.drop_benchmark_passages(spark, leaks, scratch).collect()
    assert {tuple(r) for r in kept} == {(1, clean), (None, other)} and len(kept) == 2
    copies = spark.createDataFrame([(None, clean), (7, clean), (3, clean), (7, other), (None, item), (None, item)], DOCS)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, copies, scratch).collect()
    assert {tuple(r) for r in kept} == {(3, clean), (7, other), (None, item)} and len(kept) == 3

    marked = [prose(60) if i % 3 else prose(20) + " | " + prose(10) + " | " + prose(10) + " | " + prose(9) for i in range(900)]
    (spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)], "doc_id long, quality int")
     .write.parquet(f"{scratch}/labels.parquet"))
    unnamed = [(None, text) for text in marked[:30]]
    kept = corpus_pipeline.keep_good_quality(spark, spark.createDataFrame(list(enumerate(marked)) + unnamed, DOCS), scratch).collect()
    twins = {r["text"] for r in kept if r["doc_id"] is None}
    assert twins == {r["text"] for r in kept if r["doc_id"] is not None and r["doc_id"] < 30} and 0 < len(twins) < 30


def test_long_words_and_missing_labels(spark):
    """A million letters without a space are scored in a few blocks; without labels all texts get one score."""
    long = ["x" * 1_000_000, "word\n" * 200_000, "one " + "y" * 600_000]
    for overlap in (0, 300):
        assert [sum(1 for _ in word_hashes.word_blocks([t], overlap=overlap)) < 12 for t in long] == [True] * 3
    docs, none = spark.createDataFrame(list(enumerate(long + ODD_TEXTS)), DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scorer in (score_quality, score_toxicity):
        assert len({r["score"] for r in scorer(docs, none).collect()}) == 1
        assert scorer(docs.limit(0), none).count() == 0


def test_toxicity_is_learned_from_long_texts_where_no_others_are_toxic(spark):
    texts = [prose(60) for _ in range(900)] + [f"{prose(400)} {'grumble ' * 40}{prose(400)}" for _ in range(150)]
    labels = [(n, int(n >= 900)) for n in range(len(texts)) if n % 3]
    got = score_toxicity(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in got.collect()}
    held = [n for n in scores if n % 3 == 0]
    assert min(scores[n] for n in held if n >= 900) > max(scores[n] for n in held if n < 900)


def test_no_documents_make_empty_shards(spark, scratch):
    schema = shards.write_shards(spark.createDataFrame([], DOCS), f"{scratch}/none", 3)
    assert shards.read_shards(spark, f"{scratch}/none", schema).count() == 0


def test_pipeline_stages_without_documents(spark, scratch):
    docs = spark.createDataFrame([], "row_key int, " + DOCS + ", n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
