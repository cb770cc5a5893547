"""Operators on documents against brute force, with odd rows that the tests make up."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import exact_dedup, jobs, mixing, packing, quality, simhash, token_counts
from orderlens.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, lang string, copies string, row string, print string"
LONG = "word after word " * 9_000
ODD_TEXTS = [None, "", " ", "\n", "One line.", "one LINE.", "One line.", "a b", "a  b", "é ñ ß ü", LONG,
             LONG + "end", "x" * 5_000, "<|endoftext|> as text", "Four words are here", "four words ARE here"]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: nulls, empty and very long texts, repeated rows and clashing column names."""
    rows = [(n, text, "en" if n % 2 else None, "a", None, "b") for n, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_exact_duplicates(odd, empty):
    groups = defaultdict(list)
    for row in odd.collect():
        groups[row.text or ""].append(row.doc_id)
    want = [(n, max(ids), len(ids), n == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for n in ids]
    assert sorted(map(tuple, exact_dedup.exact_duplicates(odd).collect())) == sorted(want)
    unnamed = odd.withColumn("doc_id", F.lit(None).cast("long"))
    assert all(row.kept and row.keep_id is None for row in exact_dedup.exact_duplicates(unnamed).collect())
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_directory_splits_overfull_buckets():
    slots = dict.fromkeys(range(16), 1) | {5: 40}
    buckets = exact_dedup.split_buckets(slots, 4, 10)
    assert [slot for low, high, _ in buckets for slot in range(low, high + 1)] == list(range(16))
    assert (5, 5, 4) in buckets and (8, 15, 1) in buckets


def test_simhash_components(odd, empty, spark):
    def plain(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        from xxhash import xxh64_intdigest
        hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    got = by_id(simhash.simhash_components(odd))
    prints = {n: plain(text) for n, text in enumerate(ODD_TEXTS)}
    assert {n: int(row.fingerprint, 16) for n, row in got.items()} == prints
    label = {n: n for n in prints}
    for _ in prints:
        label = {a: min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    assert {n: row.component_id for n, row in got.items()} == label
    assert simhash.simhash_components(empty).count() == 0


def test_close_links_of_large_groups(spark):
    random = np.random.default_rng(3)
    centres = random.integers(-2**63, 2**63, 4)
    values = {int(c) ^ sum(1 << int(b) for b in random.choice(60, random.integers(0, 4), replace=False))
              for c in centres for _ in range(60)}
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    near = [(a, b) for a in values for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    links = [tuple(link) for link in simhash.close_links(prints, 3, block_rows=20).collect()]

    def components(pairs) -> dict[int, int]:
        label = {v: v for v in values}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                least = min(label[a], label[b])
                changed |= label[a] != label[b]
                label[a] = label[b] = least
        return label

    assert components(links) == components(near)


def test_token_counts_equal_the_tokenizer(odd, empty):
    from tokenizers import Tokenizer
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(odd, path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 512)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_chunks_are_spliced_at_common_boundaries():
    from orderlens.llm.tokens import WordEncoder
    encoder = WordEncoder(jobs.tokenizer_file("byte_bpe_50k.json"))

    def encode(part):
        pieces = encoder.pieces([part])[0]
        return (np.cumsum([len(p) for p in pieces]), np.cumsum([len(encoder.memo[p]) // 4 for p in pieces]))

    for text in (LONG[:5_000], "x" * 700 + " y" * 300, " \n " * 400, "ab cd" * 500):
        whole = len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        for chunk, overlap in ((64, 4), (100, 30), (1_000, 10)):
            assert token_counts.splice_counts(text, encode, chunk, overlap) == whole


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_is_an_exact_round_trip(odd, empty, vocabulary):
    from tokenizers import Tokenizer
    path = jobs.tokenizer_file(vocabulary)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd, path, end_id=1, capacity=512).collect()
    bins = defaultdict(list)
    for row in rows:
        ids = tokenizer.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [1]
        part = np.array(ids[row.start:row.start + row.length], "<u4")
        assert len(part) == row.length and zlib.crc32(part.tobytes()) == row.ids_crc32
        assert row.start == 512 * row.piece and (row.length == 512 or row.start + row.length == len(ids))
        bins[row.sequence_id].append((row.offset, row.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert packing.pack_documents(empty, path, end_id=1).count() == 0


def test_plan_wastes_little():
    random = np.random.default_rng(1)
    lengths = np.clip(random.lognormal(6, 1.2, 20_000).astype(int), 1, 4096)
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    plan = packing.plan_bins(counts, 4096)
    used = int((plan["first"] + plan["count"]).max())
    placed = (plan["each"] * plan["count"]).groupby(plan["length"]).sum().to_dict()
    assert placed == counts and used <= 1.01 * lengths.sum() / 4096 + 1


def test_quality_of_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality.score_quality(docs, labels)
    held = scored.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in held]) > 0.9
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_quality_of_odd_rows(odd, empty, spark):
    labels = spark.createDataFrame([(4, 1), (10, 0), (3, None), (None, 1)], "doc_id long, quality int")
    scores = by_id(quality.score_quality(odd, labels))
    assert len(scores) == len(ODD_TEXTS) and scores[0].score == scores[1].score
    assert quality.score_quality(empty, labels.limit(0)).count() == 0


def test_interactions_in_linear_time():
    random = np.random.default_rng(2)
    model = quality.FactorisationMachine(0.3, random.normal(size=quality.BUCKETS + quality.STATISTICS),
                                         random.normal(size=(quality.BUCKETS + quality.STATISTICS, quality.FACTORS)))
    buckets, statistics = np.array([3, 50, 700]), random.normal(size=(1, quality.STATISTICS))
    x = np.zeros(quality.BUCKETS + quality.STATISTICS)
    x[buckets], x[quality.BUCKETS:] = quality.FEW_WORDS ** -0.5, statistics
    used = np.flatnonzero(x)
    pairs = sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in used for j in used if i < j)
    score = model.sums(np.zeros(3, int), buckets, statistics)[0][0]
    assert np.isclose(score, 0.3 + model.linear @ x + pairs, rtol=1e-4)


def test_mixture_reaches_its_weights(spark, medium_dir, odd, empty):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    weights = {"en": 0.25, "de": 0.25, "fr": 0.25, "es": 0.25}
    path = jobs.tokenizer_file("word_bpe_49k.json")
    model = mixing.learn_domains(docs, "doc_id", "text", "lang")
    measured = mixing.measure_documents(docs, model, path, "doc_id", "text")
    mixture = mixing.fit_mixture(measured, model, weights, total_tokens=250_000)
    # Each document is packed with an end token, which isn't part of its text.
    sizes = packing.token_pieces(docs, path, 1, 4096).groupBy("doc_id").agg((F.sum("length") - 1).alias("n"))
    assert measured.join(sizes, F.col("id") == F.col("doc_id")).where("tokens <> n").count() == 0
    rated = docs.select("doc_id", "lang", mixture.rate(F.col("text")).alias("rate")).join(sizes, "doc_id")
    shares = {r.lang: r.n / 250_000 for r in rated.groupBy("lang").agg(F.sum(F.expr("rate * n")).alias("n")).collect()}
    assert mixture.miss < 0.001 and all(abs(shares[name] - 0.25) < 0.01 for name in weights), shares
    known = mixing.document_rates(measured, mixture).join(rated.withColumnRenamed("rate", "again"), "doc_id")
    assert known.where("abs(rate - again) > 1e-9").count() == 0
    few = mixing.fit_mixture(mixing.measure_documents(odd, model, path, "doc_id", "text"), model, weights, least=1.0)
    kept = mixing.mix_documents(odd, few)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == set(range(len(ODD_TEXTS)))
    # Texts are classified once.
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    nothing = mixing.learn_domains(empty, "doc_id", "text", "lang")
    measured = mixing.measure_documents(empty, nothing, path, "doc_id", "text")
    assert mixing.document_rates(measured, mixing.fit_mixture(measured, nothing, weights)).count() == 0


def test_domains_from_fewer_labelled_texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = mixing.learn_domains(docs, "doc_id", "text", "lang", labelled_rows=200)
    assert sorted(model.names) == ["de", "en", "es", "fr"]
    names = mixing.text_posteriors(model, docs.select("text").toArrow().column("text").combine_chunks()).argmax(axis=1)
    langs = [row.lang for row in docs.select("lang").collect()]
    assert np.mean([model.names[n] == lang for n, lang in zip(names, langs)]) > 0.95


def test_a_full_memo_forgets_its_older_half(monkeypatch):
    from orderlens.llm import tokens
    monkeypatch.setattr(tokens, "MEMO_BYTES", 20_000)
    encoder = tokens.WordEncoder(jobs.tokenizer_file("word_bpe_49k.json"))
    for n in range(60):
        text = " ".join(f"word{i}" for i in range(n * 10, n * 10 + 30)) + "\x1cend"
        ids = np.frombuffer(encoder.ids(encoder.pieces([text])[0]), "<u4").tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.memo) < 200


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_of_odd_words(name):
    from orderlens.llm import tokens
    encoder = tokens.WordEncoder(jobs.tokenizer_file(name))
    texts = ["", " ", "a\x1cb <|endoftext|> X", "don't it's 'sabc, x's. ab'", "ΑΣ abΣ,", "é, Áa! \xa0 b\xa0c,,", "İx ß, ẞ",
             "a_b_ __ 12,5 x9,", "≠ a=\u0338 ab\u0338,", "ab, <|startoftext|>, abc<| ab", "ab. ab ab"]
    whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.counts(texts).tolist() == [len(ids) for ids in whole]
    assert [np.frombuffer(encoder.ids(pieces), "<u4").tolist() for pieces in encoder.pieces(texts)] == whole


def test_plain_words_are_not_split_again(monkeypatch):
    from orderlens.llm import tokens
    encoder = tokens.WordEncoder(jobs.tokenizer_file("word_bpe_49k.json"))
    learn, split = encoder._learn, []
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (split.extend(pieces), learn(pieces)))
    text = "Houses, été houses! Straße x1"
    assert encoder.counts([text]).tolist() == [len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)]
    assert sorted(split) == ["!", ",", "x1"]


def test_repeated_lines(spark, odd, empty):
    run = [f"line {n} " + "of ten words that all of these lines have " for n in range(12)]
    texts = ["\n".join(["first", *run, "last"]), "\n".join(["own", *run[:9], "other end"]), "\n".join(run[3:6]),
             "\n".join([*run, "between", *run]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(remove_repeated_lines(docs))
    assert [got[n].text for n in range(5)] == [texts[0], "own\nother end", texts[2], "between", ""]
    assert got[1].n_removed == 9 and got[3].n_removed == 24
    assert {n: row.text for n, row in by_id(remove_repeated_lines(odd)).items()} == \
        {n: text or "" for n, text in enumerate(ODD_TEXTS)}
    assert remove_repeated_lines(empty).count() == 0


def test_every_repeated_passage_goes(spark):
    random = np.random.default_rng(4)
    lines = [" ".join(f"w{n}x{i}" for i in range(random.integers(0, 70))) for n in range(40)]  # made-up words
    texts = []
    for n in range(60):
        at, size = random.integers(0, 36), random.integers(1, 5)
        texts.append("\n".join([f"own {n}", *lines[at:at + size], f"end {n}"]))
    earlier, want = set(), []
    for text in texts:
        own = text.split("\n")
        runs = [(a, b) for a in range(len(own)) for b in range(a + 1, len(own) + 1)
                if len(" ".join(own[a:b]).split()) >= 50]
        gone = {at for a, b in runs if tuple(own[a:b]) in earlier for at in range(a, b)}
        want.append("\n".join(line for at, line in enumerate(own) if at not in gone))
        earlier |= {tuple(own[a:b]) for a, b in runs}
    got = by_id(remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[n].text for n in range(len(texts))] == want


def test_pipeline_stages_pass_documents_on(spark, medium_dir):
    packed = corpus_pipeline.run(spark, medium_dir)
    assert packed.count() > 500
    lengths = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert lengths.where("n > 4096").count() == 0


@pytest.fixture(scope="module")
def shared_ids(spark, medium_dir):
    """Sample documents, some of them with made-up ids that are null or shared by different texts."""
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn("key", F.lit("of the table"))
    few = docs.where("doc_id < 40")
    return docs.union(few).union(few.withColumn("doc_id", F.lit(None).cast("long"))).union(
        docs.where("doc_id BETWEEN 40 AND 80").withColumn("doc_id", F.lit(7).cast("long"))).union(
        few.limit(2).withColumn("text", F.lit(None).cast("string"))).checkpoint()


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_odd_rows(spark, shared_ids, medium_dir, stage):
    run = dict(corpus_pipeline.STAGES)[stage]
    kept = run(spark, shared_ids, medium_dir)
    assert kept.columns == shared_ids.columns and kept.count() > 0
    assert run(spark, shared_ids.limit(0), medium_dir).count() == 0


def test_every_distinct_text_stays_once(spark, shared_ids, medium_dir):
    texts = {row.text or "" for row in shared_ids.collect()}
    kept = corpus_pipeline.drop_exact_copies(spark, shared_ids, medium_dir)
    assert sorted(row.text or "" for row in kept.collect()) == sorted(texts)
    groups = simhash.simhash_components(kept.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("name"), "text"), id_col="name")
    left = corpus_pipeline.drop_near_copies(spark, kept.checkpoint(), medium_dir)
    assert left.count() == groups.select("component_id").distinct().count()
