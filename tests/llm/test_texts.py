"""Text operators against brute force, on small rows made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clickflow.llm import byte_bpe, language_id, packing, simhash, suffix_dedup, token_counts
from clickflow.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, found string, doc int"  # the last two clash with names used inside
ODD = ["", None, " ", "a", "a" * 5_000, "a\n\n  b \t", "x   y", "  lead", "trail  ", "Ärger é 漢字 🙂", "<|endoftext|> in <|endoftext|>", "İΣ J̌ z"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("aeiounrst", k=rng.randint(1, 6))) for _ in range(n))


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json")
    rng = random.Random(1)
    texts = ODD + [prose(rng, 300) for _ in range(20)] + ["word " * 2_049]
    got = token_counts.count_tokens(frame(spark, texts), "text", content).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_str(content)
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_tokens for r in got] == want
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in got] == [n > 2_048 for n in want]
    assert got[0].found == "x"


def test_byte_bpe_round_trip(spark):
    import tiktoken

    content = tokenizer_file("byte_bpe_50k.tiktoken")
    rng = random.Random(2)
    texts = ODD + [prose(rng, 200) for _ in range(20)]
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.parse_ranks(content), special_tokens={})
    ids = frame(spark, texts).withColumn("ids", byte_bpe.encode_texts(spark, F.col("text"), content))
    rows = ids.withColumn("back", byte_bpe.decode_ids(spark, F.col("ids"), content)).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.back).decode() for r in rows] == [t or "" for t in texts]
    digest = frame(spark, texts).select(byte_bpe.round_trip_digests(spark, F.col("text"), content).alias("d")).select("d.*").collect()
    assert [r.decoded_sha256 for r in digest] == [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    words = {"aa": "abra kedo mila onto", "bb": "xylu wozq vuyk zezu"}
    texts = [(i, " ".join(rng.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    texts += [(90, None, "aa"), (91, "12 !", "bb"), (92, "", None), (93, "kedo", None)]
    df = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(df.where("doc_id % 4 <> 0"), "text", "lang")
    found = {r.doc_id: (r.f.language, r.f.score) for r in df.select("doc_id", language_id.predict_language(df, "text", profiles).alias("f")).collect()}
    assert all(found[i][0] == lang for i, _, lang in texts[:40])
    assert [found[i] for i in (90, 91, 92)] == [("und", 0.0)] * 3
    assert found[93][0] == "aa" and 0 < found[93][1] <= 1
    none = language_id.learn_profiles(df.where("false"), "text", "lang")
    assert df.select(language_id.predict_language(df, "text", none).alias("f")).where("f.language <> 'und'").count() == 0


def test_a_filter_on_the_language_does_not_predict_twice(spark, capsys):
    df = spark.createDataFrame([("abra kedo", "aa"), ("xylu wozq", "bb")], "text string, lang string")
    profiles = language_id.learn_profiles(df, "text", "lang")
    found = df.withColumn("found", language_id.predict_language(df, "text", profiles)).where("found.language = 'aa'")
    assert [r.lang for r in found.collect()] == ["aa"]
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def brute_fingerprint(text, words):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(near):
    label = np.arange(len(near))
    while (label != (new := np.array([label[row].min() for row in near]))).any():
        label = new
    return label


def test_simhash_components(spark):
    rng = random.Random(4)
    base = [prose(rng, 150) for _ in range(12)]
    texts = ODD + base + [t.upper() for t in base[:4]] + [t + " more" for t in base] + [t.replace(" a", " o", 1) for t in base]
    got = simhash.simhash_components(frame(spark, texts), "doc_id", "text").orderBy("doc_id").collect()
    want = np.array([brute_fingerprint(t, 4) for t in texts], dtype=np.uint64)
    assert [r.fingerprint & (1 << 64) - 1 for r in got] == want.tolist()
    label = components(np.bitwise_count(want[:, None] ^ want) <= 4)
    assert [r.component_id for r in got] == label.tolist()
    assert simhash.simhash_components(frame(spark, []), "doc_id", "text").count() == 0


def test_trie_join_finds_all_links_of_crowded_buckets(monkeypatch, spark):
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 9), replace=False)) for _ in range(600)], dtype=np.uint64)
    leaves = np.unique(np.concatenate([centre[np.arange(600) % 4] ^ flips, rng.integers(0, 1 << 63, 300, dtype=np.uint64)]))
    want = components(np.bitwise_count(leaves[:, None] ^ leaves) <= 4)
    assert (simhash.trie_components(leaves, np.zeros(len(leaves), dtype=int), 4) == want).all()
    monkeypatch.setattr(simhash, "HOT_BUCKET", 20)  # now buckets are split and joined in parts
    df = spark.createDataFrame([(int(x), i) for i, x in enumerate(leaves.view(np.int64))], "fingerprint long, node long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.near_fingerprints(df, 4)).collect()}
    assert [found.get(i, i) for i in range(len(leaves))] == want.tolist()


def brute_repeats(texts):
    seen, rows = set(), []
    for text in texts:
        data, covered = (text or "").encode(), set()
        for k in range(len(data) - 99):
            window = data[k:k + 100]
            if window in seen:
                covered.update(range(k, k + 100))
            seen.add(window)
        kept = bytes(b for i, b in enumerate(data) if i not in covered)
        runs = sum(i - 1 not in covered for i in covered)
        rows.append((len(data), len(covered), runs, hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("hot", [20_000, 3])
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR", hot)
    rng = random.Random(6)
    shared = [prose(rng, n) for n in (15, 20, 40, 90)]
    texts = ODD + ["é" * 130, "ab" * 400, "z" * 100, "z" * 99]
    for _ in range(40):
        texts.append(" ".join([prose(rng, rng.randint(0, 30)), rng.choice(shared), prose(rng, rng.randint(0, 30)), rng.choice(shared)[rng.randint(0, 9):]]))
    texts += texts[-3:]
    got = suffix_dedup.remove_repeats(frame(spark, texts).repartition(5), "doc_id", "text").orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == brute_repeats(texts)
    twice = frame(spark, texts[:20]).unionAll(frame(spark, texts[:20]))  # a repeated row is no repeat of itself
    got = {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeats(twice, "doc_id", "text").collect()}
    assert got == {i: r[1] for i, r in enumerate(brute_repeats(texts[:20]))}


def test_repeats_around_hot_anchors_do_not_depend_on_batch_borders(spark, monkeypatch):
    cut = suffix_dedup._cut_stretches

    def cut_anywhere(batches):  # each run of a task gets other borders
        sizes = random.Random()
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                size = sizes.randint(1, 6)
                yield from cut(iter([batch.slice(at, size)]))
                at += size

    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR", 3)
    monkeypatch.setattr(suffix_dedup, "_cut_stretches", cut_anywhere)
    rng = random.Random(8)
    shared = prose(rng, 60)
    texts = [" ".join([prose(rng, 30), shared[rng.randint(0, 99):], prose(rng, 30)]) for _ in range(120)]
    got = suffix_dedup.remove_repeats(frame(spark, texts), "doc_id", "text").orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == brute_repeats(texts)


def test_strings_are_sorted_with_common_prefixes():
    rng = np.random.default_rng(7)
    rows = rng.integers(97, 99, (500, 100), dtype=np.uint8)
    rows[100:400, :60] = rows[0, :60]
    rows[300:320] = rows[299]
    order, common = suffix_dedup.sort_strings(rows)
    strings = [r.tobytes() for r in rows]
    assert [strings[i] for i in order] == sorted(strings)
    pairs = zip(order[:-1], order[1:], common[1:])
    assert all(strings[a][:n] == strings[b][:n] and strings[a][n:n + 1] != strings[b][n:n + 1] or n == 100 for a, b, n in pairs)


def test_packing_is_gapless_and_keeps_all_ids(spark):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    content, capacity = tokenizer_file("byte_bpe_50k.json"), 64
    texts = ODD + [prose(rng, rng.choice([3, 10, 30, 200])) for _ in range(150)]
    pieces = packing.cut_documents(frame(spark, texts), "text", content, capacity)
    rows = packing.pack(pieces, ["doc_id", "piece"], capacity).orderBy("doc_id", "piece").collect()
    tokenizer, want = Tokenizer.from_str(content), []
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        want += [(doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows] == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity and len(ends) <= -(-sum(r.length for r in rows) // capacity) + 2


def test_places_cover_every_piece_once():
    counts = {n: 1 + n * 7 % 13 for n in range(1, 101)}
    taken = {}
    for length, first, n, sequence, offset, stacked in packing.plan_places(counts, 100):
        for i in range(n):
            place = (sequence + i // stacked, offset + i % stacked * length)
            assert place[1] + length <= 100 and taken.setdefault((length, first + i), place) == place
    assert len(taken) == sum(counts.values())
    used = {}
    for (length, _), (sequence, _) in taken.items():
        used[sequence] = used.get(sequence, 0) + length
    assert max(used.values()) <= 100
