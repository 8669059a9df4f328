"""Hard negatives, fill-in-the-middle texts and first-fit packing against brute force, on rows made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import fill_in_middle, first_fit, hard_negatives
from clickflow.llm.queries import tokenizer_file

ODD = ["", None, " ", "a", "a" * 70_000, "abc def", "a\n\n  b \t", "Ärger é 漢字 🙂🙂", "x<P>y", "<|endoftext|> in <|endoftext|>", "İΣ J̌ z", "<" * 20]


def negatives_by_brute_force(rows, positives, negatives):
    able = [(i, lab, np.array(v)) for i, v, lab in rows if i is not None and lab is not None and v is not None and len(v) == 8
            and all(x is not None and np.isfinite(x) for x in v)]
    want = []
    for i, lab, v in able:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, other) for j, other, w in able if j != i)
        for score, j, _ in [s for s in scored if s[2] == lab][:positives]:
            hard = [s for s in scored if s[2] != lab and 80 * -score <= 100 * -s[0] <= 100 * -score][:negatives]
            want += [(i, j, rank, s[1], -score, -s[0]) for rank, s in enumerate(hard, 1)]
    return sorted(want)


@pytest.mark.parametrize("listed, members, most_members", [(50_000, 256, 4_096), (90, 8, 5)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, listed, members, most_members):
    monkeypatch.setattr(hard_negatives, "LISTED", listed)
    monkeypatch.setattr(hard_negatives, "MEMBERS", members)
    monkeypatch.setattr(hard_negatives, "MOST_MEMBERS", most_members)
    monkeypatch.setattr(hard_negatives, "_SLAB", 64)
    rng = np.random.default_rng(1)
    centres = rng.integers(-60, 60, (6, 8))
    rows = [(i, (centres[i % 6] + rng.integers(-9, 9, 8)).astype(float).tolist(), int(rng.integers(3))) for i in range(500)]
    rows += [(1_000 + i, rows[20][1], i % 3) for i in range(60)]  # copies: ties go to the smaller id
    rows += [(2_000, [0.0] * 8, 1), (2_010, None, 1), (2_020, [1.0] * 7 + [None], 1), (2_030, [float("nan")] * 8, 1), (2_040, [1.0] * 3, 1),
             (2_050, [9.0] * 8, None), (None, [9.0] * 8, 1), (2_060, [5.0] * 8, 77)]  # the last has no positive
    df = spark.createDataFrame(rows, "row long, vector array<double>, bound int")
    found = hard_negatives.mine_hard_negatives(df, "row", "vector", "bound", F.col("row") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == negatives_by_brute_force(rows, 5, 5)


def test_hard_negatives_of_no_rows(spark):
    df = spark.createDataFrame([], "row long, vector array<double>, label string")
    assert hard_negatives.mine_hard_negatives(df, "row", "vector", "label", F.col("row") % 10 == 0).count() == 0


def moved_by_hand(key, text):
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_moved_middles_equal_a_split_by_pattern(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("aZ@[`{ é漢🙂\x00\n<>", k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no key", "x"), (3, "a b", "x"), (3, "a b", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string")  # the last clashes with a new column
    found = fill_in_middle.move_middles(df, "doc_id", "text")
    found = found.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert [(r.doc_id, r.text) for r in found] == [(k, t) for k, t, _ in rows]
    assert [(r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found] == [moved_by_hand(k, t) for k, t, _ in rows]
    assert [r.back for r in found] == [t or "" for _, t, _ in rows]
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.move_middles(df.where("false"), "doc_id", "text").count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(6)
    for _ in range(50):
        sizes = [rng.randint(1, 100) for _ in range(rng.randint(0, 80))]
        free, bins = [], []
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            at = next((b for b, room in enumerate(free) if room >= sizes[i]), len(free))
            if at == len(free):
                free.append(100)
                bins.append([])
            free[at] -= sizes[i]
            bins[at].append(i)
        assert first_fit.first_fit_decreasing(sizes, 100) == bins


@pytest.mark.parametrize("group_tokens", [4_000_000, 3_000])
def test_packed_pieces_hold_every_token_once(spark, monkeypatch, group_tokens):
    from tokenizers import Tokenizer

    monkeypatch.setattr(first_fit, "GROUP_TOKENS", group_tokens)
    content = tokenizer_file("word_bpe_49k.json")
    rng = random.Random(7)
    texts = ODD + [" ".join("".join(rng.choices("aeiounrst", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 400))) for _ in range(80)]
    texts += ["word " * 1_023, "word " * 1_024, "same text"] + ["same text"]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    found = first_fit.pack_first_fit(df, "text", content, 512, end_id=2, with_ids=True).collect()
    assert found[0].__fields__ == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    tokenizer = Tokenizer.from_str(content)
    pieces, sequences = {}, {}
    for r in sorted(found, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert r.length == len(ids) and r.ids_crc32 == zlib.crc32(r.ids)
        assert r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert all(r.doc_tokens == len(pieces[r.doc_id]) for r in found)
    padding = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
        padding += 0 if end & (end - 1) == 0 else 512 - end
    assert padding <= sum(map(len, pieces.values())) / 64
    assert first_fit.pack_first_fit(df.where("false"), "text", content, 512, end_id=2).count() == 0
