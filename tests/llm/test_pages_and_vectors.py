"""URL filter, archives and vector operators, on small rows made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import embedding_dedup, frames, hash_forest, url_filter, warc
from clickflow.llm.queries import URL_RULES


def test_rules_hosts_and_paths(spark):
    urls = ["HTTPS://A.Example.ORG/es/1?q=/x", "http://example.org/en/12", "http://example.org/en/2#f", "http://myorg/x", "http://org", "http://b.com/fr/://z",
            "http://b.com/de/", "ftp://x.net?y", None, "no scheme", "://", "http://é.Ä.com/FR/\nx", "http://b.com/de/"]
    want = [("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("example.org", "/en/2", "org/"),
            ("myorg", "/x", None), ("org", "", None), ("b.com", "/fr/://z", "com/fr/"), ("b.com", "/de/", "com/de/"), ("x.net", "", None),
            ("", "", None), ("", "", None), ("", "", None), ("é.Ä.com", "/FR/\nx", None), ("b.com", "/de/", "com/de/")]
    df = spark.createDataFrame([(i, u, "?") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_filter.filter_urls(df, "url", URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == want
    assert all(r.verdict == (URL_RULES[r.rule] if r.rule else r.verdict) and r.verdict in ("allow", "block") for r in rows)
    assert [rows[i].verdict for i in (8, 9, 10)] == ["block"] * 3
    assert url_filter.filter_urls(df.where("false"), "url", URL_RULES).count() == 0


def test_models_tell_unknown_urls_apart(spark):
    good = [f"http://site{i}.net/news/story-{i}" for i in range(300)]
    bad = [f"http://x{i}.biz/win-casino/{i}" for i in range(300)]
    rows = [(u, u.startswith("http://s")) for u in good + bad]
    df = spark.createDataFrame(rows, "url string, ok boolean")
    model = url_filter.fit_url_model(df, "url", "ok")
    fresh = spark.createDataFrame([("http://other.net/news/story-x",), ("http://y.biz/casino-win/7",)], "url string")
    scores = {r.address: r.score for r in url_filter.score_urls(fresh, "url", model).collect()}
    assert scores["http://other.net/news/story-x"] > model.cut > scores["http://y.biz/casino-win/7"]


def test_rare_contexts_count_however_large_the_corpus(spark):
    common = [(f"http://hot.net/page/{i}", i % 2 == 0) for i in range(8_000)]
    rare = [(f"http://hot.net/{word}/{i}", word == "qjxz") for word in ("qjxz", "zvkq") for i in range(12)]
    model = url_filter.fit_url_model(spark.createDataFrame(common + rare, "url string, ok boolean"), "url", "ok")
    assert {r.context for r in model.contexts.where("context in ('qjxz', 'zvkq', 'hot.')").collect()} == {"qjxz", "zvkq", "hot."}
    fresh = ["http://hot.net/qjxz/x", "http://hot.net/zvkq/x", "http://hot.net/page/7"]
    scores = {r.address: r.score for r in url_filter.score_urls(spark.createDataFrame([(u,) for u in fresh], "url string"), "url", model).collect()}
    weights = {r.context: r.weights for r in model.contexts.collect()}
    for url in fresh:
        text, total = url_filter.START + url, 0.0
        for i in range(4, len(text)):
            total += sum(weights[text[i - k:i]][url_filter.SYMBOLS.index(text[i])] for k in range(5) if text[i - k:i] in weights)
        assert scores[url] == pytest.approx(total / len(url))
    assert scores[fresh[0]] > scores[fresh[2]] > scores[fresh[1]]


def test_models_see_what_follows_the_path(spark):
    urls = [f"http://a{i}.org/go?to=news-{i}" for i in range(200)] + [f"http://a{i}.com/de/go?to=casino-{i}" for i in range(200)]
    fresh = ["http://b.net/go?to=news-x", "http://b.net/go?to=casino-x", "http://b.net/go#news-x", "http://b.net/go#casino-x"]
    rows = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls + fresh], "url string"), "url", URL_RULES)
    scores = {r.url: r.score for r in rows.where("rule is null").collect()}
    assert scores[fresh[0]] > scores[fresh[1]] and scores[fresh[2]] > scores[fresh[3]]


def test_archives_round_trip(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "CHUNK", 1_000)
    monkeypatch.setattr(warc, "ARCHIVE", 20_000)
    payloads = ["", None, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "é\r\n\r\nWARC/1.1\r\n" * 900, "é\r\n\r\nWARC/1.1\r\n" * 900, "z" * 1_000, "y" * 100, "w" * 30_000, "v"]
    df = spark.createDataFrame([(i, f"http://x.net/a b\n{i}" if i else None, p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.record_table(df, "page_id", "url", "html"), str(tmp_path / "archives"))
    rows = warc.read_archives(archives).orderBy("key", "number").collect()
    refers = {5: 4, 9: 4, 7: 6}
    for i, p in enumerate(payloads):
        own, data = [r for r in rows if r.key == i], (p or "").encode()
        assert [r.last for r in own] == [False] * (len(own) - 1) + [True]
        assert (own[-1].n_bytes, own[-1].digest, own[-1].refers_to) == (len(data), hashlib.sha256(data).hexdigest(), refers.get(i))
        assert own[-1].record_type == ("revisit" if i in refers else "response")
        assert b"".join(bytes(r.data) for r in own) == (b"" if i in refers else data)
    assert sum(r["records"] for r in archives.collect()) == len(payloads)


def vectors(rng, n, size=16):
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((n, size)).astype(np.float32))]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * size, [nan] + [1.0] * (size - 1), [inf] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [], [1.0]]
    return rows + [(n + i, v) for i, v in enumerate(odd)]


def test_forest_finds_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "BLOCK", 400)
    monkeypatch.setattr(hash_forest, "QUERIES", 30)
    rows = vectors(np.random.default_rng(1), 1_000)
    rows[7] = (7, rows[3][1])  # a tie
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = hash_forest.nearest_neighbours(df, df.where("vec_id % 20 = 0"), "vec_id", "embedding", 10).collect()
    data = np.array([v for _, v in rows[:1_000]], dtype=float)
    hits = 0
    for query in range(0, 1_000, 20):
        scores = data @ data[query]
        scores[query] = -np.inf
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, 11)) and query not in [r.vec_id for r in found]
        assert np.allclose([r.score for r in found], scores[[r.vec_id for r in found]], rtol=1e-12)
        assert found == sorted(found, key=lambda r: (-r.score, r.vec_id))
        hits += len({r.vec_id for r in found} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 500
    few = df.where("vec_id < 5")
    assert hash_forest.nearest_neighbours(few, few.where("vec_id = 0"), "vec_id", "embedding", 10).count() == 4
    assert hash_forest.nearest_neighbours(df.where("false"), df.where("false"), "vec_id", "embedding").count() == 0


def test_archives_keep_payloads_of_repeated_keys(spark, tmp_path):
    same, other = "s" * 200, "o" * 300
    df = spark.createDataFrame([(3, "u", same), (7, "u", same), (7, "u", other), (7, "u", other), (8, "u", other)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.record_table(df, "page_id", "url", "html"), str(tmp_path / "archives"))
    found = sorted((r.key, r.n_bytes, r.refers_to or 0, len(r.data)) for r in warc.read_archives(archives).collect())
    assert found == [(3, 200, 0, 200), (7, 200, 3, 0), (7, 300, 0, 300), (7, 300, 0, 300), (8, 300, 7, 0)]
    assert warc.read_archives(warc.write_archives(warc.record_table(df.where("false"), "page_id", "url", "html"), str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("hot", [4_096, 25])
def test_near_vectors_and_their_groups(spark, monkeypatch, hot):
    monkeypatch.setattr(embedding_dedup, "HOT_BUCKET", hot)
    rng = np.random.default_rng(2)
    rows = vectors(rng, 300)
    centre = np.array(rows[0][1])
    rows += [(1_000 + i, (3 * centre + rng.standard_normal(16) * 0.1).tolist()) for i in range(80)]
    rows += [(2_000 + i, rows[5][1]) for i in range(50)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(df, "vec_id", "embedding").collect()}
    able = [(i, v) for i, v in rows if not 300 <= i < 307]
    ids, unit = np.array([i for i, _ in able]), np.array([v for _, v in able])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, True)
    order = np.argsort(ids)
    label = ids[order][np.array(_components(near[np.ix_(order, order)]))]
    want = {int(ids[o]): (int(near[o].sum()) - 1, int(c), bool(ids[o] == c)) for o, c in zip(order, label)}
    want |= {i: (0, i, True) for i in range(300, 307)}
    assert got == want


def _components(near):
    label = np.arange(len(near))
    while (label != (new := np.array([label[row].min() for row in near]))).any():
        label = new
    return label


def test_components_of_chains_stars_and_nulls(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(130, 129), (7, 7), (None, 3), (500, 500)]
    found = {r.node: r.component for r in frames.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 131)}
    assert frames.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
