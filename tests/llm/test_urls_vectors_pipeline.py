"""URL verdicts and nearest neighbours against plain versions, and the pipeline's stages on odd rows."""

import numpy as np

import corpus_pipeline
from barwise.llm.neighbours import nearest_neighbours
from barwise.llm.queries import SITE_RULES, url_verdicts
from barwise.llm.urls import judge_urls


def plain_verdict(url, rules):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, verdict) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules(spark):
    urls = ["https://www.example.com/en/x?y=/fr/", "http://a.EXAMPLE.com/en/", "http://example.com/en", "http://b.net/es/1#x", "http://net/fr/", "http://xnet/fr/",
            "http://b.net/de/://", None, "", "no scheme", "http://", "http://com", "ftp://a.com/", "http://a.com?x=/", "http://www.example.com./en/", "http://a..com/\nz"]
    pages = spark.createDataFrame([(i, url, "clash", "clash") for i, url in enumerate(urls)], "page_id int, url string, host string, rule string")
    rules = spark.createDataFrame([*SITE_RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(url, SITE_RULES) for i, url in enumerate(urls)}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_only_copied_pages_are_blocked(spark, out_dir):
    rows = [("http://a.org/", "x"), ("http://b.org/", "x"), ("http://b.org/p", "y"), ("http://c.b.org/", "z"), ("http://a.org/p/1", "v"), ("http://d.org/p/1", "v"),
            ("http://d.org/p/10", "w"), ("http://e.org/1", None), ("http://e.org/2", None), ("http://f.org/1", ""), ("http://f.org/2", ""),
            ("http://a.net/fr/1", "u"), ("http://g.org/1", "u"), (None, "x"),
            ("http://www.h.org/a?utm_source=x#top", "1"), ("http://h.org/a", "2"), ("http://h.org/a?page=2&ref=x", "3"), ("https://m.h.org/a?page=2", "4")]
    spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string").write.parquet(f"{out_dir}/pages.parquet")
    got = {r.page_id: r.verdict for r in url_verdicts(spark, out_dir).collect()}
    assert len(got) == len(rows) and {i for i, verdict in got.items() if verdict == "block"} == {1, 5, 11, 14, 17}


def test_a_long_list_has_no_false_positives(spark):
    listed = spark.range(20_000).selectExpr("concat('h', id, '.org') as host", "'/p/' as path", "'block' as verdict")
    pages = spark.range(40_000).selectExpr("id as page_id", "concat('http://a.h', id, '.org/p/', id) as url")
    got = judge_urls(pages, listed).groupBy("verdict").agg({"page_id": "max", "*": "count"}).collect()
    assert {r.verdict: (r[1], r[2]) for r in got} == {"block": (19_999, 20_000), "allow": (39_999, 20_000)}


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * 2
    vectors = (centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 16))).astype(np.float32)
    vectors[200:400] = vectors[200]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, "x"), (2001, [0.0] * 16, "x"), (2002, [float("nan")] * 16, "x"), (2003, [None] + [1.0] * 15, "x"), (2004, [1.0], "x"), (None, [1.0] * 16, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id string")
    got = nearest_neighbours(df, df.filter("vec_id % 20 = 0")).toPandas()
    exact, found = vectors.astype(float) @ vectors.astype(float).T, 0
    for query, own in got.groupby("query_id"):
        order = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(exact[query, i], 9), i))[:20]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and (np.diff(own["score"]) <= 0).all()
        assert np.allclose(own["score"], exact[query, own["vec_id"]])
        found += len(set(order) & set(own["vec_id"]))
        if query == 200:
            assert own["vec_id"].tolist() == order
    assert got["query_id"].nunique() == 75 and found >= 0.9 * 75 * 20
    few = df.filter("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(df.limit(0), df).collect() == []


def test_pipeline_keeps_clean_documents(spark, out_dir):
    # Made-up corpus: good prose, shouting, copies, a leaked benchmark item and an invented password.
    rng = np.random.default_rng(4)
    good = [" ".join(f"word{i}" for i in rng.integers(0, 300, 60)) for _ in range(60)]
    bad = [" ".join(f"WORD{i}!!" for i in rng.integers(0, 300, 60)) for _ in range(60)]
    item = " ".join(f"item{i}" for i in range(20))
    texts = [*good, *bad, good[0], good[1] + " more", good[2] + " " + item, good[3][:200] + " password=abcdefgh1 " + good[4][:200]]
    rows = [(i, text, None, "s", len(text)) for i, text in enumerate(texts)] + [(500, None, None, None, None), (501, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{out_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, out_dir)
        assert docs.columns == corpus_pipeline.COLUMNS
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not set(range(60, 120)) & set(kept["quality"]) and set(range(60)) <= set(kept["quality"])
    assert not {120, 121} & set(kept["near duplicates"]) and set(range(60)) <= set(kept["near duplicates"])
    assert 122 not in kept["benchmark leaks"] and set(range(60)) <= set(kept["benchmark leaks"])
    assert "[secret]" in kept["secrets"][123] and "abcdefgh1" not in kept["secrets"][123]
    assert corpus_pipeline.run(spark, out_dir).count() == len(kept["secrets"])
