"""The n-gram join, components, vector search, URL rules and mixing against brute force."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanlens.llm import components, mixing, set_join, url_rules, vector_search


def near_copies(seed=1, families=12):
    """Invented texts: families of copies with a few words changed, and texts that share a passage."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(5000)]
    passage = [rnd.choice(vocabulary) for _ in range(30)]
    texts = [None, "", "  ", "One", "one", "one two", "ONE\ttwo"]
    for _ in range(families):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice([6, 20, 60, 150, 400]))]
        for _ in range(rnd.choice([1, 2, 10])):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + len(base) // 30)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:40] + passage))
    return texts


def groups_by_brute_force(texts, n, p, q):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group, links = list(range(len(texts))), defaultdict(int)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and q * len(a & b) >= p * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i + 1, len(s), group[i] + 1, links[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("n, p, q, volume", [(3, 9, 10, 400_000), (5, 4, 5, 400_000), (3, 4, 5, 700)])
def test_every_link_is_found(documents, n, p, q, volume):
    texts = near_copies()
    found = set_join.join(documents(texts), n, Fraction(p, q), volume=volume).collect()
    assert sorted(map(tuple, found)) == groups_by_brute_force(texts, n, p, q)


def test_only_texts_that_share_enough_are_compared(documents):
    """Made-up texts: ten with a passage in common, and one of them twice with a word added."""
    passage = [f"p{i}" for i in range(40)]
    texts = [" ".join([f"w{i}-{k}" for k in range(100)] + passage) for i in range(10)]
    docs = documents([*texts, texts[0] + " more"]).select("doc_id", "text")
    sets = set_join.shingled(docs, 5).selectExpr(
        "doc_id set_id", "cast(conv(hex(substring(print, 1, 8)), 16, -10) as long) node", "n_shingles size")
    found = set_join.sociable(docs, sets, 5, Fraction(4, 5))
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 11]


def test_parts_miss_no_pair():
    rnd, parts = np.random.default_rng(0), set_join.Parts(Fraction(4, 5))
    for size in [*range(5, 60), 200, 1000]:
        grams = np.unique(rnd.integers(0, 2 ** 63, size, dtype=np.uint64))
        changed = int(len(grams) / 9)  # of both sets: as far apart as a link allows
        other = np.unique(np.append(grams[changed:], rnd.integers(0, 2 ** 63, changed, dtype=np.uint64)))
        common = len(np.intersect1d(grams, other))
        if 5 * common >= 4 * (len(grams) + len(other) - common):
            assert len(np.intersect1d(parts(grams), parts(other))) or np.array_equal(grams, other)


def test_ngrams_of_one_set_only(documents):
    docs = documents(["a b c d", "b c d e", "a b c d", None, "x"])
    assert sorted(r.alone for r in set_join.unshared(docs, 2).collect()) == [1, 1, 1]  # "a b", "d e" and "x"


def test_rows_without_id_and_empty_table(spark, documents):
    rows = set_join.join(documents(["a b c", "a b c", "x y"], ids=[5, None, None])).collect()
    assert sorted((r.component_id or 0) for r in rows) == [0, 5, 5]
    assert set_join.join(documents(["a"]).limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (29, 2)]
    found = dict(map(tuple, components.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {found[i] for i in range(100, 141)} == {100}
    assert {found[i] for i in [2, *range(7, 30)]} == {2}


def test_nearest_vectors(spark):
    rnd = np.random.default_rng(5)
    vectors = [v.tolist() for v in rnd.standard_normal((1500, 24)) * rnd.uniform(0.5, 2, (1500, 1))]
    vectors[100:130] = [vectors[0]] * 30  # ties
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, []]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.search(rows, F.col("vec_id") % 20 == 0, k=10, block_rows=400, query_rows=30).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    known, hits = np.array(vectors), 0
    assert sorted(found) == list(range(0, 1500, 20))
    for query, answers in found.items():
        scores = (known * known[query]).sum(1)
        ids = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != query][:10]
        answers.sort()
        assert [a[0] for a in answers] == list(range(1, 11))
        assert all(abs(scores[i] - s) < 1e-12 for _, i, s in answers)
        hits += len({a[1] for a in answers} & set(ids))
    assert hits >= 0.9 * 10 * len(found)


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("a.net", "/x", "block")]
URLS = [None, "", "no scheme", "https://", "HTTP://WWW.Example.COM/en/1?q=/es/", "http://m.example.com/en/", "http://example.com/en",
        "http://example.com", "https://b.a.net/es/x#y", "http://net/es/", "http://xnet/es/", "http://a.net/xyz/1", "http://a.net/y",
        "x://a://b.com/", "http://a.b.c.d.e.f.g.com/1/2/3/4/5/6/7", "http://example.com./en/", "http://example.com?/en/"]


def test_url_rules(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS + URLS)], "host long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_rules.judge(pages, rules).selectExpr("row.host id", "host", "path", "rule", "verdict").collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        rest = (URLS * 2)[r.id] or ""
        rest = rest.split("://", 1)[1] if "://" in rest else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *want[1:]), (URLS * 2)[r.id]


def test_mix_reaches_its_targets(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choices(["a", "b", "c", None], [70, 20, 9, 1])[0], rnd.choices(["en", "de"], [9, 1])[0],
             rnd.choice(["prose", "code"]), rnd.randint(0, 50)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long")
    targets = {"lang_targets": {"en": 0.8, "de": 0.2}, "topic_targets": {"prose": 0.6, "code": 0.4}}
    fitted = mixing.fit(docs, keep=0.2, **targets)
    assert fitted.error <= 1e-3
    out = mixing.sample(docs, F.col("topic"), F.col("tokens"), keep=0.2, **targets).select("row.lang", "topic", "tokens", "rate", "kept").collect()
    assert len(out) == len(rows)
    total = sum(r.tokens * r.rate for r in out)
    assert total == pytest.approx(0.2 * sum(r[4] for r in rows), rel=1e-6)
    assert sum(r.tokens * r.rate for r in out if r.lang == "de") / total == pytest.approx(0.2, abs=2e-3)
    assert sum(r.tokens * r.rate for r in out if r.topic == "code") / total == pytest.approx(0.4, abs=2e-3)
    assert sum(r.tokens for r in out if r.kept) == pytest.approx(total, rel=0.15)
    assert mixing.sample(docs.limit(0), F.col("topic"), F.col("tokens")).count() == 0


def test_rare_values_reach_their_targets_in_a_large_mix(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.choice("ab"), "en", "rare" if i % 50 == 0 else "prose", rnd.randint(1, 50)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long")
    targets = {"topic_targets": {"rare": 0.1, "prose": 0.9}}
    assert mixing.fit(docs, keep=0.5, **targets).error <= 1e-3
    out = mixing.sample(docs, F.col("topic"), F.col("tokens"), keep=0.5, **targets).select("topic", "tokens", "rate", "copies", "kept").collect()
    for drawn, exact in (("rate", 2e-3), ("copies", 2e-2)):
        total = sum(r.tokens * r[drawn] for r in out)
        assert total == pytest.approx(0.5 * sum(r[4] for r in rows), rel=exact)
        assert sum(r.tokens * r[drawn] for r in out if r.topic == "rare") / total == pytest.approx(0.1, rel=2 * exact)
    assert all(abs(r.copies - r.rate) < 1 and r.kept == (r.copies > 0) for r in out)


def test_sources_give_way_where_targets_contradict(spark):
    sizes = {("a", "en", "prose"): 800, ("b", "en", "code"): 100, ("c", "de", "prose"): 80, ("d", "de", "code"): 20}
    cells = spark.createDataFrame([(*k, n) for k, n in sizes.items()], "source string, lang string, topic string, tokens long")
    with pytest.warns(UserWarning, match="contradict"):
        fitted = mixing.fit(cells.drop("topic").withColumn("topic", F.lit("any")), keep=0.5)
    assert fitted.error > 0.01 and fitted.rounds < 50
    drawn = {r.source: r.rate * n for r in fitted.rates.collect() for k, n in sizes.items() if k[0] == r.source}
    assert sum(drawn.values()) == pytest.approx(500)
    assert (drawn["a"] + drawn["b"]) / (drawn["c"] + drawn["d"]) == pytest.approx(9 ** 0.7, rel=1e-3)
    assert drawn["a"] / drawn["b"] == pytest.approx(8 ** 0.7, rel=1e-3)
    with pytest.warns(UserWarning, match="contradict"):  # sources b and d have nothing to give
        rates = {r.source: r.rate for r in mixing.fit(cells, topic_targets={"prose": 1}).rates.collect()}
    assert rates["b"] == rates["d"] == 0 and 800 * rates["a"] + 80 * rates["c"] == pytest.approx(500)
    with pytest.raises(ValueError):
        mixing.fit(cells.where("source in ('a', 'd')"), lang_targets={"en": 0.5, "de": 0.5}, topic_targets={"prose": 0.9, "code": 0.1})
