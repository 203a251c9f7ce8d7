"""Clusters, source divergence and near-duplicate vectors against brute force, on rows that the tests build."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanlens.llm import centroids, divergence, tables, vector_dedup

ODD = [None, [], [0.5] * 63, [float("nan")] * 64, [None] * 64, [float("inf")] * 64]


def clusters_by_brute_force(vectors, k, rounds):
    kept = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors if v and len(v) == 64
            and all(x is not None and np.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centres)]
    found = {i: nearest(v) for i, v in kept.items()}
    total = Counter()
    for d, n in found.values():
        total[n] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    long = lambda x: x if x < 2 ** 63 else None
    return sorted((i, n, long(d), long(total[n]), long(sum(total.values())), digest[n]) for i, (d, n) in found.items())


@pytest.mark.parametrize("size, k, scale", [(300, 8, 1.0), (5, 8, 1.0), (40, 3, 3e5)])
def test_clusters(spark, size, k, scale):
    rnd = np.random.default_rng(size)
    vectors = (rnd.standard_normal((size, 64)) * scale * rnd.choice([0.1, 1], (size, 1))).tolist()
    vectors[1:4] = [vectors[0]] * 3  # ties
    rows = list(enumerate(vectors + ODD))
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    assert sorted(map(tuple, centroids.cluster(table, k, rounds=4).collect())) == clusters_by_brute_force(rows, k, 4)


def test_no_vector_to_cluster(spark):
    table = spark.createDataFrame(list(enumerate(ODD)), "vec_id long, embedding array<double>")
    assert centroids.cluster(table).count() == 0 and centroids.cluster(table.limit(0)).count() == 0


def divergence_by_brute_force(rows, least, top):
    docs_with, counts, groups = Counter(), Counter(), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups[lang].add(source)
        for w in words:
            counts[lang, source, w] += 1
            counts[lang, None, w] += 1
        for w in set(words):
            docs_with[lang, w] += 1
    out = []
    for lang, sources in groups.items():
        terms = [w for (at, w), n in docs_with.items() if at == lang and n >= least]

        def shares(source):
            total = sum(counts[lang, source, w] for w in terms)
            return {w: 1 + 10 ** 9 * (counts[lang, source, w] + 5) // (total + 5 * len(terms)) for w in terms}

        whole, all_ = shares(None), {s: shares(s) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(all_[s][w] - all_[t][w]) for w in terms), t.encode()) for t in sources if t != s)
            over = sorted((whole[w] - all_[s][w], w.encode()) for w in terms if counts[lang, s, w] and all_[s][w] > whole[w])
            for part, ranked in (("pair", pairs), ("term", over[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("least, volume, cells", [(3, 1_000_000, 4_000_000), (2, 40, 6)])
def test_divergence(spark, least, volume, cells):
    rnd = random.Random(least)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "É", "ß", "Zz", "字")] + ["THE", "the"] * 5
    rows = [(" ".join(rnd.choices(words[:rnd.choice([5, 50])], k=rnd.randint(0, 30))) + rnd.choice(["", ".", " a1b c\x7f"]),
             rnd.choice(["en", "de", None, "en"]), rnd.choice(["a", "b", "é", "Z", None, "hot", "hot", "hot"])) for _ in range(200)]
    rows += [(None, "en", "silent"), ("", "xx", "p"), ("once", "xx", "q"), (None, "yy", "alone")]
    table = spark.createDataFrame([(*r, "n") for r in rows], "text string, lang string, source string, term string")
    found = divergence.audit(table, least, top_terms=4, volume=volume, cells=cells)
    assert sorted(map(tuple, found.collect())) == divergence_by_brute_force(rows, least, 4)


def test_divergence_without_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def vector_groups_by_brute_force(rows, least):
    real = {i: np.array(v, float) / max(map(abs, v)) for i, v, label in rows
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    labels = {i: label for i, _, label in rows}
    group, links = {i: i for i, _, _ in rows}, Counter()
    for i in real:
        for j in real:
            if i < j and labels[i] == labels[j] and len(real[i]) == len(real[j]):
                a, b = real[i], real[j]
                if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= least:
                    links[i] += 1
                    links[j] += 1
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = {n: new if g == old else g for n, g in group.items()}
    return sorted((i, links[i], group[i]) for i, _, _ in rows)


@pytest.mark.parametrize("dims, least, volume", [(64, 0.98, 4000), (64, 0.98, 25), (20, 0.9, 40), (3, 0.99, 50)])
def test_every_similar_pair_of_vectors_links(spark, dims, least, volume):
    rnd = np.random.default_rng(dims)
    rows = []
    for family in range(30):
        centre, label = rnd.standard_normal(dims), int(rnd.choice([1, 1, 1, 2]))
        for _ in range(int(rnd.choice([1, 2, 30]))):
            noise = rnd.standard_normal(dims) * rnd.uniform(0, 0.2)
            rows.append(((centre + noise * (rnd.random() < 0.8)) * rnd.uniform(0.1, 9), label))
    rows = [(v.tolist(), label) for v, label in rows]
    rows += [(rows[0][0], None), (rows[0][0], 2), ([0.0] * dims, 1), ([1e200] * dims, 1), ([1e-200] * dims, 1)]
    rows += [(v, 1) for v in ODD if not v or len(v) == 64]
    rows = [(i + 5, v, label) for i, (v, label) in enumerate(rows)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    found = vector_dedup.join(table, least, volume=volume)
    assert sorted(map(tuple, found.select("vec_id", "n_links", "component_id").collect())) == vector_groups_by_brute_force(rows, least)


def test_similar_vectors_in_crowded_cells(spark):
    rnd = np.random.default_rng(5)
    centres = rnd.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + rnd.standard_normal(16) * rnd.choice([0.02, 0.1])).tolist(), i % 40 % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_dedup.join(table, 0.98, volume=20, room=30)
    assert sorted(map(tuple, found.select("vec_id", "n_links", "component_id").collect())) == vector_groups_by_brute_force(rows, 0.98)


def test_search_for_similar_vectors_stores_each_vector_once(spark, monkeypatch):
    written = []

    def noted(df, name):
        written.append(df := tables.stored(df, name))
        return df

    monkeypatch.setattr(vector_dedup, "stored", noted)
    vectors = np.random.default_rng(6).standard_normal((500, 64)).tolist()
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.join(table, volume=50).count() == 500
    assert sum(df.count() for df in written) < 2 * len(vectors)


def test_similar_vectors_without_rows_or_ids(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], 1), (4, [1.0, 2.0], 1), (4, [1.0, 2.0], 1), (None, [3.0, 1.0], 1)],
                                  "vec_id long, embedding array<float>, label int")
    assert sorted((r.component_id or 0, r.n_links) for r in vector_dedup.join(table).collect()) == [(0, 0), (4, 1), (4, 1), (4, 1)]
    assert vector_dedup.join(table.limit(0)).count() == 0
