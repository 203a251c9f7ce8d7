"""Exact Jaccard join of documents as sets of word n-grams, and the groups that the links form.

1. Equal sets are collapsed first, so copies cost one set.
2. A set that holds too many n-grams found in no other set links to none. A
   fixed range of the hashes shows that for most texts, and all n-grams are
   counted only for the rest. Everything below works on what then remains.
3. Each set's n-grams fall into parts by hash, more parts than two linked sets
   can differ in. Linked sets thus agree in at least one whole part. Sets that
   agree in one form families, which a few unlucky neighbours may join but no
   link leaves.
4. Large families lose further sets that now hold too many n-grams of their own,
   and are split into what still belongs together. The rest
   is joined exactly, in groups of bounded size:
   small families share a group, large ones are cut into blocks, and every pair
   of blocks meets once.
   Within a group, sets are visited in an order that puts similar ones side by
   side, and relations between sets save work. An index lists the sets of each
   n-gram by position. A set without a similar predecessor probes only its
   rarest n-grams, and of long lists only the block of positions that still
   allows a link. A set similar to its predecessor takes over that one's
   overlaps with all others, corrected by the n-grams in which the two differ.
5. Links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.components import components
from loanlens.llm.tables import stored

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, near 2^64 over the golden ratio: spreads the bits of a product
SIGNED = "<i8"
LONG = 32  # from this length on, a list is searched by position


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with well-spread bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Sorted distinct 64-bit hashes of a text's n-grams. Words end at ASCII white space; A-Z count as a-z."""

    def __init__(self, n: int, limit: int = 500_000):
        import xxhash

        self.n, self.limit, self.hash = n, limit, xxhash.xxh3_64_intdigest
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(self.known) > self.limit:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.hash(word)
        each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = min(self.n, len(each))
        grams = each[:len(each) - n + 1].copy()
        for k in range(1, n):
            grams = mixed(grams) + each[k:len(each) - n + 1 + k]
        return np.unique(mixed(grams + np.uint64(n)))


class Parts:
    """Signatures of which two sets share at least one if they link.

    Sets are classed by size, each class reaching to its start over the
    threshold, so linked sets lie in the same class or in neighbouring ones.
    Two sets whose smaller one lies in a class differ in at most ``most``
    n-grams. Cut into more parts than that, they agree in some part. Empty parts
    say nothing, so there are more parts than needed; only a set with unusually
    many empty ones signs these too.
    """

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.starts = [1]

    def _class(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, int(self.starts[-1] / self.threshold) + 1))
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def _signed(self, grams: np.ndarray, group: int) -> np.ndarray:
        largest = self.starts[group + 1] - 1
        most = int(largest * (1 - self.threshold) / self.threshold)
        if most == 0:  # only equal sets link, and those are one set already
            return np.empty(0, np.uint64)
        load = self.starts[group] / most
        count = int((most + 1) / (1 - min(0.5, 3 * np.exp(-load)))) + 2
        # The hashes are sorted, so a part is a range of them.
        part = (grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        salt = np.uint64(group) << np.uint64(32)
        signs = mixed(np.add.reduceat(mixed(grams), first) + mixed(part[first] + salt))
        if count - len(first) >= count - most:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), part[first])
            signs = np.append(signs, mixed(empty + salt))
        return signs

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        if not len(grams):
            return grams
        group = self._class(len(grams))
        own = self._signed(grams, group)
        # With a smaller set of the class below, if that can still be similar enough.
        below = group and self.starts[group] - 1 >= self.threshold * len(grams)
        return np.append(own, self._signed(grams, group - 1)) if below else own


def shingled(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles and ``print``, a 128-bit digest of the set; null if it is empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        grams_of = Shingler(n)
        for batch in batches:
            sizes, prints = [], []
            for text in batch["text"]:
                grams = grams_of(text)
                sizes.append(len(grams))
                prints.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array, "n_shingles": sizes, "print": prints})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, n_shingles long, print binary")


def short(print_: bytes) -> int:
    """The first half of a digest as a long."""
    return int.from_bytes(print_[:8], "big", signed=True)


def signed(docs: DataFrame, n: int, threshold: Fraction, held: int = 1_000_000) -> DataFrame:
    """signature and ``node``, the short digest of a set that has it.

    A task combines equal signatures of about ``held`` at a time: the smallest
    node keeps the signature, and each other one gets a new signature that it shares with
    that node only. So a large family of near copies sends few rows per signature.
    """

    def combined(signatures: list[np.ndarray], nodes: list[int]) -> pd.DataFrame:
        signature = np.concatenate(signatures).view(SIGNED)
        node = np.repeat(np.array(nodes, np.int64), [len(s) for s in signatures])
        order = np.lexsort((node, signature))
        signature, node = signature[order], node[order]
        first = np.ones(len(node), bool)
        first[1:] = signature[1:] != signature[:-1]
        hub = node[first][np.cumsum(first) - 1]
        pairs = np.unique(np.column_stack([node, hub])[~first & (node != hub)], axis=0)
        own = mixed(mixed(pairs[:, 0].astype(np.uint64)) + pairs[:, 1].astype(np.uint64)).view(SIGNED)
        return pd.DataFrame({"signature": np.concatenate([signature[first], own, own]),
                             "node": np.concatenate([node[first], pairs[:, 0], pairs[:, 1]])})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        grams_of, parts = Shingler(n), Parts(threshold)
        found: dict[int, np.ndarray] = {}
        total = 0
        for batch in batches:
            for text in batch["text"]:
                grams = grams_of(text)
                node = short(xxhash.xxh3_128_digest(grams.tobytes()))
                if len(grams) and node not in found:
                    found[node] = parts(grams)
                    total += len(found[node])
                if total > held:
                    yield combined(list(found.values()), list(found))
                    found, total = {}, 0
        if found:
            yield combined(list(found.values()), list(found))

    return docs.select("text").mapInPandas(run, "signature long, node long")


def unshared(docs: DataFrame, n: int, share: Fraction = Fraction(1)) -> DataFrame:
    """``node``, the short digest of a set, and ``alone``: how many of its n-grams no other set of ``docs`` has.

    Only n-grams in the first ``share`` of all hashes count.
    """
    last = np.uint64(int(share * 2 ** 64) - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        grams_of = Shingler(n)
        for batch in batches:
            for at in range(0, len(batch), 500):
                sets = [grams_of(text) for text in batch["text"].iloc[at:at + 500]]
                nodes = np.array([short(xxhash.xxh3_128_digest(grams.tobytes())) for grams in sets], np.int64)
                sets = [grams[:np.searchsorted(grams, last, "right")] for grams in sets]
                yield pd.DataFrame({"gram": np.concatenate(sets).view(SIGNED),
                                    "node": np.repeat(nodes, [len(grams) for grams in sets])})

    grams = docs.select("text").mapInPandas(run, "gram long, node long")
    return (grams.groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
            .groupBy("node").agg(F.count("*").alias("alone")))


def may_link(sets: DataFrame, alone: DataFrame, threshold: Fraction) -> DataFrame:
    """The rows of ``sets`` (node, size) that do not hold too many n-grams of their own to link to any other set."""
    most = F.col("size") * (threshold.denominator - threshold.numerator)
    return sets.join(alone, "node", "left").where(
        F.coalesce("alone", F.lit(0)) * threshold.denominator <= most).select(sets.columns)


def texts_of(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) with the ids of ``sets`` (set_id)."""
    # A merge join at every size: how many sets there are follows the corpus.
    return docs.join(sets.select(F.col("set_id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")


def sociable(docs: DataFrame, sets: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) whose sets share enough n-grams with others to link to one."""
    for share in (min(Fraction(1), (1 - threshold) * 3 / 2), Fraction(1)):
        sets = stored(may_link(sets, unshared(docs, n, share), threshold), "sociable-sets")
        docs = stored(texts_of(docs, sets), "sociable-texts")
    return docs


def neighbours(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Pairs ``a`` and ``b`` of short digests that connect all sets with a common signature."""
    hub = F.min("node").over(Window.partitionBy("signature"))
    return stored(signed(docs, n, threshold).select(F.col("node").alias("a"), hub.alias("b")).where("a != b").distinct(),
                  "neighbours")


def without_lone_sets(docs: DataFrame, members: DataFrame, n: int, threshold: Fraction, volume: int) -> DataFrame:
    """``members`` (set_id, node, family, copies, size), with families of more than ``volume`` n-grams split up.

    Passages that many texts share chain them into large families. There, a set
    links only if others have enough of its n-grams. The sets that cannot link leave,
    and what they held together falls apart into smaller families. As that can
    leave further sets alone, it is repeated while it at least halves the large families.
    """
    before = None
    while True:
        sizes = members.groupBy("family").agg(F.sum("size").alias("volume")).where(F.col("volume") > volume)
        large = stored(members.join(sizes.select("family"), "family"), "large-families")
        now = large.agg(F.sum("size")).first()[0] or 0
        if now == 0 or before is not None and 2 * now > before:
            return members
        before = now
        social = stored(may_link(large, unshared(texts_of(docs, large), n), threshold), "social-sets")
        split = components(neighbours(texts_of(docs, social), n, threshold)).select("node", F.col("component").alias("family"))
        members = stored(members.join(sizes.select("family"), "family", "left_anti").select(members.columns).unionByName(
            social.drop("family").join(split, "node").select(members.columns)), "families")


class Index:
    """The n-grams of a group's sets, numbered from rare to common, with the sets that hold each."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self.threshold = threshold
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        grams, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(grams), np.int64)
        rank[np.argsort(held, kind="stable")] = np.arange(len(grams))
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        token = rank[token]
        order = np.lexsort((token, owner))
        self.sets = np.split(token[order], np.cumsum(self.sizes)[:-1])
        starts = np.cumsum(self.sizes) - self.sizes
        position = np.arange(len(token)) - np.repeat(starts, self.sizes)
        # Lists by n-gram, within each by position.
        listed = np.lexsort((position, token[order]))
        self.owner, self.position = owner[listed], position[listed]
        self.start = np.append(0, np.cumsum(np.bincount(token, minlength=len(grams))))

    def holders(self, tokens: np.ndarray, most: int | None = None) -> np.ndarray:
        """The sets that hold each of ``tokens``, one list after another.

        With ``most``, ``tokens`` are a whole set, and long lists give only the block of
        positions that a set with at most so many differences can have there.
        """
        lists = []
        for place, t in enumerate(tokens.tolist()):
            a, b = self.start[t], self.start[t + 1]
            if most is not None and b - a > LONG:
                low, high = np.searchsorted(self.position[a:b], (place - most, place + most + 1))
                a, b = a + low, a + high
            lists.append(self.owner[a:b])
        return np.concatenate(lists) if lists else self.owner[:0]

    def most(self, s: int) -> int:
        """How many n-grams ``s`` and a set that it links to can differ in, on either side."""
        return int(self.sizes[s] * (1 - self.threshold) / self.threshold)

    def may_link(self, s: int) -> bool:
        """Whether some other set shares an n-gram with ``s`` early enough for both to link.

        Up to their first common n-gram, linked sets have only differing ones.
        So neither position may exceed the differences allowed, and the rest of
        each list, sorted by position, is skipped.
        """
        size = int(self.sizes[s])
        most = self.most(s)
        for place, t in enumerate(self.sets[s][:int(size * (1 - self.threshold)) + 1].tolist()):
            a, b = self.start[t], self.start[t + 1]
            if b - a > 1:
                b = a + int(np.searchsorted(self.position[a:b], most - place, "right"))
                if np.any(self.owner[a:b] != s):
                    return True
        return False

    def change(self, last: int, s: int) -> tuple[np.ndarray, np.ndarray] | None:
        """The n-grams that ``s`` has and lacks against ``last``, unless there are as many as in ``s``."""
        own, other = self.sets[s], self.sets[last]
        new, gone = np.setdiff1d(own, other, True), np.setdiff1d(other, own, True)
        return (new, gone) if len(new) + len(gone) < len(own) else None

    def overlaps(self, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each set that may link, with the size of its overlap with every set; it may be too small where no link is possible."""
        candidates = filter(self.may_link, order.tolist())
        s, change, counts = next(candidates, None), None, None
        while s is not None:
            following = next(candidates, None)
            next_change = None if following is None else self.change(s, following)
            if change is None:
                # Full counts are needed only if the next set takes them over.
                counts = np.bincount(self.holders(self.sets[s], self.most(s) if next_change is None else None), minlength=len(self.sizes))
            else:
                new, gone = change
                counts = (counts + np.bincount(self.holders(new), minlength=len(self.sizes))
                          - np.bincount(self.holders(gone), minlength=len(self.sizes)))
            yield s, counts
            s, change = following, next_change


def linked(sets: list[np.ndarray], threshold: Fraction, block: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each set's position with those of all sets that it links to, if any.

    With ``block``, only links between different blocks count.
    """
    index = Index(sets, threshold)
    # Sets with the same smallest hashes are likely to be similar.
    order = np.lexsort([np.fromiter((s[min(k, len(s) - 1)] for s in sets), np.uint64, len(sets)) for k in (2, 1, 0)])
    p, q = threshold.numerator, threshold.denominator
    for s, common in index.overlaps(order):
        link = q * common >= p * (index.sizes + index.sizes[s] - common)
        link[s] = False
        if block is not None:
            link &= block != block[s]
        if link.any():
            yield s, np.flatnonzero(link)


def join(docs: DataFrame, n: int = 5, threshold: Fraction = Fraction(4, 5), volume: int = 400_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, ``component_id`` and ``n_links``.

    Documents link if their sets of n-grams have at least ``threshold`` of
    their union in common. ``component_id`` is the smallest doc_id reachable by
    links; ``n_links`` counts the documents linked directly. A text of fewer than
    ``n`` words is one n-gram. Texts that are null or have no word link to
    nothing. Rows that share a doc_id count as one document in the graph; a null
    doc_id gets the component of its copies, if any. ``volume`` bounds the
    n-grams of a group, unless a single set is larger.
    """
    shingles = stored(shingled(docs, n), "shingles")
    sets = stored(shingles.where("print is not null and doc_id is not null").groupBy("print").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("size")), "sets")
    nodes = sets.withColumn("node", F.conv(F.hex(F.substring("print", 1, 8)), 16, -10).cast("long"))
    docs = sociable(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null"), nodes, n, threshold)
    families = components(neighbours(docs, n, threshold))
    members = stored(families.join(nodes, "node").select(
        "set_id", "node", F.col("component").alias("family"), "copies", "size"), "families")
    members = without_lone_sets(docs, members, n, threshold, volume)

    sizes = members.groupBy("family").agg(F.sum("size").alias("volume"))
    total = sizes.agg(F.sum("volume")).first()[0] or 0
    small = F.col("volume") <= volume
    placed = members.join(sizes, "family").select(
        "set_id", "copies",
        # Small families share a group. Large ones have groups (family, i, j) for blocks i <= j.
        F.when(small, F.pmod(F.xxhash64("family"), F.lit(2 * total // volume + 1))).otherwise(F.col("family")).alias("family"),
        F.when(small, 0).otherwise(F.ceil(2 * F.col("volume") / volume)).cast("int").alias("blocks"))
    block = F.when(F.col("blocks") > 0, F.pmod(F.xxhash64("set_id"), F.col("blocks"))).otherwise(-1).cast("int")
    pairs = F.when(F.col("blocks") > 0, F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j"))))
    placed = placed.withColumn("block", block).withColumn("pair", F.explode(F.coalesce(
        pairs, F.array(F.struct(F.lit(-1).alias("i"), F.lit(-1).alias("j"))))))
    # A plain shuffle at every size: how many members there are follows the corpus.
    texts = docs.withColumnRenamed("doc_id", "set_id").join(placed.hint("merge"), "set_id")

    def links(group: pd.DataFrame) -> pd.DataFrame:
        grams_of = Shingler(n)
        found = [grams_of(text) for text in group["text"]]
        full = np.fromiter((len(s) > 0 for s in found), bool, len(found))
        group, found = group[full], [s for s in found if len(s)]
        ids, copies = group["set_id"].to_numpy(), group["copies"].to_numpy()
        across = len(group) and group["i"].iloc[0] != group["j"].iloc[0]
        group_of, degree = np.arange(len(group)), np.zeros(len(group), np.int64)
        for s, others in linked(found, threshold, group["block"].to_numpy() if across else None) if found else ():
            degree[s] = copies[others].sum()
            joined = np.unique(group_of[np.append(others, s)])
            if len(joined) > 1:
                group_of[np.isin(group_of, joined)] = joined[0]
        has = degree > 0
        return pd.DataFrame({"a": ids[has], "b": ids[group_of[has]], "links": degree[has]}).astype("int64")

    found = stored(texts.select("family", "pair.i", "pair.j", "block", "set_id", "copies", "text")
                   .groupBy("family", "i", "j").applyInPandas(links, "a long, b long, links long"), "links")
    groups = components(found)
    degrees = found.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    final = sets.select("print", "set_id", "copies").join(groups, F.col("set_id") == F.col("node"), "left").join(
        degrees, "set_id", "left").select("print", F.coalesce("component", "set_id").alias("component"), (
            F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return shingles.select("doc_id", "n_shingles", "print").join(final, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))
