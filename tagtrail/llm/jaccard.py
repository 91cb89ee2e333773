"""N-gram Jaccard join: groups of documents whose shingle sets are alike.

A pair of sets with Jaccard similarity of at least ``t`` is found by keys that
both hold, and the kind of key depends on the size of the sets:

* **Small sets** write every subset of two shingles of their prefix. Of ``n``
  shingles in hash order, a partner shares at least ``c = ceil(t * n)``, so the
  first ``n - c + 2`` of both sets have two in common: no pair is missed.
* **Large sets** enter a list for each single shingle of the same prefix. Two sets that
  are alike share ``LEAST_LISTS`` = 2 of these lists, again without exception; pairs that
  share fewer are not compared.

Some shingles are heavy: they stand in so many documents, for example in a widely
copied passage, that keys made of them would bring together documents with little
else in common. Light shingles therefore come first in the order of prefixes, and
large sets enter lists of light shingles only. If the light ones of a set don't fill its
prefix, one common list is enough to compare it. Two large sets that share heavy shingles only
are found in another way: the heavy shingles of either set alone must be enough for the
similarity, given the size of the other. A set therefore enters lists of its heavy
shingles for those bands of partner sizes for which it has enough. An altered copy of a
widespread text mostly has too few, and meets no other altered copy. For these lists the
hash range is cut into cells, and a list holds the sets with exactly the same heavy
shingles in one cell. At similarity 0.75 a pair shares each cell with a chance of about a
third or more; over ``LISTS`` cells it has fewer than ``LEAST_LISTS`` in common about
once in a million pairs.

Sets just below the boundary between small and large also enter the lists, since a
partner may lie above.

Equal sets are one node from the start. Within a key, sets are compared with one
hub instead of each other; only sets that are still in different groups
after that are compared pair by pair. Most pairs that share keys by chance are told from
sketches of one or two bits for each shingle, which never rule out a pair that is alike.
Every link is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.llm.components import connected_components
from tagtrail.llm.texts import as_bytes, mixed, release_shuffles, shingles, staged, temporarily_staged
from tagtrail.operators.lookup import bounded_broadcast

SIMILARITY_PERCENT = 75
# Lists of heavy shingles that a large set enters for each band of sizes it may meet.
LISTS = 40
# Different texts that a shingle must be in to be heavy. The number doesn't grow with the table,
# so neither do the pairs that one light shingle brings together.
HEAVY_ROWS = 100
# Most heavy shingles that are sent to the tasks (8 MB); beyond, those in the most documents count.
MOST_HEAVY = 1_000_000
# Share of heavy shingles from which a large set enters lists of these as well.
HEAVY_PERCENT = 30
# Smallest sizes of the bands of partner sizes, each 4 % above the one before.
BANDS = np.unique(np.ceil(1.04 ** np.arange(550))).astype(np.int64)
# The two low bits of a key say whom a set meets there: sets of the other band (as the
# smaller or the larger side), or all; alone, a key of the last kind is reason to compare two sets.
SMALLER, LARGER, ALL, ALONE = range(4)
# Rounds of hub comparisons before the remaining pairs are compared one by one.
HUB_ROUNDS = 1
PAIRS_PER_ENTRY = 8
# Sets with this many shingles together (32 MB) are broadcast to be verified.
BROADCAST_SHINGLES = 4_000_000
# Common lists that two large sets need to be compared at all.
LEAST_LISTS = 2


def required_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares at least with any partner."""
    return -(-percent * n // 100)


def small_set_limit(percent: int) -> int:
    """Largest size whose two-shingle subsets are no more rows than ``1.4 * LISTS``."""
    lists = LISTS * 1.4
    n = 1
    while comb(n + 1 - required_overlap(n + 1, percent) + 2, 2) <= lists:
        n += 1
    return n


def _cells(s: np.ndarray, size_class: int) -> np.ndarray:
    """The cell of each shingle, up to the last cell that makes a list."""
    cell = (s >> np.uint64(64 - max(6, size_class - 1))).astype(np.int64)
    return cell[:np.searchsorted(cell, LISTS)]


def _subset_keys(s: np.ndarray, percent: int) -> np.ndarray:
    prefix = s[:len(s) - required_overlap(len(s), percent) + 2]
    i, j = np.triu_indices(len(prefix), 1)
    return mixed(np.minimum(prefix[i], prefix[j]) * np.uint64(3) + np.maximum(prefix[i], prefix[j]))


def _list_keys(s: np.ndarray, size_class: int, tag: int) -> np.ndarray:
    cell = _cells(s, size_class)
    if not len(cell):
        return np.empty(0, np.uint64)
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    content = np.add.reduceat(mixed(s[:len(cell)]), starts)
    return mixed(content + mixed((cell[starts] + tag * 64).astype(np.uint64)))


def _band(n: int) -> int:
    return int(np.searchsorted(BANDS, n, "right")) - 1


def _heavy_keys(heavy: np.ndarray, n: int, percent: int) -> list[np.ndarray]:
    """Lists of the heavy shingles of a set of ``n``, for each band of partners that could be alike by these alone."""
    own, least, keys = _band(n), required_overlap(n, percent), []
    for other in range(_band(least), _band(n * 100 // percent) + 1):
        if len(heavy) * (100 + percent) < percent * (n + max(least, int(BANDS[other]))):
            break
        low, high = sorted((own, other))
        side = ALL if low == high else LARGER if own == high else SMALLER
        found = _list_keys(heavy, int(BANDS[low]).bit_length() - 1, (low + 1) * 1024 + high)
        keys.append(_marked(found, side))
    return keys


def _marked(keys: np.ndarray, side: int) -> np.ndarray:
    return keys << np.uint64(2) | np.uint64(side)


def join_keys(s: np.ndarray, percent: int, limit: int, heavy: np.ndarray) -> np.ndarray:
    """Keys of one sorted shingle set; sets that are alike share one of them."""
    n, keys = len(s), []
    at = np.searchsorted(heavy, s)
    is_heavy = heavy[np.minimum(at, len(heavy) - 1)] == s if len(heavy) else np.zeros(n, bool)
    light = s[~is_heavy]
    if 3 <= n <= limit:
        keys.append(_marked(_subset_keys(np.r_[light, s[is_heavy]], percent), ALL))
    if n * 100 >= limit * percent:
        length = n - required_overlap(n, percent) + LEAST_LISTS
        keys.append(_marked(mixed(light[:length]), ALL if len(light) >= length else ALONE))
        if is_heavy.sum() * 100 >= n * HEAVY_PERCENT:
            keys += _heavy_keys(s[is_heavy], n, percent)
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def heavy_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted shingles that stand in more than ``HEAVY_ROWS`` texts, at most ``MOST_HEAVY``.

    Documents are counted, not texts, so the bound rises with the mean number of copies of
    a text. Each batch counts first and leaves out what it has seen once, by which the
    total falls short by one a batch at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.empty(0, np.uint64), *map(shingles, as_bytes(batch.column(0)))]
            each, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times > 1
            yield pa.RecordBatch.from_arrays([pa.array(each[often].view(np.int64)), pa.array(times[often])], ["shingle", "n"])

    rows, texts = docs.agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64("text"))).first()
    least = HEAVY_ROWS * max(1.0, rows / max(1, texts))
    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    heavy = staged(counts.where(F.col("n") > least), "jaccard-heavy")
    total = heavy.count()
    if total > MOST_HEAVY:
        heavy = heavy.where(F.col("n") > heavy.agg(F.percentile_approx("n", 1 - MOST_HEAVY / total)).first()[0])
    found = heavy.select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def sketch(s: np.ndarray) -> np.ndarray:
    """One bit for each cell of the shingles' low bits: whether it holds an odd number of them.

    There are one to two cells a shingle, 64 at least. Cells that differ between two
    sketches hold a shingle that only one of the sets has.
    """
    cells = 1 << max(6, (len(s) - 1).bit_length())
    odd = np.bincount((s & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _described(percent: int, heavy: np.ndarray):
    limit = small_set_limit(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, keys = [], [], [], []
            for text in as_bytes(batch.column(1)):
                s = shingles(text)
                sizes.append(len(s))
                digests.append(int(mixed(s + np.uint64(len(s))).sum().astype(np.int64)) if len(s) else 0)
                sketches.append(sketch(s))
                keys.append(join_keys(s, percent, limit, heavy).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), _lists(sketches, np.int64), _lists(keys, np.int64)],
                ["doc_id", "n_shingles", "digest", "sketch", "keys"])
    return run


def _lists(rows: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, kind), *rows])))


def _whole_sets(kind: type):
    """``doc_id, n`` and the shingles of each text as numbers of ``kind``, cut off to their width."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = [shingles(text) for text in as_bytes(batch.column(1))]
            sets = [np.unique(s.astype(kind)) for s in full]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, full)), pa.int64()), _lists(sets, kind)], ["doc_id", "n", "shingles"])
    return run


def _shared_entries(nodes: DataFrame) -> DataFrame:
    """``node, n_shingles, key, side`` for each key of ``nodes`` that brings two sets together.

    Most keys belong to one set alone. They are found and dropped in the one shuffle by
    key, so only the others are ever written.
    """
    marked = nodes.select("node", "n_shingles", F.explode("keys").alias("_marked"))
    of_key = Window.partitionBy("key")
    sides = F.struct(F.count(F.lit(1)).over(of_key).alias("n"), F.min("side").over(of_key).alias("low"), F.max("side").over(of_key).alias("high"))
    return (marked.select("node", "n_shingles", F.shiftright("_marked", 2).alias("key"), F.col("_marked").bitwiseAND(3).cast("tinyint").alias("side"))
            .withColumn("_of", sides).where("_of.n > 1").where((F.col("_of.high") >= ALL) | (F.col("_of.low") < F.col("_of.high"))).drop("_of"))


def _worth_verifying(met: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a, b`` of sets that share keys and may be alike.

    Sizes must be close enough. Two large sets that are alike share ``LEAST_LISTS``
    lists, unless the light shingles of one of them don't fill its prefix.
    """
    small, large = F.least("n_shingles", "_nb"), F.greatest("n_shingles", "_nb")
    return (met.where(small * 100 >= large * percent)
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.sum(F.when(F.greatest("side", "_sb") == ALONE, LEAST_LISTS).otherwise(1)).alias("_lists"), F.min(small).alias("_small"))
            .where((F.col("_lists") >= LEAST_LISTS) | (F.col("_small") <= small_set_limit(percent))).select("a", "b"))


def _least_apart(a: Column, b: Column) -> Column:
    """How many shingles only one of two sets has, at least, by their sketches.

    A sketch of twice the length is folded first; for lengths further apart the answer is 0.
    """
    length = F.least(F.size(a), F.size(b))
    either = lambda x, y: x.bitwiseXOR(y)
    folded = lambda s: (F.when(F.size(s) == length, s)
                        .when(F.size(s) == 2 * length, F.zip_with(F.slice(s, 1, length), F.slice(s, length + 1, length), either)))
    return F.coalesce(F.aggregate(F.zip_with(folded(a), folded(b), either), F.lit(0).cast("long"), lambda n, x: n + F.bit_count(x)), F.lit(0))


def _not_ruled_out(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sketches leave open that the sets are alike."""
    left = described.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("na"), F.col("sketch").alias("sa"))
    right = described.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("nb"), F.col("sketch").alias("sb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_least_apart(F.col("sa"), F.col("sb")) * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent))
            .select("a", "b").distinct())


def _compared(docs: DataFrame, pairs: DataFrame, percent: int, short: bool) -> DataFrame:
    """``a, b, sure`` of the pairs that are alike, or may be.

    ``short`` compares shingles by 32 bits. Where that leaves the answer open, as a few
    chance matches could change it, the pair is kept and ``sure`` is false.
    """
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "jaccard-ids")
    texts = docs.join(bounded_broadcast(ids, 1_000_000), "doc_id", "left_semi")
    kind, name = (np.int32, "int") if short else (np.int64, "bigint")
    with temporarily_staged(texts.mapInArrow(_whole_sets(kind), f"doc_id bigint, n bigint, shingles array<{name}>"), "jaccard-sets") as sets:
        if sets.count() > ids.count():  # some doc_id stands in several rows
            sets = sets.dropDuplicates(["doc_id"])
        # Many pairs among few sets: a size-checked copy of the sets goes to each task, not one per pair.
        if (sets.agg(F.sum("n")).first()[0] or 0) <= BROADCAST_SHINGLES:
            sets = F.broadcast(sets)
        left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("sa"))
        right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("sb"))
        margin = F.size(F.array_intersect("sa", "sb")) - (F.col("na") + F.col("nb")) * percent / (100 + percent)
        # Eight times the chance matches of 32-bit numbers to be expected, and two.
        slack = F.col("na") * F.col("nb") / (1 << 29) + 2 if short else F.lit(0)
        found = staged(pairs.join(left, "a").join(right, "b").select("a", "b", margin.alias("margin"), slack.alias("slack"))
                       .where("margin >= -slack - 1e-6").select("a", "b", (F.col("margin") >= F.col("slack") - 1e-6).alias("sure")), "jaccard-links")
    release_shuffles(docs.sparkSession)
    return found


def _verified(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are alike, by intersection of the full sets.

    Sets are long, and one goes with each pair. So their shingles are compared by 32 bits first,
    and by all 64 only where a few chance matches could decide.
    """
    found = _compared(docs, pairs, percent, short=True)
    links = found.where("sure").select("a", "b")
    close = found.where("not sure").select("a", "b")
    return links if close.isEmpty() else links.union(_compared(docs, close, percent, short=False).select("a", "b"))


def jaccard_groups(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    doc_id reachable by links, the document itself included. Only ``doc_id`` and
    ``text`` are read. Empty, blank and missing texts have no shingles and link
    with nothing. Repeated rows give repeated result rows; a row without doc_id
    keeps a null component. An empty table gives an empty result.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with_keys = docs.mapInArrow(_described(percent, heavy_shingles(docs)),
                                "doc_id bigint, n_shingles bigint, digest bigint, sketch array<bigint>, keys array<bigint>")
    filled = lambda df: df.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "digest")
    with temporarily_staged(with_keys, "jaccard-keys") as described:
        entries = staged(_shared_entries(
            filled(described).agg(F.min("doc_id").alias("node"), F.min_by("keys", "doc_id").alias("keys"))), "jaccard-entries")
        described = staged(described.drop("keys"), "jaccard-sizes")
    release_shuffles(documents.sparkSession)
    nodes = filled(described).agg(F.min("doc_id").alias("node"))

    links, tested = None, None
    grouped = entries.withColumn("component", F.col("node"))
    for turn in range(HUB_ROUNDS + 1):
        # Keys whose sets are in several groups, with the pairs left between groups.
        sizes = grouped.groupBy("key", "component").agg(F.count(F.lit(1)).alias("_n"))
        open_keys = staged(sizes.groupBy("key").agg(
            F.count(F.lit(1)).alias("_groups"),
            ((F.sum("_n") * F.sum("_n") - F.sum(F.col("_n") * F.col("_n"))) / 2).alias("_pairs"))
            .where("_groups > 1"), "jaccard-open-keys")
        left = open_keys.agg(F.sum("_pairs")).first()[0]
        if not left:
            break
        open_entries = staged(grouped.join(open_keys.select("key"), "key"), "jaccard-open-entries")
        last = turn == HUB_ROUNDS or turn > 0 and left <= PAIRS_PER_ENTRY * open_entries.count()
        if last:
            other = open_entries.where(F.col("side") != SMALLER).select("key", F.col("node").alias("b"), F.col("n_shingles").alias("_nb"),
                                        F.col("component").alias("_cb"), F.col("side").alias("_sb"))
            met = (open_entries.where(F.col("side") != LARGER).join(other, "key").where("component <> _cb")
                   .where((F.col("side") == SMALLER) | (F.col("node") < F.col("b"))).withColumnRenamed("node", "a"))
        else:
            order = F.xxhash64("node", F.lit(turn)) if turn else F.col("node")
            hubs = staged(open_entries.groupBy("key").agg(
                F.min_by(F.struct(F.col("node").alias("b"), F.col("n_shingles").alias("_nb"),
                                  F.col("component").alias("_cb"), F.col("side").alias("_sb")), order).alias("_hub")).select("key", "_hub.*"),
                "jaccard-hubs")
            met = open_entries.join(hubs, "key").where("component <> _cb").withColumnRenamed("node", "a")
        pairs = _worth_verifying(met, percent)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = staged(pairs, "jaccard-pairs")
        tested = pairs if tested is None else tested.union(pairs)
        found = _verified(docs, staged(_not_ruled_out(pairs, described, percent), "jaccard-likely-pairs"), percent)
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        if last:
            break
        grouped = (entries.join(groups, "node", "left")
                   .select("key", "side", "node", "n_shingles", F.coalesce("component", "node").alias("component")))

    of_node = nodes.select("node", F.col("n_shingles").alias("_n"), F.col("digest").alias("_digest"))
    if links is not None:
        of_node = of_node.join(groups, "node", "left").withColumn("node", F.coalesce("component", "node"))
    of_node = staged(of_node.select("_n", "_digest", F.col("node").alias("_group")), "jaccard-groups")
    same = (F.col("n_shingles") == F.col("_n")) & (F.col("digest") == F.col("_digest"))
    return (described.join(of_node, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("_group", "doc_id")).alias("component_id")))
