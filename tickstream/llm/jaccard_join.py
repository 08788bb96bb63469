"""Near-duplicate documents by a grouped prefix join on word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches the
threshold.  Sorted by one common order, two such sets share an n-gram among the
first few of each, their prefixes.  The order puts rare n-grams first, so few documents
meet by chance; counts come from all documents, in tables of fixed size.

1. Documents with the same prefix and set size form a group.
2. Each prefix n-gram of several groups sends them to a cluster, named by its
   smallest group, so near copies that share many n-grams meet once or twice.
3. Inside a cluster, group pairs are filtered by an upper bound on their overlap.
4. The remaining groups expand into their members with different sets, which are
   compared in full, each pair in the first cluster that both are in.

Clusters are compared in pairs of blocks of at most ``BLOCK`` rows.  A block pair
returns one row per linked member, with its number of links there and the part
of the block pair that it belongs to, so neither a task nor the output grows with
the square of a cluster.  Nothing is sampled or capped: every link counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import words
from tickstream.llm.components import connected_components
from tickstream.llm.exact_dedup import row_key
from tickstream.llm.steps import limit_batches, write_step
from tickstream.session import work_dir

WORDS = 5
PERCENT = 80
BLOCK = 2048
COUNTERS = 1 << 19
_RARE = 32
_CELLS = 1 << 22
_COUNT_PARTS = 16


def _sets(batch_text: pa.Array, size: int, counters: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """N-gram sets of a column of texts: first row, sorted distinct hashes of all rows, their ranks and their bounds.

    The rank of an n-gram is low if it is rare: first by how far its own counter
    lies above the mean, then by the counter of its rarest word.
    """
    for first, _, data, offsets in words.text_slices(batch_text):
        w = words.split_words(data, offsets, words.SPACED, lower=True)
        at, grams = words.hash_windows(w, size)
        count = np.diff(w.first)
        short = np.flatnonzero((count > 0) & (count < size))
        ranks = np.zeros(len(at) + len(short), np.int32)
        if counters is not None:
            of_word = counters[1][_counter(w.hash)]
            for i in range(size):
                ranks[: len(at)] = np.minimum(ranks[: len(at)] if i else 255, of_word[at + i])
        rows = np.concatenate((w.row[at], short))
        grams = np.concatenate((grams, words.hash_whole(w, short)))
        order = np.lexsort((grams, rows))
        rows, grams, ranks = rows[order], grams[order], ranks[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
        rows, grams, ranks = rows[new], grams[new], ranks[new]
        if counters is not None:
            ranks += 256 * counters[0][_counter(grams)].astype(np.int32)
        yield first, grams, ranks, np.searchsorted(rows, np.arange(len(offsets)))


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """Counters of all n-grams and of all words, as powers of two; n-grams relative to the mean counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, COUNTERS), np.int64)
        for batch in batches:
            for _, _, data, offsets in words.text_slices(batch.column(0)):
                w = words.split_words(data, offsets, words.SPACED, lower=True)
                for i, hashes in enumerate((words.hash_windows(w, size)[1], w.hash)):
                    total[i] += np.bincount(_counter(hashes), minlength=COUNTERS)
        parts = [x.astype("<i8").tobytes() for x in np.split(total.ravel(), _COUNT_PARTS)]
        yield pa.record_batch([pa.array(range(_COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), "<i8")
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    counts = np.zeros((_COUNT_PARTS, 2 * COUNTERS // _COUNT_PARTS), np.int64)
    for part, blob in docs.select("text").mapInArrow(count, schema).repartition(_COUNT_PARTS, "part").mapInArrow(add, schema).collect():
        counts[part] = np.frombuffer(blob, "<i8")
    grams, of_words = np.maximum(counts.reshape(2, COUNTERS), 1)
    return np.stack((np.maximum(0, np.log2(grams / (grams.mean() + 20))), np.log2(of_words))).astype(np.uint8)


def _overlap(n: int, m: int, percent: int) -> int:
    """The least number of shared n-grams with which sets of these sizes link."""
    return -(-percent * (n + m) // (100 + percent))


def _in_runs(work: Callable[[list[dict]], Iterator[dict]], schema: pa.Schema) -> Callable:
    """Applies ``work`` to each run of rows with equal (cluster, i, j) in sorted partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, out = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if (now := (row["cluster"], row["i"], row["j"])) != key:
                    out += work(held) if len(held) > 1 else ()
                    key, held = now, []
                held.append(row)
            if len(out) > 10_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        out += work(held) if len(held) > 1 else ()
        yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _block_pairs(rows: DataFrame, unit: str) -> DataFrame:
    """Deals each cluster's rows into blocks, and every block to all pairs (i, j) it is part of."""
    sizes = rows.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(unit, "cluster"), blocks).cast("int")
    dealt = rows.join(sizes, "cluster").withColumns({"block": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    return dealt.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("n", "other")


def _sorted_runs(rows: DataFrame) -> DataFrame:
    return rows.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")


def _pairs(rows: list[dict], percent: int) -> Iterator[tuple[dict, dict]]:
    """Pairs of a run whose sizes allow a link; pairs within one block only where the run is that block's own."""
    rows.sort(key=lambda r: r["size"])
    own = rows[0]["i"] == rows[0]["j"]
    for k, a in enumerate(rows):
        for b in rows[k + 1 :]:
            if 100 * a["size"] < percent * b["size"]:
                break
            if own or a["block"] != b["block"]:
                yield a, b


def _shared(sets: list[np.ndarray], to: int, since: int) -> np.ndarray:
    """How many values each of the sets before ``to`` shares with each later set from ``since`` on.

    Values that few sets have are counted pair by pair, the others by matrix
    products over slices of them.  Entries of a set with itself mean nothing.
    """
    value = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(value, kind="stable")
    value, row = value[order], row[order]
    begins = np.flatnonzero(np.append(True, value[1:] != value[:-1])) if len(value) else np.zeros(0, np.int64)
    count = np.diff(np.append(begins, len(value)))
    out = np.zeros((to, len(sets) - since), np.int32)

    few = np.repeat((count > 1) & (count <= _RARE), count)
    v, r = value[few], row[few]
    for step in range(1, min(_RARE, len(v))):
        same = np.flatnonzero(v[step:] == v[:-step])
        if not len(same):
            break
        a, b = r[same], r[same + step]
        wanted = (a < to) & (b >= since)
        np.add.at(out, (a[wanted], b[wanted] - since), 1)

    many = count > _RARE
    r, column = row[np.repeat(many, count)], np.repeat(np.arange(many.sum()), count[many])
    width = max(1, _CELLS // len(sets))
    for first in range(0, int(many.sum()), width):
        low, high = np.searchsorted(column, (first, first + width))
        has = np.zeros((len(sets), min(width, int(many.sum()) - first)), np.float32)
        has[r[low:high], column[low:high] - first] = 1
        out += (has[:to] @ has[since:].T).astype(np.int32)
    return out


def _parts(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` nodes that each node reaches by the links between ``a`` and ``b``."""
    part = np.arange(n)
    while len(a):
        least = np.minimum(part[a], part[b])
        joined = part.copy()
        np.minimum.at(joined, part[a], least)
        np.minimum.at(joined, part[b], least)
        while (joined[joined] != joined).any():
            joined = joined[joined]
        joined = joined[part]
        if (joined == part).all():
            break
        part = joined
    return part


def find_near_copies(docs: DataFrame, n_words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles``, ``component_id``, ``n_links``, ``stays`` and ``text_hash``.

    Texts are split at white space after lower-casing A-Z; a text shorter than
    ``n_words`` is one n-gram.  Two rows link when ``100 * shared >= percent *
    union``.  ``component_id`` is the smallest id reachable by links, ``n_links`` the
    number of other rows that the row itself links with.  Null, empty and blank
    texts have no n-grams and link with nothing.  One row of each
    component ``stays``, the one with the smallest id; null ids come last.
    Repeated rows are copies of each other, and other columns are ignored.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    root = work_dir(spark, "jaccard_join")
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    counters = spark.sparkContext.broadcast(_frequencies(texts, n_words))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, grams, ranks, bounds in _sets(batch.column(2), n_words, counters.value):
                rows = len(bounds) - 1
                row = np.repeat(np.arange(rows), np.diff(bounds))
                ordered = grams[np.lexsort((grams, ranks, row))]
                size = np.diff(bounds)
                taken = np.where(size > 0, size - (-(-percent * size // 100)) + 1, 0)
                low, high = bounds[:-1], bounds[:-1] + taken
                sets = [words.hash_ranges(grams, bounds[:-1], bounds[1:], b).view(np.int64) for b in (words._WORD_BASE, words._SECOND_BASE)]
                group = words.mix(words.hash_ranges(ordered, low, high, words._WORD_BASE) ^ size.astype(np.uint64)).view(np.int64)
                prefix = []
                for g, a, b in zip(group.tolist(), low.tolist(), high.tolist(), strict=True):
                    prefix.append(ordered[a:b].tobytes() if b > a and g not in seen else None)
                    seen.add(g)
                if len(seen) > 1_000_000:
                    seen.clear()
                own = [batch.column(i).slice(first, rows) for i in (0, 1, 3)]
                yield pa.record_batch(
                    [*own, pa.array(size), *(pa.array(x) for x in sets), pa.array(group), pa.array(prefix, pa.binary())],
                    names=["row", "id", "text_hash", "size", "set_a", "set_b", "grp", "prefix"],
                )

    hashed = texts.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    schema = "row long, id long, text_hash long, size long, set_a long, set_b long, grp long, prefix binary"
    numbered = hashed.select(F.monotonically_increasing_id().alias("row"), "id", "text", "text_hash")
    profiles = write_step(numbered.mapInArrow(profile, schema), f"{root}/profiles")

    key = ["set_a", "set_b", "size"]
    members = write_step(profiles.where("size > 0").groupBy(*key, "grp").agg(F.min("row").alias("node"), F.count("*").alias("copies")), f"{root}/members")
    prefixes = profiles.where("prefix is not null").select("grp", "size", "prefix")
    routes = write_step(_routes(prefixes), f"{root}/routes")
    candidates = write_step(_candidates(routes, prefixes, members, percent), f"{root}/candidates")
    owners = profiles.select(F.col("row").alias("node"), "id", "text_hash")
    links = write_step(_links(candidates, members, owners, hashed, n_words, percent), f"{root}/links")

    roots = connected_components(links.select("node", "part"))
    others = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    placed = members.join(roots, "node", "left").join(others, "node", "left").select(*key, F.coalesce("root", "node").alias("root"), n_links.alias("n_links"))
    rows = profiles.select("row", "id", "text_hash", *key).join(placed, key, "left").withColumn("root", F.coalesce("root", "row"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    least = rows.groupBy("root").agg(first.alias("least"))
    return rows.join(least, "root").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.col("least.id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("least.row") == F.col("row")).alias("stays"),
        "text_hash",
    )


def _routes(prefixes: DataFrame) -> DataFrame:
    """The clusters that each group's prefix n-grams send it to: ``cluster`` and ``grp``."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                blobs = batch.column(1).slice(a, 1000).to_pylist()
                groups = np.repeat(batch.column(0).slice(a, 1000).to_numpy(), [len(x) // 8 for x in blobs])
                yield pa.record_batch([pa.array(np.frombuffer(b"".join(blobs), np.int64)), pa.array(groups)], names=["gram", "grp"])

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, home, alone = None, 0, False  # the gram of the last row, its first group, whether it had no other so far
        for batch in batches:
            gram, group = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(gram):
                continue
            new = np.ones(len(gram), bool)
            new[1:] = gram[1:] != gram[:-1]
            new[0] = gram[0] != last
            starts = np.flatnonzero(new)
            head = np.concatenate(([home], group[starts]))[np.cumsum(new)]
            joins = group != head
            with_others = np.unique(np.stack((head[joins], group[joins]), 1), axis=0)
            homes = np.unique(head[joins])
            yield pa.record_batch([pa.array(np.concatenate((with_others[:, 0], homes))), pa.array(np.concatenate((with_others[:, 1], homes)))], names=["cluster", "grp"])
            last, home = gram[-1], head[-1]

    grams = prefixes.select("grp", "prefix").mapInArrow(explode, "gram long, grp long")
    return grams.repartition("gram").sortWithinPartitions("gram", "grp").mapInArrow(cluster, "cluster long, grp long").distinct()


def _candidates(routes: DataFrame, prefixes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Groups with a possible partner in a cluster: ``cluster`` and ``grp``."""

    def bounded(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            r["set"] = frozenset(memoryview(r["prefix"]).cast("q"))
        found = set()
        for a, b in _pairs(rows, percent):
            if a["grp"] in found and b["grp"] in found:
                continue
            rest = max(a["size"] - len(a["set"]), b["size"] - len(b["set"]))
            if len(a["set"] & b["set"]) + rest >= _overlap(a["size"], b["size"], percent):
                found |= {a["grp"], b["grp"]}
        return ({"cluster": rows[0]["cluster"], "grp": g} for g in found)

    one = prefixes.groupBy("grp").agg(F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    dealt = _sorted_runs(_block_pairs(routes, "grp").join(one, "grp"))
    filtered = dealt.mapInArrow(_in_runs(bounded, pa.schema([("cluster", pa.int64()), ("grp", pa.int64())])), "cluster long, grp long")
    mixed = members.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1").select(F.col("grp").alias("cluster"), "grp")
    return filtered.union(mixed).distinct()


def _links(candidates: DataFrame, members: DataFrame, owners: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Compares the members of candidate groups in full.

    Returns rows of ``node``, ``part`` and ``links``: with how many rows of other
    sets the node links in one pair of blocks, and a node that those links lead to.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, _, bounds in _sets(batch.column(1), n_words):
                sets = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], names=["node", "grams"])

    def linked(rows: list[dict]) -> Iterator[dict]:
        rows.sort(key=lambda r: r["block"])
        n = to = len(rows)
        since = 0
        if rows[0]["i"] != rows[0]["j"]:
            to = since = sum(r["block"] == rows[0]["i"] for r in rows)
        size, copies = (np.array([r[c] for r in rows]) for c in ("size", "copies"))
        both = size[:to, None] + size[None, since:]
        link = (100 + percent) * _shared([np.frombuffer(r["grams"], np.int64) for r in rows], to, since).astype(np.int64) >= percent * both
        earlier = [np.array(r["earlier"], np.int64) for r in rows]
        if any(map(len, earlier)):  # a pair that met in an earlier cluster counts there
            link &= _shared(earlier, to, since) == 0
        a, b = np.nonzero(link)
        b += since
        a, b = a[a < b], b[a < b]
        links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
        part = _parts(n, a, b)
        return ({"node": rows[k]["node"], "part": rows[part[k]]["node"], "links": int(links[k])} for k in np.flatnonzero(links))

    clusters = candidates.groupBy("grp").agg(F.collect_list("cluster").alias("clusters"))
    earlier = F.filter("clusters", lambda c: c < F.col("cluster")).alias("earlier")
    units = candidates.join(clusters, "grp").select("grp", "cluster", earlier).join(members.select("grp", "node", "size", "copies"), "grp").drop("grp")
    needed = owners.join(units, "node", "left_semi")
    same = texts["id"].eqNullSafe(needed["id"]) & (texts["text_hash"] == needed["text_hash"])
    sets = texts.join(needed, same).select("node", "text").mapInArrow(expand, "node long, grams binary").dropDuplicates(["node"])
    dealt = _sorted_runs(_block_pairs(units, "node").join(sets, "node"))
    return dealt.mapInArrow(_in_runs(linked, pa.schema([(c, pa.int64()) for c in ("node", "part", "links")])), "node long, part long, links long")


def drop_near_copies(docs: DataFrame, n_words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see ``find_near_copies``.

    Of rows equal in id and text, any one may stay, whatever their other columns.
    """
    stays = find_near_copies(docs, n_words, percent).where("stays").select(row_key(F.col("doc_id"), F.col("text_hash")).alias("__row"))
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.withColumn("__row", row_key(docs["doc_id"], text_hash)).join(stays, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document of the folder."""
    return find_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
