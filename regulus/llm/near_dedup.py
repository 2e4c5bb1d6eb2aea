"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct runs of five words. Its sketch keeps, in
each of 128 registers, the smallest of the set's exponentially distributed
draws, on a logarithmic scale and cut off at both ends. The sketch of a union
is the register-wise maximum, and two sets agree in a register about as often
as they share members.

1. Documents with equal sets form a class, and its smallest id stands for it.
2. Registers are banded four by four. Classes that agree in a band share a
   bucket. Similarity is estimated from two sketches by maximum likelihood,
   first between each class and the class of its bucket that meets most others,
   then between the classes that this leaves apart. Classes that may be similar
   form a cluster.
3. The texts of a cluster come together once, and the task that has them confirms
   links on the full sets. It returns only links that connect what wasn't
   connected yet, so their number grows with the classes, not with the pairs.
   Large clusters are cut into blocks.
4. Confirmed links are joined to components, and copies follow their class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from regulus.llm.components import connected_components
from regulus.llm.tables import table
from regulus.llm.words import Runs, chunks, mixed, repeats
from regulus.session import run_folder, session_conf, shared_folder, ship_package

SHINGLE = 5
SIMILAR_PERCENT = 75
REGISTERS = 128
BAND = 4
BASE = 1.001
RATE = 20.0
TOP = 2**16 - 2

# An estimate is off by 0.04 or so; pairs estimated this far below the threshold aren't confirmed.
MARGIN = 0.15

# Registers that agree between two sets worth estimating. At the threshold it is 96 on average, give or take 5.
LIKELY = (SIMILAR_PERCENT / 100 - MARGIN) * REGISTERS

# Classes of a bucket that are compared at once, and classes and set members of a cluster.
BUCKET_BLOCK = 2000
CLUSTER_BLOCK = 4000
CLUSTER_MEMBERS = 1_000_000

BATCH_ROWS = "2000"

_FACTORS = np.random.default_rng(7).integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each text's distinct runs of five words; a shorter text is one run."""
    words = Runs(data, bounds, lower=True)
    at, hashes = words.windows(SHINGLE)
    parts = [(words.text[at], hashes)]
    count = np.diff(words.first)
    for length in range(1, SHINGLE):
        at, hashes = words.windows(length)
        short = count[words.text[at]] == length
        parts.append((words.text[at][short], hashes[short]))
    text, hashes = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    order = np.argsort(text, kind="stable")
    text, hashes = text[order], hashes[order]
    _, again = repeats(text, hashes)
    return text[~again], hashes[~again]


def registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sketch of each set of hashes, one row per start. No set may be empty."""
    out = np.empty((len(starts), REGISTERS), np.uint16)
    for k, factor in enumerate(_FACTORS):
        # The largest uniform draw gives the smallest exponential one.
        uniform = (np.maximum.reduceat(hashes * factor, starts) >> np.uint64(11)).astype(float) + 0.5
        smallest = -np.log(uniform / 2**53) / RATE
        out[:, k] = np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP + 1)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for data, bounds in chunks(batch.column(1)):
            n = len(bounds) - 1
            text, hashes = shingles(data, bounds)
            size = np.bincount(text, minlength=n)
            has = np.flatnonzero(size)
            starts = np.searchsorted(text, has)
            sketch = [None] * n
            same = np.zeros((n, 2), np.int64)
            if len(has):
                same[has, 0] = np.add.reduceat(hashes, starts).view(np.int64)
                same[has, 1] = np.add.reduceat(mixed(hashes), starts).view(np.int64)
                for k, values in zip(has, registers(hashes, starts)):
                    sketch[k] = values.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, n), pa.array(size), pa.array(same[:, 0]), pa.array(same[:, 1]), pa.array(sketch, pa.binary())],
                ["id", "n", "same1", "same2", "sketch"],
            )
            row += n


def likelihood_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets, from how their registers compare and their sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    u = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)
    similarity = np.linspace(0, 1, 101)[None, :] * most

    def exceeds(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = exceeds(u - (1 - u) * similarity), exceeds((1 - u) - u * similarity)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    best = (above * log(p) + below * log(q) + equal * log(1 - p - q)).argmax(1)
    return similarity[np.arange(len(a)), best]


def _sketches(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, REGISTERS)


@F.arrow_udf(DoubleType())
def estimate(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    sizes = n_a.to_numpy(False).astype(float), n_b.to_numpy(False).astype(float)
    return pa.array(likelihood_similarity(_sketches(a.to_pylist()), _sketches(b.to_pylist()), *sizes) if len(a) else [], pa.float64())


def _by_block(link) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``link`` on the rows of whole blocks. Rows come sorted by block; a batch's last block may go on in the next one, so it waits."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        block = rows["block"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        found = np.array(link(rows, starts), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found.min(axis=1)), pa.array(found.max(axis=1))], ["a", "b"])

    def all_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if len(batch):
                waiting.append(batch)
                last = batch["block"][-1].as_py()
                if waiting[0]["block"][0].as_py() != last:
                    rows = pa.Table.from_batches(waiting)
                    complete = int(np.searchsorted(rows["block"].to_numpy(), last))
                    yield links(rows.slice(0, complete))
                    waiting = rows.slice(complete).to_batches()
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    return all_links


def _connect(ids: np.ndarray, component: np.ndarray, asks: np.ndarray, sketch: np.ndarray, size: np.ndarray, confirmed) -> Iterator[tuple[int, int]]:
    """Links between components of one block, as few as connect them.

    Each asking class is compared with those of other components. A pair that
    may reach the threshold by its sketches counts if ``confirmed(one, others)`` says so.
    """
    component, open_ = component.copy(), np.ones(len(ids), bool)
    for k in np.flatnonzero(asks):
        open_[k] = False  # whoever asked has met all others
        others = np.flatnonzero(open_ & (component != component[k]))
        near = others[(sketch[others] == sketch[k]).sum(axis=1) >= LIKELY]
        near = near[100 * np.minimum(size[near], size[k]) >= SIMILAR_PERCENT * np.maximum(size[near], size[k])]
        if len(near):
            estimates = likelihood_similarity(sketch[near], sketch[k][None, :], size[near].astype(float), np.full(len(near), float(size[k])))
            near = confirmed(k, near[estimates >= SIMILAR_PERCENT / 100 - MARGIN])
        for component_near, first in zip(*np.unique(component[near], return_index=True)):
            yield ids[k], ids[near[first]]
            component[component == component_near] = component[k]


def _link_likely(rows: pa.Table, starts: np.ndarray) -> list[tuple[int, int]]:
    """Links between classes whose sketches are alike enough."""
    ids, component, asks, size = (rows[name].to_numpy() for name in ("id", "component", "asks", "n"))
    sketch, found = _sketches(rows["sketch"].to_pylist()), []
    for here in map(slice, starts, [*starts[1:], len(ids)]):
        found += _connect(ids[here], component[here], asks[here], sketch[here], size[here], lambda k, near: near)
    return found


def _link_similar(rows: pa.Table, starts: np.ndarray) -> list[tuple[int, int]]:
    """Links between classes whose full sets reach the threshold."""
    ids, component, asks, size = (rows[name].to_numpy() for name in ("id", "component", "asks", "n"))
    sketch, found = _sketches(rows["sketch"].to_pylist()), []
    hashes = []
    for part in rows["text"].chunks:
        for data, bounds in chunks(part):
            hashes.append(shingles(data, bounds)[1])
    # sets lie end to end, in the order of the rows
    hashes, ends = np.concatenate(hashes), np.cumsum(size)
    for first, last in zip(starts, [*starts[1:], len(ids)]):
        begin = ends[first] - size[first]
        members, codes = np.unique(hashes[begin : ends[last - 1]], return_inverse=True)
        bounds = np.concatenate([[0], ends[first:last] - begin])
        held, sizes = np.zeros(len(members), bool), np.diff(bounds)

        def confirmed(k: int, near: np.ndarray) -> np.ndarray:
            own = codes[bounds[k] : bounds[k + 1]]
            held[own] = True
            if 4 * len(near) > len(sizes):  # one pass over the whole block is faster then
                shared = np.add.reduceat(held[codes], bounds[:-1], dtype=np.int64)[near]
            else:
                shared = np.array([np.count_nonzero(held[codes[bounds[j] : bounds[j + 1]]]) for j in near], np.int64)
            held[own] = False
            return near[100 * shared >= SIMILAR_PERCENT * (sizes[near] + sizes[k] - shared)]

        here = slice(first, last)
        found += _connect(ids[here], component[here], asks[here], sketch[here], size[here], confirmed)
    return found


def _links_across(placed: DataFrame, components: DataFrame, weight: Column, link) -> DataFrame:
    """Links ``a``, ``b`` between classes of one ``group`` that have no component in common yet.

    One side of such a link is outside the group's largest component, so only
    those classes ask. Groups are cut into blocks of a total ``weight`` of 1 or
    so, and each block of asking classes meets each block of the group.
    """
    placed = placed.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weight"))
    groups = parts.groupBy("group").agg(F.max(F.struct("n", "component", "weight")).alias("main"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("parts"))
    groups = groups.filter("parts > 1").select(
        "group",
        F.col("main.component").alias("main"),
        F.ceil(F.col("weight") - F.col("main.weight") + 1e-9).cast("int").alias("rows"),
        F.ceil("weight").cast("int").alias("columns"),
    )
    apart = placed.join(groups, "group")
    one_of = lambda n: F.array(F.pmod(F.xxhash64("id", "group"), F.col(n)).cast("int"))
    each_of = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    asks = F.col("component") != F.col("main")
    # An asking class is in one row of blocks as such, and in one column like any other. Where they cross it comes once.
    row, column = one_of("rows"), one_of("columns")
    cells = F.transform(each_of("columns"), lambda c: F.struct(row[0].alias("row"), c.alias("column"), F.lit(True).alias("asks")))
    others = F.transform(each_of("rows"), lambda r: F.struct(r.alias("row"), column[0].alias("column"), F.lit(False).alias("asks")))
    others = F.when(asks, F.concat(cells, F.filter(others, lambda cell: cell["row"] != row[0]))).otherwise(others)
    blocked = apart.select(*placed.columns, F.explode(others).alias("cell")).select(
        F.xxhash64("group", "cell.row", "cell.column").alias("block"), "cell.asks", *placed.drop("group").columns
    )
    return blocked.repartition("block").sortWithinPartitions("block", "id").mapInArrow(_by_block(link), "a long, b long").distinct().checkpoint()


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that may reach the threshold by their sketches."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b"))
    return likely.filter(estimate("sketch_a", "sketch_b", "n_a", "n_b") >= SIMILAR_PERCENT / 100 - MARGIN).select("a", "b").checkpoint()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``id``, ``n`` (size of the set) and ``component`` (smallest linked id) of documents with ``id`` and ``text``.

    Ids must be unique and not null. Documents without words, or with a null
    text, have an empty set and stand alone. Equal texts always share a component.
    """
    # Whole texts go to Python, so a batch holds fewer rows than usual. Every such step ends in here.
    with session_conf(documents.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS):
        return _near_duplicates(documents.sparkSession, documents.select("id", "text"))


def _near_duplicates(spark: SparkSession, texts: DataFrame) -> DataFrame:
    shared_folder(spark)
    ship_package(spark)
    sketched = texts.mapInArrow(_sketch, "id long, n long, same1 long, same2 long, sketch binary").checkpoint()
    filled = sketched.filter("n > 0")
    same = ["same1", "same2", "n"]
    classes = filled.groupBy(*same).agg(F.min(F.struct("id", "sketch")).alias("first")).select(*same, "first.*").checkpoint()
    copies = filled.select("id", *same).join(classes.select(*same, F.col("id").alias("class")), same).select("id", "class")

    width = 2 * BAND
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda k: F.xxhash64(k, F.substring("sketch", k * width + 1, F.lit(width)))
    )
    members = classes.select("id", F.explode(bands).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = members.join(sizes, "bucket").checkpoint()
    meets = members.groupBy("id").agg(F.sum("size").alias("meets"))
    hubs = members.join(meets, "id").groupBy("bucket").agg(F.max(F.struct("meets", -F.col("id"))).alias("hub"))
    spokes = members.join(hubs, "bucket").select("id", (-F.col("hub.col2")).alias("hub")).filter("id != hub")
    likely = _estimated(spokes.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(), classes)
    in_buckets = members.filter("size > 2").join(classes.select("id", "n", "sketch"), "id").select(F.col("bucket").alias("group"), "id", "n", "sketch")
    likely = likely.unionByName(_links_across(in_buckets, connected_components(likely), F.lit(1 / BUCKET_BLOCK), _link_likely))

    clusters = connected_components(likely).select(F.col("node").alias("id"), F.col("component").alias("group"))
    folder = run_folder(spark, "near_duplicates")
    company = classes.select("id", "n", "sketch").join(clusters, "id")
    texts.join(company, "id").write.parquet(f"{folder}/clusters")
    company = spark.read.parquet(f"{folder}/clusters")
    # First every class asks the block it is in, which settles all clusters of one block.
    weight = F.greatest(F.lit(1 / CLUSTER_BLOCK), F.col("n") / CLUSTER_MEMBERS)
    blocks = company.groupBy("group").agg(F.ceil(F.sum(weight)).cast("int").alias("blocks")).checkpoint()
    block = F.xxhash64("group", F.pmod(F.xxhash64("id"), F.col("blocks")))
    dealt = company.join(blocks, "group").select(block.alias("block"), F.lit(True).alias("asks"), F.col("id").alias("component"), *company.drop("group").columns)
    links = dealt.repartition("block").sortWithinPartitions("block", "id").mapInArrow(_by_block(_link_similar), "a long, b long").checkpoint()
    large = blocks.filter("blocks > 1").select("group")
    if not large.isEmpty():
        links = links.unionByName(_links_across(company.join(large, "group", "left_semi"), connected_components(links), weight, _link_similar))

    found = connected_components(links).withColumnRenamed("node", "class")
    copies = copies.join(found, "class", "left").select("id", F.coalesce("component", "class").alias("component"))
    return sketched.select("id", "n").join(copies, "id", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without the near copies: the smallest ``doc_id`` of each component stays."""
    kept = near_duplicates(documents.select(F.col("doc_id").alias("id"), "text")).filter("id = component")
    return documents.join(kept.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(documents.columns)


def document_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it is the one to keep."""
    found = near_duplicates(table(spark, source, "documents").select(F.col("doc_id").alias("id"), "text"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
