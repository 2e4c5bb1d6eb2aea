"""Removing long repeated strings from a corpus, to the byte.

Every byte goes that lies in a 200-byte string found anywhere else, in another
document or further on in the same one. A sorted array of all suffixes would
answer that, but it takes several times the corpus in disk and shuffle. This
finds the same bytes from a small sample of each text:

1. Hash every 64-byte string. A 200-byte string is marked by the smallest hash
   inside it. Equal strings have equal marks, and neighbours mostly share one,
   so a text has about one mark per 70 bytes.
2. Marks that occur only once in the corpus are dropped, and most of the text
   with them. Of exact copies, one goes on; the others are repeats by definition.
3. The stretches of text under the remaining marks are brought together by
   mark. All their 200-byte strings are compared there.
4. A mark with too many strings for one task, such as a footer's, is spread over
   many. Its strings' hashes are counted across them and joined to their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.llm.tables import table
from regulus.llm.words import chunks, repeats, substring_hashes
from regulus.session import run_folder, shared_folder, ship_package

LENGTH = 200
GRAM = 64
FRAME = LENGTH - GRAM + 1

# Marks that may have more strings than this are spread over many tasks.
COMPARED = 4_000_000
# Marks with fewer are compared together, once a task holds so many strings. Each takes about a hundred bytes meanwhile.
HELD = 1_000_000


def marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and mark of every string of the full length that lies within one text."""
    grams = substring_hashes(data, GRAM)
    smallest, width = grams, 1
    while 2 * width <= FRAME:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if FRAME > width:
        smallest = np.minimum(smallest[: width - FRAME], smallest[FRAME - width :])
    count = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + bounds[text]
    return start, text, smallest[start] if len(start) else np.zeros(0, np.uint64)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values starts in any of the columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(new)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every mark of a text, once for each run of strings that has it."""
    for batch in batches:
        ids, row = batch.column(0).to_numpy(False), 0
        for data, bounds in chunks(batch.column(1)):
            start, text, mark = marks(data, bounds)
            first = _runs(text, mark)
            # How many places under the run have the marked hash: more than one where a text repeats itself.
            width = np.diff(np.append(first, len(text))) + FRAME - 1
            before = np.cumsum(width) - width
            place = np.repeat(start[first] - before, width) + np.arange(width.sum())
            equal = substring_hashes(data, GRAM)[place] == np.repeat(mark[first], width)
            n = np.add.reduceat(equal, before, dtype=np.int64) if len(first) else before
            yield pa.RecordBatch.from_arrays([pa.array(ids[row + text[first]]), pa.array(mark[first].view(np.int64)), pa.array(n)], ["id", "mark", "n"])
            row += len(bounds) - 1


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text under each wanted mark, with the place where it starts."""
    for batch in batches:
        ids, wanted, crowded, row = batch.column(0).to_numpy(False), batch.column(2), batch.column(3), 0
        for data, bounds in chunks(batch.column(1)):
            start, text, mark = marks(data, bounds)
            first = _runs(text, mark)
            last = np.append(first[1:], len(text)) - 1
            chosen, spread = np.zeros(len(first), bool), np.zeros(len(first), bool)
            edges = np.searchsorted(text[first], np.arange(len(bounds)))
            for k in range(len(bounds) - 1):
                here = slice(edges[k], edges[k + 1])
                chosen[here] = np.isin(mark[first[here]].view(np.int64), wanted[row + k].values.to_numpy())
                spread[here] = np.isin(mark[first[here]].view(np.int64), crowded[row + k].values.to_numpy())
            first, last, spread = first[chosen], last[chosen], spread[chosen]
            raw = data.tobytes()
            pieces = [raw[a : b + LENGTH] for a, b in zip(start[first], start[last])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(mark[first].view(np.int64)), pa.array(ids[row + text[first]]), pa.array(start[first] - bounds[text[first]]), pa.array(pieces, pa.binary()), pa.array(spread)],
                ["mark", "id", "start", "piece", "crowded"],
            )
            row += len(bounds) - 1


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches' strings that occur twice or more, as byte ranges; rows come sorted by mark.

    A crowded mark's strings are in other tasks too. What repeats within a batch is known at once; each of the
    batch's different strings also comes out once with its hash (``string``), to be counted across tasks.
    """

    def strings_of(found: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, offset and hash of every string."""
        pieces = found["piece"].to_pylist()
        size = np.array([len(piece) for piece in pieces], np.int64)
        hashes = substring_hashes(np.frombuffer(b"".join(pieces), np.uint8), LENGTH)
        count = size - LENGTH + 1
        piece = np.repeat(np.arange(len(size)), count)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        return piece, offset, hashes[(np.cumsum(size) - size)[piece] + offset]

    def ranges(ids: np.ndarray, low: np.ndarray, high: np.ndarray, strings: np.ndarray | None = None) -> pa.RecordBatch:
        hashes = pa.nulls(len(ids), pa.int64()) if strings is None else pa.array(strings.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low), pa.array(high), hashes], ["id", "low", "high", "string"])

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = pa.Table.from_batches(rows).combine_chunks()
        ids, starts = found["id"].to_numpy(), found["start"].to_numpy()
        piece, offset, hashes = strings_of(found)
        twice, _ = repeats(np.zeros(len(piece), np.int64), hashes)
        piece, offset = piece[twice], offset[twice]
        first = _runs(piece, offset - np.arange(len(piece)))
        last = np.append(first[1:], len(piece)) - 1 if len(first) else first
        low, high = starts[piece[first]] + offset[first], starts[piece[last]] + offset[last] + LENGTH
        return ranges(ids[piece[first]], low, high)

    held: list[pa.RecordBatch] = []
    strings = 0
    for batch in batches:
        crowded = batch.filter(batch.column(4))
        if len(crowded):
            yield compare([crowded])
            some = pa.Table.from_batches([crowded])
            piece, offset, hashes = strings_of(some)
            _, again = repeats(np.zeros(len(piece), np.int64), hashes)
            piece, offset, hashes = piece[~again], offset[~again], hashes[~again]
            low = some["start"].to_numpy()[piece] + offset
            yield ranges(some["id"].to_numpy()[piece], low, low + LENGTH, hashes)
        batch = batch.filter(pc.invert(batch.column(4)))
        mark = batch.column(0).to_numpy(False)
        if held and strings > HELD:
            # what belongs to the last mark held must stay together with it
            same = int(np.searchsorted(mark, held[-1].column(0)[-1].as_py(), "right"))
            held.append(batch.slice(0, same))
            batch = batch.slice(same)
            if len(batch):
                yield compare(held)
                held, strings = [], 0
        if len(batch):
            held.append(batch)
            strings += batch.column(3).nbytes - len(batch) * LENGTH
    if held:
        yield compare(held)


def cut(text: str | None, low: list[int], high: list[int]) -> tuple[bytes, int, int]:
    """The text's bytes without the given ranges, how many went and in how many separate runs."""
    data, kept, upto, runs = (text or "").encode(), [], 0, 0
    for a, b in sorted(zip(low, high)):
        if a > upto or not runs:
            kept.append(data[upto:a])
            runs += 1
        upto = max(upto, b)
    rest = b"".join([*kept, data[upto:]])
    return rest, len(data) - len(rest), runs


def repeated_ranges(texts: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Byte ranges ``low`` to ``high`` to remove per ``id``, as arrays; ids must be unique and not null.

    Texts without any, null ones included, are absent. The result isn't written:
    joined to the same texts by id, it shares their shuffle. Marks that may have
    more than ``compared`` strings are spread over many tasks.
    """
    spark = texts.sparkSession
    shared_folder(spark)
    ship_package(spark)
    size = F.octet_length("text")
    whole = texts.filter(size >= LENGTH).select("id", size.alias("size"), F.unhex(F.sha2("text", 256)).alias("digest"))
    digests = whole.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    copies = whole.join(digests, "digest").select("id", "first", "size").checkpoint()

    folder = run_folder(spark, "marks")
    texts.mapInArrow(_marks, "id long, mark long, n long").write.parquet(folder)
    marked = spark.read.parquet(folder).join(copies.filter("id != first").select("id"), "id", "left_anti")
    # Each place of a marked hash lies in as many strings as a frame is wide, at most.
    shared = marked.groupBy("mark").agg(F.sum("n").alias("n")).filter("n > 1").select("mark", (F.col("n") * FRAME > compared).alias("crowded"))
    wanted = marked.join(shared, "mark").groupBy("id").agg(F.collect_set("mark").alias("marks"), F.collect_set(F.when(F.col("crowded"), F.col("mark"))).alias("crowded"))
    stretches = texts.join(wanted, "id").select("id", "text", "marks", "crowded").mapInArrow(_stretches, "mark long, id long, start long, piece binary, crowded boolean")
    together = stretches.repartition("mark", F.when(F.col("crowded"), F.col("id"))).sortWithinPartitions("mark")
    folder = run_folder(spark, "ranges")
    together.mapInArrow(_repeated, "id long, low long, high long, string long").write.parquet(folder)
    found = spark.read.parquet(folder)
    strings = found.filter("string is not null")
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string")
    ranges = found.filter("string is null").drop("string").unionByName(strings.join(again, "string").drop("string"))
    ranges = ranges.unionByName(copies.select("id", F.lit(0).cast("bigint").alias("low"), F.col("size").cast("bigint").alias("high")))
    ranges = ranges.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    return ranges.select("id", F.col("ranges.low").alias("low"), F.col("ranges.high").alias("high"))


def document_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What is removed from every document as repeated elsewhere, and a digest of what remains."""

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def remove(text: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        parts = [cut(t, a or [], b or []) for t, a, b in zip(text.to_pylist(), low.to_pylist(), high.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([p[1] for p in parts], pa.int64()), pa.array([p[2] for p in parts], pa.int64()), pa.array([hashlib.sha256(p[0]).hexdigest() for p in parts], pa.string())],
            ["n_removed", "n_spans", "kept_sha256"],
        )

    documents = table(spark, source, "documents").select(F.col("doc_id").alias("id"), "text").filter("id is not null")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    found = documents.join(repeated_ranges(documents), "id", "left").select(F.col("id").alias("doc_id"), size.alias("n_bytes"), remove("text", "low", "high").alias("r"))
    return found.select("doc_id", "n_bytes", "r.*")
