"""Finding benchmark passages in training documents by winnowing.

A document is contaminated where it repeats a window of ten consecutive words
of a benchmark item. Comparing every window is needless: hash each run of
five words, slide a frame over six consecutive hashes and keep the smallest in
each. Two equal windows hold the same six hashes, so they keep the same one,
at the same place. Joining the kept hashes of documents and items therefore
finds every shared window. Each kept hash of a document brings along the words
around it, which are compared with the item's right after the join.

Everything here is built-in Spark functions. While the items' hashes are few
enough to broadcast, only hits are shuffled; beyond that, the kept hashes with
their words are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.llm.tables import ascii_lower, table
from regulus.session import shared_folder

WINDOW = 10
GRAM = 5
FRAME = WINDOW - GRAM + 1

# Windows of items are broadcast up to this many (about 1 KB each in memory), and shuffled beyond.
BROADCAST_WINDOWS = 50_000

# Words are runs of letters, digits and characters beyond ASCII.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A kept hash is packed with its position, so that the smallest of a frame is found by number alone.
_POSITION_BITS = 30
_POSITION = (1 << _POSITION_BITS) - 1


def pieces_of(text: Column) -> Column:
    """The words of a text, with an empty piece before or after them where it starts or ends with a break."""
    return F.split(F.coalesce(text, F.lit("")), BREAK)


def n_words(pieces: Column) -> Column:
    ends = (F.get(pieces, F.lit(0)) == "").cast("int") + (F.element_at(pieces, -1) == "").cast("int")
    return F.greatest(F.lit(0), F.size(pieces) - ends)


def words_of(text: Column) -> Column:
    """The words of a text, A to Z lower-cased."""
    return F.filter(pieces_of(ascii_lower(text)), lambda word: word != "")


def _each(length: Column, make) -> Column:
    """make(0), ..., make(length - 1) as an array; empty if the length isn't positive."""
    return F.transform(F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array().cast("array<int>")), make)


def _run(values: Column, first: Column, length: int) -> list[Column]:
    """So many elements of an array, null where it has none. (A slice would copy the whole array each time.)"""
    return [F.get(values, first + i) for i in range(length)]


def let(value: Column, use) -> Column:
    """use(value) with the value computed once per row, however often and however deep it is used.

    Between plain columns the optimizer may put a value's expression wherever
    it is used, inside a loop over an array too.
    """
    return F.transform(F.array(value), use)[0]


# Slots that hashes fall into, one byte each, to pass over most hashes that no item has.
_SLOTS = 1 << 18


def _slot(hashed: Column) -> Column:
    return F.shiftright(hashed, _POSITION_BITS).bitwiseAND(F.lit(_SLOTS - 1)).cast("int")


def _taken_slots(hashes: DataFrame) -> bytes:
    """A byte per slot: 1 where one of these hashes falls."""
    taken = bytearray(_SLOTS)
    for row in hashes.select(_slot(F.col("gram")).alias("slot")).distinct().collect():
        taken[row.slot] = 1
    return bytes(taken)


def fingerprints(texts: DataFrame, key: str, around: int = 0, slots: bytes | None = None) -> DataFrame:
    """The kept hashes of every text, one row each: ``key`` and ``kept``, a hash and its position in one number.

    With ``slots``, only hashes that fall into a taken slot are returned. With
    ``around``, ``words`` holds as many words from FRAME - 1 before the hash on,
    null where the text has none. Words are hashed in lower case, accented
    letters included. That is faster than touching A to Z alone, and it can only
    add hits, which are confirmed later.
    """

    def pack(words: Column, i: Column) -> Column:
        return F.xxhash64(*_run(words, i, GRAM)).bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("bigint"))

    def kept(words: Column) -> Column:
        packed = _each(F.size(words) - GRAM + 1, lambda i: pack(words, i))
        frames = let(packed, lambda packed: _each(F.size(packed) - FRAME + 1, lambda i: F.least(*_run(packed, i, FRAME))))
        return F.array_distinct(frames)

    hashes = let(pieces_of(F.lower("text")), kept)
    if slots is not None:
        taken = F.lit(slots)
        hashes = F.filter(hashes, lambda hashed: F.substring(taken, _slot(hashed) + 1, F.lit(1)) == F.lit(b"\x01"))
    first = lambda hashed: hashed.bitwiseAND(F.lit(_POSITION)).cast("int") - (FRAME - 1)

    def with_words(hashes: Column) -> Column:
        near = lambda pieces: F.transform(hashes, lambda h: F.struct(h.alias("kept"), F.array(*_run(pieces, first(h), around)).alias("words")))
        # most texts have no hash left, and needn't be split again
        return F.when(F.size(hashes) > 0, let(pieces_of(F.col("text")), near))

    return texts.select(key, F.inline(let(hashes, with_words)))


def _sized(rows: DataFrame, windows: Column) -> DataFrame:
    """Write a small result to the shared folder and allow its broadcast if its windows are within the bound."""
    rows = rows.checkpoint()
    total = rows.select(F.coalesce(F.sum(windows), F.lit(0))).first()[0]
    return F.broadcast(rows) if total <= BROADCAST_WINDOWS else rows


def occurrences(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents repeat windows of items: ``doc_id``, the first word (``start``), the number of words and the ``item_id``.

    Items of fewer than ten words, but not none, are a single window of their
    own length. No frame is sure to cover such a short one, so its occurrences
    are found by the hash of all document windows of that length. That is done
    only for lengths (nine at most) that items have.
    """
    gram, at = F.col("kept").bitwiseAND(F.lit(~_POSITION)), F.col("kept").bitwiseAND(F.lit(_POSITION)).cast("int")
    items = items.select("item_id", F.array_join(words_of(F.col("text")), " ").alias("text")).filter("text != ''")
    words = F.split("text", " ")
    theirs = fingerprints(items, "item_id").select("item_id", gram.alias("gram"), at.alias("item_at")).join(items, "item_id").withColumn("words", words)
    # the six windows that hold the hash, with the steps from its place back to theirs
    starts = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(FRAME - 1)), lambda back: F.struct(back.alias("back"), (F.col("item_at") - back).alias("start"))),
        lambda window: (window["start"] >= 0) & (window["start"] + WINDOW <= F.size("words")),
    )
    windows = F.transform(starts, lambda w: F.struct(w["back"].alias("back"), F.slice("words", w["start"] + 1, WINDOW).alias("window")))
    theirs = _sized(theirs.select("item_id", "gram", windows.alias("windows")), F.size("windows"))

    def stands(window: Column) -> Column:
        return F.array(*_run(F.col("near"), F.lit(FRAME - 1) - window["back"], WINDOW)) == window["window"]

    found = (
        fingerprints(documents, "doc_id", FRAME - 1 + WINDOW, _taken_slots(theirs))
        .select("doc_id", gram.alias("gram"), at.alias("at"), "words")
        .join(theirs, "gram")
        .withColumn("near", F.transform("words", ascii_lower))
        .select("doc_id", "item_id", "at", F.explode(F.filter("windows", stands)).alias("window"))
        .select("doc_id", (F.col("at") - F.col("window.back")).alias("start"), F.lit(WINDOW).alias("size"), "item_id")
    )
    short = items.select("item_id", words.alias("window")).filter(F.size("window") < WINDOW)
    short = short.withColumn("length", F.size("window")).withColumn("gram", F.xxhash64(*_run(F.transform("window", F.lower), F.lit(0), WINDOW)))
    for length in sorted(row.length for row in short.select("length").distinct().collect()):

        def run(pieces: Column, i: Column) -> Column:
            words = _run(pieces, i, length)
            return F.struct(F.xxhash64(*map(F.lower, words)).alias("gram"), F.array(*words).alias("words"))

        runs = let(pieces_of(F.col("text")), lambda pieces: _each(F.size(pieces) - length + 1, lambda i: run(pieces, i)))
        of_length = _sized(short.filter(F.col("length") == length), F.lit(1))
        every = documents.select("doc_id", F.posexplode(runs).alias("start", "run")).select("doc_id", "start", "run.*")
        same = every.join(of_length, "gram").filter(F.transform("words", ascii_lower) == F.col("window"))
        found = found.unionByName(same.select("doc_id", "start", F.lit(length).alias("size"), "item_id"))
    return found


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Every document with its ``n_words``, how many of them are hit (``n_hit``) and the ``items`` found, sorted as text.

    Overlapping windows count their words once. A null text has no words, and
    items without words are never found. Documents need unique ids.
    """
    shared_folder(documents.sparkSession)
    hits = occurrences(documents, items).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "size"))).alias("hits"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda sofar, hit: let(
            hit["start"] + hit["size"],
            lambda end: F.struct(
                (sofar["words"] + F.greatest(F.lit(0), end - F.greatest(hit["start"], sofar["upto"]))).alias("words"),
                F.greatest(end, sofar["upto"]).alias("upto"),
            ),
        ),
    )
    hits = hits.select("doc_id", covered["words"].cast("bigint").alias("n_hit"), "items")
    counted = documents.select("doc_id", let(pieces_of(F.col("text")), n_words).cast("bigint").alias("n_words"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def clean_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no window of an item, with all their columns."""
    hit = contamination(documents.select("doc_id", "text"), items.select("item_id", "text")).filter("n_hit > 0")
    return documents.join(hit.select("doc_id"), "doc_id", "left_anti").select(documents.columns)


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the words it shares with benchmark items, and a digest of the items found in it."""
    documents = table(spark, source, "documents").select("doc_id", "text")
    return contamination(documents, table(spark, source, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
