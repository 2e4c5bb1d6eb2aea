"""Quality rules: plain counts of a text, and its perplexity under a language model of the corpus.

The model is an n-gram model with modified Kneser-Ney smoothing. Its symbols
are 64 classes of bytes (each letter, and groups of other characters) instead
of words. Any text of any language has a probability under it, and there are
at most 64 ** 4 (16.8 million) n-grams however large the corpus is. So the
model can be broadcast: 12 bytes per n-gram seen, sorted by code, 200 MB at the
very most and under 1 MB on ordinary text.

Spark counts the n-grams of every document and then scores them all. Each
language has a band around its own median, as wide as its documents differ, and
wider for short ones, whose perplexity varies more by chance. A document above
the band reads like noise, and one below it like a machine repeating itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.llm.tables import table
from regulus.llm.words import IN_LINE, Runs, chunks, per_text, repeats
from regulus.session import shared_folder, ship_package

ORDER = 4
SYMBOLS = 64
# Logarithms are kept as whole thousandths, which halves the expanded model.
SCALE = 1000

# The band reaches so many interquartile ranges beyond the quartiles of its language, and at least so far
# (in natural logarithms of perplexity).
FENCE = 2.0
LEAST_FENCE = 0.05

# A document of so many words differs from the median by chance about as much as by its own style.
CHANCE_WORDS = 200

MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_MARKS = np.zeros(256, bool)
_MARKS[list(b"#*$%&|<>")] = True


def _classes() -> np.ndarray:
    """0 blanks, 1 line feed, 2 digits, 3 to 7 punctuation and other signs, then a-z, A-Z, and bytes beyond ASCII."""
    of = np.full(256, 7, np.uint32)
    for symbol, members in enumerate((b" \t\v\f\r", b"\n", b"0123456789", b".,;:", b"?!", b"'\"()-_/[]{}", b"#*$%&|<>")):
        of[list(members)] = symbol
    of[97:123] = np.arange(8, 34)
    of[65:91] = np.arange(34, 60)
    of[128:160], of[160:176], of[176:192], of[192:] = 60, 61, 62, 63
    return of


_CLASS = _classes()


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The code of the n-gram that ends at each byte; a text begins as if after line feeds."""
    symbols = _CLASS[data]
    codes = symbols.copy()
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, ORDER):
        earlier = np.ones(len(data), np.uint32)
        earlier[back:] = symbols[:-back] if back < len(data) else 1
        earlier[place < back] = 1
        codes |= earlier << np.uint32(6 * back)
    return codes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a partition's texts. Memory holds each n-gram once."""
    codes, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        for data, bounds in chunks(batch.column(0)):
            new, n = np.unique(grams(data, bounds), return_counts=True)
            both, where = np.unique(np.concatenate([codes, new]), return_inverse=True)
            codes, counts = both, np.bincount(where, np.concatenate([counts, n]), len(both)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts)], ["gram", "n"])


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of 0, 1, 2, and 3 or more."""
    once, twice, thrice, four = (max(1, int((counts == n).sum())) for n in (1, 2, 3, 4))
    share = once / (once + 2 * twice)
    off = (0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice)
    return np.clip(off, 0, (0, 1, 2, 3))


def log_probabilities(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Every n-gram's probability given its first symbols, by code: its natural logarithm times SCALE, as 16-bit integers.

    Lower orders count how many different symbols come before an n-gram, not how often it occurs.
    """
    levels = [(codes, counts)]
    for order in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] % SYMBOLS**order, return_counts=True))
    below = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    for order, (codes, counts) in enumerate(reversed(levels), 1):
        off = _discounts(counts)[np.minimum(counts, 3)]
        total = np.bincount(codes // SYMBOLS, counts, SYMBOLS ** (order - 1))
        spared = np.bincount(codes // SYMBOLS, off, SYMBOLS ** (order - 1))
        if order > 1:
            below = np.tile(below.reshape(-1, SYMBOLS), (SYMBOLS, 1)).reshape(-1)
        # in place: at the highest order the table has 64 MB
        rows = below.reshape(-1, SYMBOLS)
        rows *= np.where(total > 0, spared / np.maximum(total, 1), 1.0).astype(np.float32)[:, None]
        below[codes] += ((counts - off) / total[codes // SYMBOLS]).astype(np.float32)
    np.log(np.maximum(below, 1e-12, out=below), out=below)
    below *= SCALE
    return np.rint(below, out=below).astype(np.int16)


def train(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of all texts (column ``text``), sorted by code."""
    ship_package(texts.sparkSession)
    counted = texts.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counted.toPandas().sort_values("gram")
    return found["gram"].to_numpy(np.uint32), found["n"].to_numpy(np.int64)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The last model that this Python process has expanded, by its name.
_expanded: dict[str, np.ndarray] = {}


def measures(spark: SparkSession, model: tuple[np.ndarray, np.ndarray]):
    """A function of a text column that gives its counts and ``surprise``, the logarithm of its perplexity."""
    ship_package(spark)
    name, shared = uuid.uuid4().hex, spark.sparkContext.broadcast(model)

    @F.arrow_udf(f"struct<{','.join(f'{name}:bigint' for name in _COUNTS)},surprise:double>")
    def measure(texts: pa.Array) -> pa.Array:
        if name not in _expanded:
            _expanded.clear()
            _expanded[name] = log_probabilities(*shared.value)
        parts = [measured(data, bounds, _expanded[name]) for data, bounds in chunks(texts)]
        columns = [np.concatenate([part[k] for part in parts]) if parts else np.zeros(0) for k in range(len(_COUNTS) + 1)]
        kinds = [pa.int64()] * len(_COUNTS) + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c).cast(kind) for c, kind in zip(columns, kinds)], [*_COUNTS, "surprise"])

    return measure


def measured(data: np.ndarray, bounds: np.ndarray, logs: np.ndarray) -> list[np.ndarray]:
    words, lines = Runs(data, bounds), Runs(data, bounds, IN_LINE)
    in_words = np.zeros(len(data) + 1, np.int8)
    in_words[words.starts] = 1
    in_words[words.ends] -= 1
    in_words = np.cumsum(in_words[:-1], dtype=np.int8) > 0
    wordy = np.flatnonzero(np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts))
    _, again = repeats(lines.text[wordy], lines.hashes[wordy])
    at, hashes = words.windows(REPEAT_WINDOW)
    twice, _ = repeats(words.text[at], hashes)
    cover = np.zeros(len(words.starts) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover)[: len(words.starts)] > 0
    return [
        np.diff(words.first),
        per_text(in_words & (data & 0xC0 != 0x80), bounds),
        per_text(_MARKS[data], bounds),
        np.bincount(lines.text[wordy][again], minlength=len(bounds) - 1),
        per_text(covered, words.first),
        -per_text(logs[grams(data, bounds)], bounds) / (SCALE * np.maximum(np.diff(bounds), 1)),
    ]


def _strayed() -> Column:
    """How far a document is from its language's median, with what short texts stray by chance taken off."""
    return (F.col("surprise") - F.col("middle")) / F.sqrt(1 + CHANCE_WORDS / F.greatest("n_words", F.lit(1)))


def bands(scored: DataFrame) -> DataFrame:
    """Per ``lang`` (null is a language of its own), its ``middle`` surprise and how far documents may stray, ``low`` and ``high``."""
    judged = scored.filter(F.col("n_words") >= MIN_WORDS).select(F.struct("lang").alias("of"), "surprise", "n_words")
    middle = judged.groupBy("of").agg(F.percentile_approx("surprise", 0.5, 10_000).alias("middle"))
    quartiles = judged.join(middle, "of").groupBy("of", "middle").agg(F.percentile_approx(_strayed(), [0.25, 0.75], 10_000).alias("q"))
    fence = F.greatest(FENCE * (F.col("q")[1] - F.col("q")[0]), F.lit(LEAST_FENCE))
    return quartiles.select("of.lang", "middle", (F.col("q")[0] - fence).alias("low"), (F.col("q")[1] + fence).alias("high"))


def base_failed() -> Column:
    """Too few words, or too many of them in runs of five that the text repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def judge(scored: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``. A language without a band (no text of ten words) rejects by the base rules alone."""
    limits = limits.withColumnRenamed("lang", "_lang")
    inside = F.coalesce(_strayed().between(F.col("low"), F.col("high")), F.lit(True))
    return (
        scored.join(limits, scored["lang"].eqNullSafe(limits["_lang"]), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & inside)
        .drop("_lang", "middle", "low", "high")
    )


def measure_documents(documents: DataFrame) -> tuple[DataFrame, object]:
    """The counts and surprise of all documents, written to the shared folder, and the function that gives them."""
    shared_folder(documents.sparkSession)
    measure = measures(documents.sparkSession, train(documents))
    return documents.select("doc_id", "lang", measure("text").alias("m")).select("doc_id", "lang", "m.*").checkpoint(), measure


def passing(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only."""
    scored, measure = measure_documents(documents)
    judged = judge(documents.select(F.struct("*").alias("document"), "lang", measure("text").alias("m")).select("document", "lang", "m.*"), bands(scored))
    return judged.filter("kept").select("document.*")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    scored, _ = measure_documents(table(spark, source, "documents"))
    return judge(scored, bands(scored)).select("doc_id", *_COUNTS, "base_failed", "kept", "surprise", "lang")
