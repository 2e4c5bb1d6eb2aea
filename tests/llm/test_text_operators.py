"""Text corpus operators against brute force, on small tables that the tests make up (odd rows included)."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regulus.llm import chat, decontamination, mixing, near_dedup, neighbours, perplexity, repeated_bytes, sharding, url_rules

WORDS = [a + b + c for a in ("ka", "lo", "mi", "nu", "Re") for b in ("s", "t", "né") for c in ("a", "on", "ir", "es")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def say(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, empty and short ones, a very long one, exact and near copies, and a shared passage."""
    rng = random.Random(5)
    passage, base = say(rng, 60), say(rng, 300)
    texts = [None, "", " \n\t", "one", "Two words", say(rng, 9), say(rng, 60_000), "same " * 400, base, base, base]
    for _ in range(12):
        words = base.split(" ")
        for _ in range(rng.randrange(1, 16)):
            words[rng.randrange(len(words))] = say(rng, 1)
        texts.append(" ".join(words))
    texts += [f"{say(rng, 40)} {passage}\n{say(rng, 40)}" for _ in range(6)]
    texts += [say(rng, 200) for _ in range(30)]
    return [(i, text, rng.choice(["xx", "yy", None]), rng.choice(["a", "b", None]), None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_shards_are_gapless_and_only_the_new_one_takes(spark):
    keys = spark.range(5000).withColumn("shard", sharding.shard_of(F.col("id"), [1.0] * 7 + [2.0]))
    grown = keys.withColumn("grown", sharding.shard_of(F.col("id"), [1.0] * 7 + [2.0, 1.0])).collect()
    assert all(row.grown in (row.shard, 8) for row in grown)
    sizes = Counter(row["shard"] for row in grown)
    assert 1.6 < sizes[7] / (sum(sizes[k] for k in range(7)) / 7) < 2.4
    slots = defaultdict(list)
    for row in sharding.number_within_shards(keys, "id").collect():
        slots[row["shard"]].append(row.slot)
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), rng.randrange(0, 500)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, source string, size long")
    first, again = (sorted(mixing.mix(d).collect(), key=lambda r: r.id) for d in (docs, docs.repartition(5)))
    assert first == again
    total = sum(size for _, _, size in rows)
    taken, target = Counter(), {}
    for row in first:
        taken[row.source] += row.copies * row["size"]
        target[row.source] = row.target
        assert 0 <= row.copies <= 3
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target[s]) < 50 for s in target)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_source_targets_share_what_is_cut_off(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 10)], "source string, size long")
    found = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 60.0, "b": 30.0, None: 30.0})


def test_url_rules(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.COM/en/1", "http://a.example.com/en/1", "http://a.example.com?x", "https://b.net/es/2", "http://notnet/es/2", "http://q.org/fr/"]
    urls += [f"http://spam-{i % 3}.example.com/en/{i}" for i in range(60)] + ["http://spam-9.example.org/en/3"]
    urls += [f"http://www.example.com/en/{i}" for i in range(60)]
    found = by_id(url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")))
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[3][2:] == ("example.com/en/", "block") and found[4][2:] == (None, "allow")
    assert found[5][2:] == ("net/es/", "block") and found[6][2:] == (None, "allow") and found[7][2:] == (None, "allow")
    assert found[68][2:] == (None, "block")


@pytest.mark.parametrize("compared", [repeated_bytes.COMPARED, 1000, 0])
def test_repeated_bytes_match_brute_force(spark, rows, documents, compared):
    kept = [(i, (text or "").encode()) for i, text, *_ in rows if text is None or len(text) < 50_000]
    places = defaultdict(list)
    for i, data in kept:
        for k in range(len(data) - 199):
            places[data[k : k + 200]].append((i, k))
    gone = {i: bytearray(len(data)) for i, data in kept}
    for found in places.values():
        for i, k in found if len(found) > 1 else ():
            gone[i][k : k + 200] = b"\1" * 200
    texts = documents.filter("doc_id != 6").select(F.col("doc_id").alias("id"), "text")
    ranges = by_id(repeated_bytes.repeated_ranges(texts, compared))
    for i, data in kept:
        rest, removed, _ = repeated_bytes.cut(data.decode(), *ranges.get(i, ([], [])))
        assert (rest, removed) == (bytes(b for b, g in zip(data, gone[i]) if not g), sum(gone[i]))


def test_chat_round_trip_with_hostile_texts():
    # Made-up texts that imitate control marks.
    texts = ["<|end|>", "<\\|turn x|>", "<", "|>", "a<|<|\\|>\\", "", "<\\\\|é"]
    turns = [(role, [{"type": "text", "text": text}]) for text in texts for role in ("user", "assistant", None, "|>")]
    transcript, learnt, _ = chat.format_turns(turns)
    assert list(chat.read_turns(transcript)) == [(role or "", parts[0]["text"]) for role, parts in turns]
    assert [chat.unescape(transcript[a:b]) for a, b in learnt] == texts


def test_chat_attachments_become_placeholders():
    parts = [{"type": "text", "text": "see"}, {"type": "image", "ref": "i1", "width": 56, "height": 29}, {"type": "audio", "ref": "s1", "seconds": 2}, {"type": "document", "ref": "d1", "pages": 3}]
    transcript, _, attached = chat.format_turns([("user", parts)])
    assert "see<|image 0|><|audio 1|><|document 2|>" in transcript
    assert attached == [("image", "i1", 4), ("audio", "s1", 50), ("document", "d1", 1500)]
    with pytest.raises(ValueError):
        chat.format_turns([("user", [{"type": "video"}])])


def test_text_counts_match_brute_force(rows, documents):
    scored, _ = perplexity.measure_documents(documents)
    found = by_id(scored.select("doc_id", *perplexity._COUNTS))
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        twice = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert found[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))


def test_model_probabilities_sum_to_one():
    codes, counts = np.unique(np.random.default_rng(0).integers(0, 64**4, 5000), return_counts=True)
    sums = np.exp(perplexity.log_probabilities(codes, counts) / perplexity.SCALE).reshape(-1, 64).sum(1)
    assert np.allclose(sums, 1, atol=1e-3)


def test_noise_is_rejected_and_columns_stay(spark, documents):
    noise = spark.createDataFrame([(900, "#$% &&& " * 3 + " ".join("XQ%Z#W$&"[k % 8] * 3 + str(k) for k in range(90)), "xx", "a", 0)], SCHEMA)
    kept = perplexity.passing(documents.unionByName(noise))
    assert kept.columns == documents.columns
    ids = {row.doc_id for row in kept.collect()}
    assert 900 not in ids and set(range(29, 59)) <= ids and not ids & {0, 1, 2, 3, 4, 5}


def test_near_duplicates_match_brute_force(rows, documents):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = by_id(near_dedup.near_duplicates(documents.withColumnRenamed("doc_id", "id")))
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_benchmark_windows_match_brute_force(spark, rows, documents):
    texts = {i: text for i, text, *_ in rows}
    items = [(1, texts[24][200:420].upper()), (2, "Two words"), (3, ""), (4, None), (5, say(random.Random(9), 30)), (6, texts[8][40:700])]
    split = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item))
    expected = {}
    for i, text in texts.items():
        words, hit, of = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    of |= found
        expected[i] = (len(words), len(hit), sorted(of))
    assert by_id(decontamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string"))) == expected


def test_documents_may_begin_inside_a_benchmark_item(spark):
    words = say(random.Random(11), 40).split()
    texts = [(start, " ".join(words[start:])) for start in range(12)]
    texts.append((12, " ".join(words[3:12]) + " and on it goes in other words"))
    item = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = by_id(decontamination.contamination(spark.createDataFrame(texts, "doc_id long, text string"), item))
    assert found == {start: (40 - start, 40 - start, ["1"]) for start in range(12)} | {12: (16, 0, [])}


def test_votes_separate_held_out_texts():
    rng = random.Random(3)
    good = [say(rng, 80) for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in say(rng, 80).split()) for _ in range(60)]
    model = neighbours.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    import pyarrow as pa

    scores = np.concatenate([neighbours.vote(model, *chunk) for chunk in neighbours.chunks(pa.array(good[40:] + bad[40:] + [None, ""]))])
    assert (scores[:20] > 0.9).all() and (scores[20:40] < 0.1).all() and (scores[40:] == 0.5).all()
