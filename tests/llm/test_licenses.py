"""License scans against plain Python, on texts that the test makes up from notices and other words."""

import random
import re

import pytest

from regulus.llm import licenses

SCHEMA = "doc_id long, text string, labels int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(text):
    words = WORD.findall(lower(text or ""))
    places = [
        (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    labels, score = {label for _, label in places}, float(bool(places))
    for block in re.split(licenses.PARAGRAPH, text or ""):
        held, here = set(WORD.findall(lower(block))), []
        for label, template in licenses.TEMPLATES:
            template = set(template.split())
            if 100 * len(held & template) >= 95 * len(template):
                here.append((label, template))
        for label, template in here:
            if not any(template < other for _, other in here):
                labels.add(label)
                score = max(score, len(held & template) / len(template))
    at = [i for i, _ in places]
    base = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(at, default=None), max(at, default=None), base, ",".join(sorted(labels)), score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    notices = [text for _, text in licenses.TEMPLATES] + ["Under the MIT License", "Apache License, Version 2.0", "CC-BY NC", "ünder the mit license"]
    common = ["the", "and", "license", "under", "software", "Öl", "x1", "mit", "version", "of"]
    made = [None, "", " . ", "Under the MIT license", "cc by nc cc by nc", "\n\n\n \nunder\n\nthe mit license"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            words = [rng.choice(common) for _ in range(rng.randrange(0, 30))]
            notice = rng.choice(notices).split(" ")
            for _ in range(rng.choice([0, 0, 1, 2])):
                notice[rng.randrange(len(notice))] = rng.choice(common)
            if rng.random() < 0.3:
                rng.shuffle(notice)
            at = rng.randrange(len(words) + 1)
            parts.append(rng.choice([" ", ", ", "\n"]).join(words[:at] + notice + words[at:]))
        made.append(rng.choice(["\n\n", "\n", "\n \n"]).join(parts))
    return made + ["word " * 60_000 + "under the mit license"]


def test_scan_matches_plain_python(spark, texts, scratch):
    spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = {row.doc_id: tuple(row[1:]) for row in licenses.document_licenses(spark, scratch).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i] == pytest.approx(expected(text)), text[:300]


def test_a_lesser_notice_is_not_the_general_one(spark):
    rows = [(1, "Licensed under the GNU Lesser General Public License, version 3.", 0), (2, "Licensed under the GNU General Public License (version 3)", 0)]
    found = {row.doc_id: row.labels for row in licenses.licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: ["lgpl-3"], 2: ["gpl-3"]}


def test_no_documents(spark):
    assert licenses.licenses(spark.createDataFrame([], SCHEMA)).count() == 0
