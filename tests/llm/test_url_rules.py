"""Mined address rules: labels that callers give, and addresses with very many folders."""

import pytest

from regulus.llm import chat, url_rules


def verdicts(spark, urls, labelled=None):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [row.verdict for row in url_rules.judge(pages, labelled).orderBy("page_id").collect()]


@pytest.mark.parametrize("times", [1, 12])
def test_long_addresses_finish(spark, times):
    long = "https://casino.test/" + "/".join(f"folder{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100))
    plain = [f"https://site{chr(97 + i)}.test/page" for i in range(12)]
    # the second host shares all folders of the first, and is allowed
    urls = [long] * times + [long.replace("casino", "library")] * times + plain
    assert verdicts(spark, urls) == ["block" if times > 1 else "allow"] * times + ["allow"] * (times + 12)


def test_rules_come_from_given_labels(spark):
    rows = [("http://junk.test/a", True)] * 6 + [("http://fine.test/a", False)] * 6 + [("http://x.test/b", None), (None, True)]
    rows += [("http://m.test/p/q", True)] * 6 + [("http://m.test/p", False)] * 6 + [("http://n.test/q", False)] * 6
    labelled = spark.createDataFrame(rows, "url string, blocked boolean")
    asked = ["http://www.junk.test/z", "http://fine.test/junk", "http://m.test/z/q", "http://m.test/p", None, "http://casino.test"]
    assert verdicts(spark, asked, labelled) == ["block", "allow", "block", "allow", "allow", "allow"]


def test_roles_with_control_marks_are_read_back():
    for role in ("|>", "|\\>", "a|b", "<|end|>", "\\|\\", ""):
        text, _, _ = chat.format_turns([(role, [{"type": "text", "text": "Hi|>"}])])
        assert list(chat.read_turns(text)) == [(role, "Hi|>")]
