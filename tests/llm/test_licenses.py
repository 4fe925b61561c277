"""License names and notices in texts made up for the test, against a plain search."""

from __future__ import annotations

import random
import re

from recallhouse.llm import licenses

MIT = next(t.text for t in licenses.NOTICES if t.text.startswith("Permission"))


def _found(spark, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    return {r["doc_id"]: r for r in licenses.find_templates(docs).collect()}


def test_names_equal_a_plain_search(spark):
    rng = random.Random(4)
    words = ["GNU", "general", "Public", "license", "apache", "CC", "by", "mit", "cc-by", "é", "İ", "\n", "x-", "--"]
    texts = [None, "", " ", "cc", "cc by", "CC BY CC BY", *(" ".join(rng.choices(words, k=60)) for _ in range(150))]
    got = _found(spark, texts)
    for i, text in enumerate(texts):
        own = re.findall(licenses.WORD, "".join(c.lower() if c < "\x80" else c for c in text or ""))
        places = sorted((n, at) for n, p in enumerate(licenses.PHRASES) for at in range(len(own))
                        if own[at:at + len(p.text.split())] == p.text.split())
        names = [(s["template"], s["start"]) for s in got[i]["spans"] if s["template"] < len(licenses.PHRASES)]
        assert (got[i]["n_words"], names) == (len(own), places), text


def test_notices_with_changed_words(spark):
    words = MIT.split()
    added, lacking = words[:9] + ["truly"] + words[9:], words[:12] + words[13:]
    got = _found(spark, [MIT, " ".join(["start"] * 30 + added), " ".join(lacking), " ".join(words[::-1]), " ".join(words[:12]),
                         f"{MIT} and {MIT}", "Apache License, Version 1.1"])
    labels = {i: [s["label"] for s in r["spans"]] for i, r in got.items()}
    assert labels == {0: ["mit"], 1: ["mit"], 2: ["mit"], 3: [], 4: [], 5: ["mit", "mit"], 6: ["apache"]}
    assert (got[1]["spans"][0]["start"], got[1]["spans"][0]["end"]) == (30, 31 + len(re.findall(licenses.WORD, MIT)))
    assert got[0]["spans"][0]["share"] == 1 and 0.8 < got[2]["spans"][0]["share"] < 1


def test_every_row_has_a_result(spark):
    docs = spark.createDataFrame([(None, "MIT license"), (None, None), (3, "a"), (3, "a"), (3, "cc by")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_words"], len(r["spans"])) for r in licenses.find_templates(docs).collect())
    assert got == [(0, 0, 0), (0, 2, 1), (3, 1, 0), (3, 1, 0), (3, 2, 1)]
    assert licenses.find_templates(docs.limit(0)).count() == 0
