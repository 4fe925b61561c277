"""The training-data operators on small rows made up for the tests, odd ones included, against plain versions."""

from __future__ import annotations

import hashlib
import ipaddress
import json
import os
import random
import re
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallhouse.llm import (bpe, jaccard, mixing, near_vectors, nearest, quality, rollups, sharding, stages, surrogates,
                             warc)
from recallhouse.llm.text import word_count

DOCS = "doc_id long, text string, source string, extra int"
ODD = [None, "", " \n", "a", "a b", "x" * 30_000, "é b  c\t<|endoftext|> d 's", "word " * 3000]


def _docs(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, source(i), 7) for i, t in enumerate(texts)], DOCS)


def test_bpe_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, definition = Tokenizer.from_file(path), bpe.read_definition(path)
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "　", "it's", "9", "中", "<|endoftext|>", "́", "Long" * 40, "\x00"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 900))) for _ in range(40)]
    runs = [c * n for n in (bpe.RUN_CHARS - 1, 70_001) for c in (" ", "\n", "\t ", "\u3000", "\x1c")]
    texts += [a + run + b for run in runs for a, b in (("", ""), ("a", "b"), ("<|endoftext|>", "<|endoftext|>"), ("- ", "."))]
    texts += [" " * 2_000_000 + "a", "\n" * 2_000_000, "\t" * 1_000_000 + " x"]
    docs = _docs(spark, texts).withColumn("token_ids", F.lit("clash"))
    rows = bpe.decode(bpe.encode(docs, definition), definition).collect()
    for r in rows:
        ids = whole.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids and r["decoded"] == whole.decode(ids, skip_special_tokens=False)
    counts = {r["doc_id"]: r["n_tokens"] for r in bpe.count_tokens(docs, definition).collect()}
    assert counts == {r["doc_id"]: len(r["token_ids"]) for r in rows}
    assert bpe.encode(docs.limit(0), definition).count() == 0


def test_bpe_refuses_other_splitters():
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="split"):
        bpe.FragmentCodec(json.dumps(json.loads(definition) | {"normalizer": {"type": "NFC"}}))


def _plain_components(texts, width, percent):
    def shingles(t):
        lower = (t or "").encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))).split()
        k = min(width, len(lower))
        return {tuple(lower[i:i + k]) for i in range(len(lower) - k + 1)} if lower else set()
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize("width, percent, block", [(3, 90, 1500), (5, 80, 1500), (3, 80, 6)])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", block)  # a small one splits the groups
    monkeypatch.setattr(jaccard, "PILOTS", min(block, 2))
    rng = random.Random(width * percent)
    texts = list(ODD) + ["A B", "a  b"]
    for _ in range(6):
        words = [str(rng.randrange(500)) for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(10):
            changed = [w if rng.random() > 0.012 else "new" + str(rng.random()) for w in words]
            texts.append(" ".join(changed))
    got = jaccard.similar_documents(_docs(spark, texts), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _plain_components(texts, width, percent)
    assert jaccard.similar_documents(_docs(spark, texts).limit(0), width, percent).count() == 0


def test_shared_passages_do_not_chain_unrelated_documents(spark):
    """Each text, made up of numbers, shares a fifth of itself with the next one; two at the end are similar."""
    part = lambda name, size: " ".join(f"{name}.{i}" for i in range(size))
    texts = [" ".join((part(i, 120), part(f"x{i}", 40), part(f"x{i + 1}", 40))) for i in range(40)]
    docs = _docs(spark, [*texts, texts[-1] + " end"]).withColumn("row", F.col("doc_id"))
    sketches = jaccard._sketches(docs, 3, 90)
    found = jaccard._candidate_groups(sketches).join(sketches, "set_id").groupBy("candidates").agg(F.sort_array(F.collect_set("row")).alias("rows"))
    assert [r["rows"] for r in found.collect()] == [[39, 40]]


def test_common_passages_do_not_chain_unrelated_documents(spark):
    """Half of each text, made up of numbers, is passages that many others have, too; two at the end are similar."""
    rng = random.Random(4)
    part = lambda name, size: " ".join(f"{name}.{i}" for i in range(size))
    texts = [" ".join([part(i, 100), *(part(f"x{n}", 20) for n in rng.sample(range(40), 6))]) for i in range(160)]
    docs = _docs(spark, [*texts, texts[-1] + " end"]).withColumn("row", F.col("doc_id"))
    sketches = jaccard._sketches(docs, 3, 90)
    found = jaccard._candidate_groups(sketches).join(sketches, "set_id").groupBy("candidates").agg(F.sort_array(F.collect_set("row")).alias("rows"))
    assert [r["rows"] for r in found.collect()] == [[159, 160]]


def test_one_row_of_similar_ones_stays_whatever_its_id(spark):
    rows = [(None, "a text of its own"), (None, "two rows have this text"), (7, "two rows have this text"), (3, "id three twice"),
            (3, "id three twice"), (3, "but other words here"), (None, None), (9, "later"), (8, "later")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = stages.keep_one_of_similar(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [rows[i] for i in (0, 2, 3, 5, 6, 8)]))


def _vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.05, base[:5], np.zeros((1, 16))])
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(x)]
    odd = [None, [], [1.0], [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return rows, spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")


@pytest.mark.parametrize("block", [1500, 3])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rows, vectors = _vectors(spark)
    x = np.array([v for _, v in rows])
    norm = np.linalg.norm(x, axis=1)
    linked = (x @ x.T) / np.maximum(np.outer(norm, norm), 1e-12) >= 0.95
    np.fill_diagonal(linked, False)
    got = {r["vec_id"]: r for r in near_vectors.near_duplicates(vectors).collect()}
    assert len(got) == vectors.count()
    found = sum(got[i]["n_links"] for i in range(len(x)))
    assert all(got[i]["n_links"] <= n for i, n in enumerate(linked.sum(1))) and found >= 0.9 * linked.sum()
    assert all(r["n_links"] == 0 and r["kept"] for i, r in got.items() if i >= 1000 or i == len(x) - 1)
    assert near_vectors.near_duplicates(vectors.limit(0)).count() == 0


def _pairs_at(cosine, n, common, seed=4):
    """Unit vectors with a mean cosine of ``common`` to each other, and for each another one at ``cosine``."""
    rng = np.random.default_rng(seed)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    x = unit(np.sqrt(1 - common) * unit(rng.normal(size=(n, 64))) + np.sqrt(common) * np.eye(64)[:1])
    step = rng.normal(size=x.shape)
    step = unit(step - (step * x).sum(1, keepdims=True) * x)
    return x, cosine * x + np.sqrt(1 - cosine ** 2) * step


@pytest.mark.parametrize("common", [0, 0.5])
def test_pairs_at_the_threshold_meet_however_many_rows(common):
    x, y = _pairs_at(0.95, 4000, common)
    coder = near_vectors.Codes(*near_vectors.learn_rotation(x))
    flips = near_vectors.threshold_flips(x, coder, 0.95)
    for rows in (10_000, 1_000_000, 100_000_000):
        tables = near_vectors.choose_tables(rows, 64, flips)
        differ = coder.codes(x) ^ coder.codes(y)
        assert ((differ[:, None] & tables) == 0).any(axis=1).mean() >= 0.96


def test_near_vectors_with_a_common_mean_are_found(spark):
    x, y = _pairs_at(0.951, 3000, 0.8)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))],
                                    "vec_id long, embedding array<float>")
    linked = near_vectors.near_duplicates(vectors).where("vec_id >= 3000 AND component_id <= vec_id - 3000").count()
    assert linked >= 0.96 * 3000


def test_top_k_equals_all_scores(spark):
    rows, vectors = _vectors(spark)
    numbers = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    got = nearest.top_k(vectors, F.col("vec_id") % 7 == 0, numbers, 5).collect()
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    want = [(i, rank, j, -s) for i in range(0, len(x), 7) for rank, (s, j) in enumerate(
        sorted((-int(x[i] @ x[j]), j) for j in range(len(x)) if j != i)[:5], 1)]
    assert sorted(map(tuple, got)) == want
    assert nearest.top_k(vectors.limit(0), F.col("vec_id") == 0, numbers).count() == 0


@pytest.mark.parametrize("block", [1500, 2])
def test_vectors_of_each_length_are_compared(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)  # a small one learns codes for each length
    rows = [(i, [1.0, float(i), 2.0]) for i in range(5)] + [(10, [3.0, 4.0]), (11, [3.0, 4.0]), (12, [6.0, 8.0]), (13, [4.0, -3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_duplicates(vectors).collect()}
    assert [got[i] for i in (10, 11, 12, 13)] == [(2, 10), (2, 10), (2, 10), (0, 13)]
    numbers = F.transform("embedding", lambda c: c.cast("long"))
    best = nearest.top_k(vectors, F.col("vec_id").isin(0, 10), numbers, 2).collect()
    assert sorted(map(tuple, best)) == [(0, 1, 1, 5), (0, 2, 2, 5), (10, 1, 12, 50), (10, 2, 11, 25)]


def test_archives_round_trip(spark):
    html = ["<p>" + "é" * 9000, None, "", "short", "short", "WARC/1.1\r\n\r\n0\r\n\r\n" * 2000, "b" * 100, "b" * 100, "b" * 99, "b" * 99]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nX: y" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = tempfile.mkdtemp(prefix="archives-") + "/a"
    warc.write_archives(warc.with_originals(pages, pages["html"]), path)
    records = warc.read_records(spark, path)
    got = {r["page_id"]: r for r in warc.payloads(warc.reassemble(records.unionByName(records.where("number = 2")))).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        r, want = got[i], (h or "").encode()
        assert r["digest"] == "sha256:" + hashlib.sha256(want).hexdigest()
        assert (r["type"], r["refers_to"]) == (("revisit", 6) if i == 7 else ("response", None))
        assert r["payload"] == (None if i == 7 else want)
    cut = warc.reassemble(records.where("number IS NULL OR number != 2")).where("NOT complete")
    assert {r["page_id"] for r in cut.collect()} == {0, 5}


_COUNTS = "source string, lang string, tokenizer string, tokens long"


def test_rollups_count_each_batch_once(spark):
    before = spark.createDataFrame([("a", "en", "t1", 5), ("a", "en", "t1", 7), (None, None, "t1", None)], _COUNTS)
    after = spark.createDataFrame([("a", "en", "t1", 6), ("b", "en", "t2", 1)], _COUNTS)
    path = tempfile.mkdtemp(prefix="rollup-") + "/r"
    assert rollups.totals(spark, path).count() == 0
    assert rollups.commit(rollups.changes(None, before), path, "1") and rollups.commit(rollups.changes(before, after), path, "2")
    for other in (before, after, after.limit(0)):  # a committed batch stays as it was
        assert not rollups.commit(rollups.changes(None, other), path, "1")
        assert sorted(map(tuple, rollups.totals(spark, path).collect())) == [("a", "en", "t1", 1, 6), ("b", "en", "t2", 1, 1)]
    rollups.commit(rollups.changes(after, None), path, "3")
    assert rollups.totals(spark, path).count() == 0


def test_rollups_equal_a_plain_count(spark):
    rng = random.Random(12)
    path, now, want = tempfile.mkdtemp(prefix="rollup-") + "/r", [], {}
    for batch in range(6):
        gone = rng.sample(now, len(now) // 3)
        new = [(rng.choice(["a", "b", None]), rng.choice(["en", None]), "t", rng.choice([0, 3, None, 9])) for _ in range(rng.choice([0, 20]))]
        rollups.commit(rollups.changes(*(spark.createDataFrame(rows, _COUNTS) for rows in (gone, new))), path, f"b/{batch} é")
        for r in gone:
            now.remove(r)
        now += new
        if batch % 2:
            rollups.compact(spark, path)
        want = {k: (len(n), sum(x or 0 for x in n)) for k in {r[:3] for r in now} if (n := [r[3] for r in now if r[:3] == k])}
        assert {tuple(r[:3]): tuple(r[3:]) for r in rollups.totals(spark, path).collect()} == want


def test_surrogates_keep_type_and_identity(spark):
    text = ("Mrs. Anna Keller, Mrs. Keller: a.b9@mail.example.com, +1 (017) 555-7713, 10.0.0.1, 4929 3483 8514 6306, "
            '4929348385146306, token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" on 2024-01-02')
    rows = surrogates.with_surrogates(_docs(spark, [*ODD, text, text]), b"key").orderBy("doc_id").collect()
    assert all(r["text"] == t and r["n_replaced"] == 0 for r, t in zip(rows, ODD))
    new = rows[-1]["text"]
    assert new == rows[-2]["text"] and rows[-1]["n_replaced"] == 8 and new.endswith("on 2024-01-02")
    for old in ("Anna", "Keller", "a.b9", "555-7713", "10.0.0.1", "4929", "9b0b3c6a"):
        assert old not in new
    given, surname = new.split(",")[0].split(" ")[1:]
    assert given in surrogates.GIVEN_NAMES[0] and new.split(", ")[1].startswith(f"Mrs. {surname}:")
    permute = surrogates.Permutation(b"key")
    assert all(sorted(permute(i, n, "t") for i in range(n)) == list(range(n)) for n in (1, 2, 9, 100))


def test_surrogates_of_numbers_stay_valid():
    # All numbers here are made up for the test or are published examples.
    text = "DE89 3704 0044 0532 0130 00 AND GB82WEST12345698765432, 123-45-6789, 2001:db8::8a2e:370:7334, 4929 3483 8514 6306"
    for key in (b"1", b"2", b"3"):
        new, found = surrogates.replace_text(text, key)
        german, british, social, address, card = re.split(", | AND ", new)
        assert found == 5 and not set(re.split(", | AND ", text)) & {german, british, social, address, card}
        for account in (german, british):
            plain = account.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
        digits = [int(c) for c in reversed(card.replace(" ", ""))]
        assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
        assert re.fullmatch(r"\d{3}-\d\d-\d{4}", social) and ipaddress.IPv6Address(address)
    for other in ("4929 3483 8514 6307", "::1", "12:30:45", "a::b", "666-12-3456", "GB83WEST12345698765432", "Yesterday The Man came"):
        assert surrogates.replace_text(other, b"1") == (other, 0)


def test_no_value_is_its_own_surrogate():
    for name in ("Ho", "Al", "Oo", "Anna", "Charlotte", "Schmidt", "Иванов"):
        new = [surrogates.replace_text(f"Mr. {name} left", bytes([i]))[0] for i in range(60)]
        assert f"Mr. {name} left" not in new and len(set(new)) > 3
    permute = surrogates.Permutation(b"key")
    assert all(permute(i, n, "t") != i for n in (2, 3, 70) for i in range(n))


def test_surrogates_of_different_names_differ():
    parts = [a + b + c for a in ("b", "br", "x", "schw", "") for b in ("a", "ie", "y") for c in ("n", "ng", "xq", "tt", "")]
    names = sorted({p.capitalize() + end for p in parts for end in ("", "a", "er") if len(p + end) > 1})
    permute = surrogates.Permutation(b"key")
    assert len({surrogates._name(n, permute) for n in names}) == len(names)
    assert all(surrogates._name(n, permute)[-1] == "a" for n in names if len(n) > 3 and n[-2:] in ("na", "ga", "ta"))


def test_names_without_a_title_and_names_that_are_words():
    new, found = surrogates.replace_text("Yesterday Anna Weber came. Mr. May left in May. Weber stayed.", b"key")
    assert found == 3 and "Weber" not in new and "Anna" not in new and new.startswith("Yesterday ") and " left in May. " in new


def test_time_grows_with_the_findings():
    text = " ".join(f"a{i}@b.example.com" for i in range(20_000))
    start = time.perf_counter()
    assert surrogates.replace_text(text, b"key")[1] == 20_000
    assert time.perf_counter() - start < 60


def test_surrogates_for_whole_names_and_further_mentions():
    # All people and sentences here are made up for the test.
    text = ("Dr. Anna Maria Keller met Herr Dr. Jan van Velden-Ohm and Mr. O'Brannick. Keller said: Anna Keller's car, KELLER, "
            "Kellers Auto, Velden. The Kellerman case. Mrs. J. K. Rowden left. Mr. K. The end. Mrs. Anna came.")
    new, found = surrogates.replace_text(text, b"key")
    for old in ("Anna", "Maria", "Keller ", "Keller'", "KELLER", "Kellers", "Velden", "Ohm", "Brannick", "Rowden"):
        assert old not in new
    for same in ("Dr. ", "Herr Dr. ", " van ", " said: ", "The Kellerman case", "The end."):
        assert same in new
    given, _, surname = new.split(" ")[1:4]
    assert f"{surname} said: {given} {surname}'s car, {surname.upper()}, {surname}s Auto" in new and f"Mrs. {given} came" in new
    assert found == 7 + 4  # people in full, and single names


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = _docs(spark, [*ODD, *("w " * (i % 40 + 1) for i in range(900))],
                 lambda i: None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 4}")
    sized = docs.select("source", word_count(docs["text"]).alias("size"))
    rates = {r["source"]: r for r in mixing.source_rates(sized).collect()}
    total = sum(r["source_size"] for r in rates.values())
    assert abs(sum(r["target"] for r in rates.values()) - total) < 1e-6 * total
    assert all(r["target"] <= 3 * r["source_size"] + 1e-6 for r in rates.values())
    mixed = mixing.mix(docs, word_count(docs["text"]))
    assert mixed.columns == docs.columns
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(word_count(mixed["text"])).alias("n")).collect()}
    assert all(abs(taken[s] - r["target"]) < 0.05 * r["target"] + 3100 * (s == "hot") for s, r in rates.items())
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs, word_count(docs["text"])).collect()))
    assert mixing.mix(docs.limit(0), word_count(docs["text"])).count() == 0


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 1, None: 50}, {"z": 5, "Z": 0, "é": 7000, "b": 1, "c": 90, "d": 3000}, {None: 4}, {"a": 0}])
def test_targets_equal_a_plain_loop(spark, sizes):
    sources = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(sources)}
    total, want, free = sum(sizes.values()), {}, set(sources)
    while free:
        share = (total - sum(want.values())) / sum(weight[s] for s in free)
        above = {s for s in free if share * weight[s] >= 3 * sizes[s]}
        if not above:
            want |= {s: share * weight[s] for s in free}
            break
        want |= {s: 3 * sizes[s] for s in above}
        free -= above
    rows = [(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()]
    got = {r["source"]: r["target"] for r in mixing.source_rates(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert got == pytest.approx(want)


def test_quality_ranking(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(["the", "river", "runs", "slowly,", "past", "old", "mills."], k=60)) for _ in range(60)]
    bad = ["BUY!! " * 50 + str(i) for i in range(30)]
    docs = _docs(spark, [*good, *bad, *ODD])
    labels = docs.where("doc_id < 90 AND doc_id % 3 != 0").select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    unseen = range(0, 90, 3)
    assert sum((scores[i] >= 0.7) == (i < 60) for i in unseen) >= 0.9 * len(unseen)
    assert len(scores) == 98 and all(0 <= s <= 1 for s in scores.values())
    assert not quality.train(docs, labels.limit(0)).weights.any()


def test_quality_learns_from_all_labels(spark, monkeypatch):
    """One good text among many bad ones, in several chunks: it is compared in each, and the threshold lies next to it."""
    monkeypatch.setattr(quality, "CHUNK", 50)
    docs = _docs(spark, ["the river runs slowly, past old mills."] + [f"BUY {i}!! " * 9 for i in range(299)])
    ranking = quality.train(docs, docs.select("doc_id", (F.col("doc_id") == 0).cast("int").alias("quality")))
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, ranking).collect()}
    assert [i for i, s in scores.items() if s >= 0.7] == [0]
    assert ranking.mean[quality.COUNTS - 6] == pytest.approx(np.mean([quality.features(r["text"])[quality.COUNTS - 6] for r in docs.collect()]), rel=1e-5)


def test_quality_training_shuffles_no_texts(spark, capsys):
    docs = _docs(spark, ["one text", None, "another", "without a label"])
    known = spark.createDataFrame([(0, True), (0, False), (1, True), (2, False), (9, True), (None, True)], "doc_id int, good boolean")
    found = quality._labelled(docs, known)
    assert sorted((r["doc_id"], r["good"]) for r in found.collect()) == [(0, False), (0, True), (1, True), (2, False)]
    found.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert any("features" in columns for columns in shuffled) and not any("text" in columns for columns in shuffled)


def test_quality_tells_prose_from_its_words_in_disorder(spark):
    rng = random.Random(8)  # invented sentences; the bad texts have the same words and marks
    parts = ["the old mill", "a grey heron", "my neighbour", "the night train"], ["waits for", "looks past", "belongs to"], [
        "the river.", "an empty field.", "the town below."]
    good = [" ".join(rng.choice(p) for _ in range(25) for p in parts) for _ in range(300)]
    bad = [" ".join(rng.sample(t.split(), len(t.split()))) for t in good]
    docs = _docs(spark, good + bad)
    labels = docs.where("doc_id % 3 != 0").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert sum((scores[i] >= 0.7) == (i < 300) for i in range(0, 600, 3)) >= 190


def test_shards_have_equal_bytes(spark):
    texts = [*ODD, *("t" * (i % 50) for i in range(3000)), *["same text"] * 1500]
    docs = _docs(spark, texts)
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       sharding.sort_key(docs["text"], docs["doc_id"]).alias("key"))
    got = sharding.assign_shards(rows, 4).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    total = sum(r["size"] for r in got)
    for shard in range(4):
        mine = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 4) <= 30_001
    assert sharding.assign_shards(rows.limit(0), 4).count() == 0
