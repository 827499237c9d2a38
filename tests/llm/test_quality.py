"""Quality measures against a plain version, and the verdict on held-out documents."""

import random
from collections import Counter

from estrela.llm import quality


def plain_measures(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_measures_match_the_plain_version(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "é é b\n\n \nx\nx", "a b c a b c", "|#| <b>&$%*"]
    texts += ["".join(rng.choice(["a", "b", "c", "é"]) + rng.choice([" ", "  ", "\n", "\x0b", "\r\n", "\t"])
                      for _ in range(rng.randrange(120))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    judged = quality.judge_documents(docs, [0] * quality.BUCKETS).select("row.doc_id", *quality.MEASURES, "base_failed", "kept")
    for row in judged.collect():
        want = plain_measures(texts[row["doc_id"]])
        assert tuple(row[name] for name in quality.MEASURES) == want, texts[row["doc_id"]]
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert (row["base_failed"], row["kept"]) == (failed, not failed)


def corpus(rng, count):
    """Made-up documents: prose from a common vocabulary, and junk from one of its own."""
    good, junk = [f"w{i}" for i in range(400)], [f"#{i}$" for i in range(400)]
    return [(i, " ".join(rng.choices(junk if i % 5 == 0 else good, k=120)), i % 5 != 0) for i in range(count)]


def test_held_out_documents_are_told_apart(spark):
    rows = corpus(random.Random(4), 400)
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good), 0) for i, _, good in rows if i < 200] + [(1, 1, None), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    ratios = quality.bucket_ratios(docs, quality.trusted_ids(labels))
    kept = {row["doc_id"] for row in quality.good_documents(docs, ratios).collect()}
    assert kept == {i for i, _, good in rows if good}


def test_columns_stay_and_empty_tables_pass(spark):
    schema = "doc_id long, text string, row string, kept string"
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)), "r", "k")] * 2, schema)
    kept = quality.good_documents(docs, [0] * quality.BUCKETS)
    assert kept.columns == docs.columns and kept.count() == 2
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.bucket_ratios(docs.limit(0), quality.trusted_ids(labels)) == [0] * quality.BUCKETS
