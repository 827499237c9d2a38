"""Benchmark passages found through the index, against a search through every window."""

import random
import re

from estrela.llm import contamination

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text, items):
    words, hit, found = plain_terms(text), set(), set()
    for item_id, item in items:
        terms = plain_terms(item)
        size = min(13, len(terms))
        for start in range(len(terms) - size + 1) if size else ():
            for at in range(len(words) - size + 1):
                if words[at:at + size] == terms[start:start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def made_up_tables(rng):
    """Items of all lengths, and texts that quote parts of them, some changed in a word."""
    words = ["the", "of", "a"] * 8 + [f"t{i}" for i in range(60)] + ["é", "日本"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12, 13, 14, 30, 60])))) for i in range(30)]
    items += [(100, items[3][1]), (101, ""), (102, None), (103, "The, of; A")]
    texts = [None, "", "--"]
    for _ in range(150):
        parts = rng.choices(words, k=rng.randrange(40))
        for _ in range(rng.randrange(4)):
            quote = (rng.choice(items)[1] or "").split()
            start = rng.randrange(len(quote) + 1)
            quote = quote[start:start + rng.randrange(1, 40)]
            if quote and rng.random() < 0.3:
                quote[rng.randrange(len(quote))] = "other"
            parts += quote + rng.choices(words, k=rng.randrange(20))
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    return items, texts


def test_hits_match_a_full_search(spark):
    items, texts = made_up_tables(random.Random(11))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, term string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.contaminated_documents(docs, benchmark).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == plain_hits(texts[row["doc_id"]], items)
    assert sum(row["contaminated"] for row in got) > 20


def test_near_matches(spark):
    item = " ".join(f"t{i}" for i in range(20))
    text = "x y z " + " ".join(f"t{i}" for i in [3, 2, 4, 5, 7, 6, 8, 9, 11, 10, 12, 13]) + " x y z"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = contamination.item_terms(spark.createDataFrame([(7, item)], "item_id long, text string"))
    starts = contamination.search_terms(items, spark.createDataFrame([], "term long, documents long"))
    found = contamination.find_passages(contamination.build_index(docs, starts), starts).collect()
    assert {row["kind"] for row in found} == {"near"}


def test_reworded_passages_are_named_apart(spark):
    """The rarest term of the passage, which only the item has, is reworded in the second text."""
    words = [f"t{i}" for i in range(6)] + ["rare"] + [f"t{i}" for i in range(6, 12)]
    reworded = " ".join(words).replace("rare", "changed")
    rows = [(1, " ".join(words)), (2, reworded), (3, " ".join(words[:4])), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    got = {row["doc_id"]: (row["item_ids"], row["near_ids"], row["n_hit"], row["contaminated"])
           for row in contamination.contaminated_documents(docs, benchmark).collect()}
    assert got == {1: (["7"], [], 13, True), 2: ([], ["7"], 0, False), 3: ([], [], 0, False), 4: ([], [], 0, False)}


def test_clean_rows_stay_whole(spark):
    item = " ".join(f"t{i}" for i in range(20))
    rows = [(1, item, "a"), (2, "clean words", "b"), (2, "clean words", "b"), (None, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(row["row_key"] for row in kept.collect()) == ["b", "b", "c"]
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert contamination.contaminated_documents(docs.limit(0), benchmark).count() == 0
