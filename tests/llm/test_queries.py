"""What the corpus queries return, digests included, worked out plainly over a small made-up folder."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from conftest import data_dir
from estrela.llm import bpe, queries
from test_contamination import plain_hits
from test_simhash import plain_fingerprint, plain_groups

PASSAGE = " ".join(f"term{i}" for i in range(30))
# Invented contact data: example domains, a test card number and reserved addresses.
CONTACT = "Ask ana@example.org, 192.0.2.7 or +351 912 345 678; card 4111 1111 1111 1111, not 4111 1111 1111 1112 or 999.1.1.1."
TEXTS = [
    None, "", " \n", "One", "The cat sat on the mat.\nThe cat sat on the mat.\n" * 5, "the cat sat on the mat.\nthe cat sat on the mat.\n" * 5,
    "Intro. " + PASSAGE.upper() + " outro", PASSAGE[:40], CONTACT, "É " + CONTACT, "日本語 🙂 <|endoftext|>  two  spaces", "word " * 20_000]
ITEMS = [(7, PASSAGE), (10, "One"), (11, None), (12, "")]
PAGES = [None, "", "short", "short", "x" * 1000, "x" * 1000, "x" * 1000, "é" * 999]


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, f"http://example.org/{i}", html) for i, html in enumerate(PAGES)],
                          "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def by_id(df):
    rows = {row[0]: row for row in df.collect()}
    assert len(rows) == df.count()
    return rows


@pytest.fixture(scope="module")
def encoding():
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_near_duplicates(spark, folder):
    prints = {i: plain_fingerprint(text, 4) for i, text in enumerate(TEXTS)}
    groups = plain_groups(prints, 4)
    got = {i: tuple(row)[1:3] for i, row in by_id(queries.near_duplicate_groups(spark, folder)).items()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_contamination(spark, folder):
    got = by_id(queries.document_contamination(spark, folder))
    for i, text in enumerate(TEXTS):
        words, hit, items, contaminated = plain_hits(text, ITEMS)
        assert tuple(got[i])[1:6] == (words, hit, len(items), sha256(",".join(items)), contaminated)


def test_tokens(spark, folder, encoding):
    got = by_id(queries.document_tokens(spark, folder))
    for i, text in enumerate(TEXTS):
        ids = encoding.encode_ordinary(text or "")
        assert tuple(got[i])[1:4] == (len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """Kind, start and end of all personal data, by start and then by kind."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda found: 12 <= len(re.sub("[ -]", "", found)) <= 19 and luhn(re.sub("[ -]", "", found))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 9 <= len(re.sub("[^0-9]", "", found)) <= 15)}
    found = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data(spark, folder):
    got = by_id(queries.document_personal_data(spark, folder))
    for i, text in enumerate(TEXTS):
        spans = plain_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert tuple(got[i])[1:6] == (*(counts[kind] for kind in ("email", "ip", "card", "phone")), sha256(",".join(written)))
        assert set(written) <= set(got[i]["spans"].split(","))
    assert got[8]["n_card"] == got[8]["n_ip"] == 1


def test_archived_pages(spark, folder):
    got = by_id(queries.archived_pages(spark, folder))
    last = {html: i for i, html in enumerate(PAGES)}
    for i, html in enumerate(PAGES):
        data = (html or "").encode()
        kind = ("revisit", last[html]) if len(data) >= 1000 and last[html] != i else ("response", None)
        assert tuple(got[i])[1:] == (len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_shards(spark, folder):
    slots = defaultdict(list)
    for i, row in by_id(queries.document_shards(spark, folder)).items():
        data = (TEXTS[i] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(places) == list(range(len(places))) for places in slots.values()) and set(slots) <= set(range(8))


def test_pipeline_lets_each_stage_take_effect(spark, encoding):
    import corpus_pipeline

    folder = data_dir("sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {row["doc_id"] for row in queries.document_quality(spark, folder).where("kept").collect()}
    dirty = {row["doc_id"] for row in queries.document_contamination(spark, folder).where("contaminated").collect()}
    left = {row["doc_id"] for row in rows}
    assert len(left) == len(rows) and left <= kept - dirty
    texts = [encoding.decode_bytes(row["ids"]) for row in rows]
    assert [sha256(text) for text in texts] == [row["decoded_sha256"] for row in rows]
    assert not any(plain_spans(text.decode()) for text in texts)
    assert len(left) > len(kept) / 2  # only near duplicates go besides
