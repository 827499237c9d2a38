"""Personal data in texts, and the terms that give it away.

Patterns find addresses and numbers.  Removing them is not enough if a term
always stands in the same texts as one: whoever reads the term knows the rest.
How strongly a term reveals an entity is estimated from the whole corpus, as
their pointwise mutual information over whole documents.  A term that carries
most of the entity's own information is replaced by its kind of word, and one
that carries nearly all of it is removed, wherever it stands in any text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.llm.repeated import is_repeated, repeated_hashes
from estrela.llm.rows import keyed_rows, row_key, with_library
from estrela.llm.terms import document_counts, hash_terms, named_rows, passes, term_filter, terms_of
from estrela.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
GENERALISE_AT, REMOVE_AT = 0.8, 0.95  # shares of an entity's information
MIN_DOCUMENTS = 3  # in which a term must stand with an entity to count as evidence
LEVEL_BASE = 32  # entities are grouped by powers of it, in documents, to leave out terms too frequent for them
_PAIRS_HELD = 1 << 19
_TEXTS_HASHED = 1024  # whose terms are hashed together
TERMS_SENT = 1 << 22  # disclosing terms that are sent to every task; more of them are joined

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No number can begin inside a run of digits whose start did not match.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

Span = tuple[int, int, str]  # start, end (exclusive), kind


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, found from their ``@`` to stay linear in long texts."""
    done = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        before = text[max(done, text.rfind("@", done, at) + 1):at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            done = match.end()
            yield at - local, done


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_spans(text: str | None) -> list[Span]:
    """Addresses and numbers in a text, sorted by start and then as in ``KINDS``; none in a null text."""
    text = text or ""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _DIGITS.sub("", match[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def terms_outside(text: str, spans: list[Span]) -> Iterator[tuple[str, int, int]]:
    """Term, start and end for all terms of a text that overlap no span.

    ``spans`` are sorted by start, so the furthest end among those that begin
    before a term's end tells whether any span overlaps it.
    """
    starts, furthest = [span[0] for span in spans], list(accumulate((span[1] for span in spans), max))
    for match in _TERM.finditer(text):
        earlier = bisect_left(starts, match.end())
        if not earlier or furthest[earlier - 1] <= match.start():
            yield match[0].translate(_LOWER), match.start(), match.end()


def _hashes(parts: Iterable[str]) -> np.ndarray:
    return hash_terms(part.encode("utf-8", "surrogatepass") for part in parts)


def _entities(text: str, spans: list[Span]) -> np.ndarray:
    """Hashes of the distinct entities in a text."""
    return _hashes({f"{kind}:{text[start:end].translate(_LOWER)}" for start, end, kind in spans})


def entity_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``entity`` (hash) and ``n_entity``: in how many rows of ``docs`` it stands."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_entities(text, spans) for text in batch.column(0).to_pylist() if (spans := find_spans(text))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *found]))], ["entity"])

    return with_library(docs.select(text_col)).mapInArrow(scan, "entity long").groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_entity"))


def _pair_hashes(entities: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """A hash for each entity with each term, a row an entity."""
    mixed = (entities.view(np.uint64)[:, None] ^ terms.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


def _terms_with(docs: DataFrame, entities: Broadcast, text_col: str) -> DataFrame:
    """The distinct terms (hashes) that can stand with one wanted entity in ``MIN_DOCUMENTS`` texts or more."""
    def found(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text in batch.column(0).to_pylist():
            spans = find_spans(text)
            own = _entities(text, spans) if spans else np.empty(0, np.int64)
            if len(own := own[passes(entities.value, own)]):
                yield own, _hashes({term for term, _, _ in terms_outside(text, spans)})

    def pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for own, terms in found(batch):
            for part in np.array_split(own, len(own) * len(terms) // _PAIRS_HELD + 1):
                yield _pair_hashes(part, terms).ravel()

    often = repeated_hashes(docs.select(text_col), pairs, MIN_DOCUMENTS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.empty(0, np.int64)]
            for own, terms in found(batch):
                together = np.zeros(len(terms), bool)
                for entity in own:
                    together |= is_repeated(often.value, _pair_hashes(np.array([entity]), terms)[0])
                kept.append(terms[together])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(kept)))], ["term"])

    return with_library(docs.select(text_col)).mapInArrow(scan, "term long").distinct()


def pair_counts(docs: DataFrame, wanted: list[tuple[Broadcast, Broadcast]], text_col: str = "text") -> DataFrame:
    """``entity``, ``term`` and ``n_both``: in how many rows of ``docs`` both stand.

    ``wanted`` holds filters of entities, each with that of the terms that
    matter to them, the widest first.  Tasks count the pairs of many texts
    before any shuffle.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def counted() -> pa.RecordBatch:
            entities, terms = (np.concatenate([np.empty(0, np.int64), *part]) for part in (list(zip(*held)) or [(), ()]))
            held.clear()
            counts = pa.table({"entity": entities, "term": terms}).group_by(["entity", "term"], use_threads=False).aggregate(
                [([], "count_all")]).combine_chunks()
            return pa.RecordBatch.from_arrays(
                [pa.array(counts[name].to_numpy(), pa.int64()) for name in ("entity", "term", "count_all")],
                ["entity", "term", "n_both"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                spans = find_spans(text)
                entities = _entities(text, spans) if spans else np.empty(0, np.int64)
                chosen = [(entities[passes(some.value, entities)], terms) for some, terms in wanted]
                if not any(len(some) for some, _ in chosen):
                    continue
                hashes = _hashes({term for term, _, _ in terms_outside(text, spans)})
                # An entity may pass several filters by chance; the first, widest one has all its terms.
                done: set[int] = set()
                for some, terms in chosen:
                    near = hashes[passes(terms.value, hashes)]
                    for entity in some.tolist():
                        pairs = near if entity not in done else near[:0]
                        done.add(entity)
                        held.append((np.full(len(pairs), entity), pairs))
                        size += len(pairs)
                        if size >= _PAIRS_HELD:
                            yield counted()
                            size = 0
        yield counted()

    return with_library(docs.select(text_col)).mapInArrow(scan, "entity long, term long, n_both long").groupBy(
        "entity", "term").agg(F.sum("n_both").alias("n_both"))


def disclosing_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``term`` (hash) and ``action`` (``generalised`` or ``removed``) for terms that give an entity away.

    With N documents, n(e) with the entity, n(t) with the term and n(e, t) with
    both, the term reveals log(N n(e, t) / (n(e) n(t))) of the log(N / n(e))
    that naming the entity would tell.  As n(e, t) is n(e) at most, no term in
    more than n(e) (N / n(e)) ** (1 - GENERALISE_AT) documents can reveal enough.
    """
    total = docs.count()
    level = F.floor(F.log(F.col("n_entity")) / F.log(F.lit(float(LEVEL_BASE))))
    entities = cut_lineage(entity_counts(docs, text_col).where(F.col("n_entity") >= MIN_DOCUMENTS).withColumn(
        "level", level), "entities")
    largest = {row["level"]: row["n"] for row in entities.groupBy("level").agg(F.max("n_entity").alias("n")).collect()}
    if not largest:
        return docs.sparkSession.createDataFrame([], "term long, action string")
    limits = {level: n * (total / n) ** (1 - GENERALISE_AT) + 1 for level, n in largest.items()}
    of_level = {level: term_filter(entities.where(F.col("level") == level).select(F.col("entity").alias("term")))
                for level in limits}
    found = _terms_with(docs, term_filter(entities.select(F.col("entity").alias("term"))), text_col)
    terms = cut_lineage(document_counts(docs, term_filter(found), text_col).where(
        F.col("documents").between(MIN_DOCUMENTS, max(limits.values()))), "terms")
    wanted = [(of_level[level], term_filter(terms.where(F.col("documents") <= limits[level])))
              for level in sorted(limits, reverse=True)]
    together = cut_lineage(pair_counts(docs, wanted, text_col).where(F.col("n_both") >= MIN_DOCUMENTS), "together")
    own = F.log(F.lit(total) / F.col("n_entity"))
    told = F.log(F.lit(total) * F.col("n_both") / (F.col("n_entity") * F.col("documents")))
    share = F.when(own > 0, told / own)
    return cut_lineage(together.join(entities, "entity").join(terms, "term").select(
        "term", F.when(share >= REMOVE_AT, "removed").when(share >= GENERALISE_AT, "generalised").alias("action")
    ).where("action is not null").groupBy("term").agg(F.max("action").alias("action")), "disclosing")


def scan_texts(docs: DataFrame, wanted: Broadcast | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_hash``, ``spans`` and, for every wanted term outside them, all its places in the text."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    term_places = pa.struct([("term", pa.int64()), ("places", pa.list_(place))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen(texts: list[str | None]) -> tuple[list[set[bytes]], dict[str, int]]:
            """The terms of each text, and the wanted ones among all of them with their hashes."""
            terms = [set(terms_of(text)) for text in texts]
            distinct = list(set().union(*terms))
            hashes = hash_terms(distinct)
            return terms, {distinct[i].decode("utf-8", "surrogatepass"): int(hashes[i])
                           for i in np.flatnonzero(passes(wanted.value, hashes))}

        def places(text: str, spans: list[Span], numbers: dict[str, int]) -> list[dict]:
            found: dict[int, list[dict]] = {}
            for term, start, end in terms_outside(text, spans):
                if term in numbers:
                    found.setdefault(numbers[term], []).append({"start": start, "end": end})
            return [{"term": term, "places": at} for term, at in found.items()]

        for batch in batches:
            texts = batch.column(2).to_pylist()
            spans = [find_spans(text) for text in texts]
            marked: list[list[dict]] = [[] for _ in texts]
            for low in range(0, len(texts) if wanted else 0, _TEXTS_HASHED):
                terms, numbers = chosen(texts[low:low + _TEXTS_HASHED])
                sought = {term.encode("utf-8", "surrogatepass") for term in numbers}
                for i, own in enumerate(terms, low):
                    if not sought.isdisjoint(own):
                        marked[i] = places(texts[i], spans[i], numbers)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in spans], pa.list_(span)),
                 pa.array(marked, pa.list_(term_places))],
                [id_col, "text_hash", "spans", "terms"])

    source = docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), text_col)
    return with_library(source).mapInArrow(
        scan, f"`{id_col}` {source.schema[0].dataType.simpleString()}, text_hash long, "
              "spans array<struct<start: int, end: int, kind: string>>, "
              "terms array<struct<term: long, places: array<struct<start: int, end: int>>>>")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       disclosing: DataFrame | None = None) -> DataFrame:
    """Personal data in every whole text, one row per row of ``docs``.

    Returns ``id_col``, ``text_hash``, ``spans`` (start, end and kind, one of
    ``KINDS``) and ``more``, the spans of terms to be ``generalised`` or
    ``removed`` because they give personal data of any text away.  Offsets count
    code points, ends are exclusive.  Null and empty texts have none.
    ``disclosing`` holds the ``disclosing_terms`` of ``docs``, if they are known already.
    """
    disclosing = disclosing_terms(docs, text_col) if disclosing is None else disclosing
    wanted = None if disclosing.isEmpty() else term_filter(disclosing)
    scanned = scan_texts(docs, wanted, id_col, text_col)
    none = F.array().cast(scanned.schema["spans"].dataType)
    if wanted is None:
        return scanned.select(id_col, "text_hash", "spans", none.alias("more"))
    scanned = cut_lineage(scanned.withColumn("number", F.monotonically_increasing_id()), "scanned")
    marked = scanned.select("number", F.inline("terms")).join(disclosing, "term").select("number", F.transform(
        "places", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.col("action").alias("kind"))).alias("more"))
    more = marked.groupBy("number").agg(F.sort_array(F.flatten(F.collect_list("more"))).alias("more"))
    return scanned.select("number", id_col, "text_hash", "spans").join(more, "number", "left").select(
        id_col, "text_hash", "spans", F.coalesce("more", none).alias("more"))


def _word_kind(term: str) -> str:
    return "[NUMBER]" if term.isdigit() else "[NAME]" if term[:1].isupper() else "[WORD]"


def redact(text: str, more: list[Span] = ()) -> str:
    """``text`` without its personal data and the terms in ``more``.

    Addresses and numbers are replaced by their kind, until no pattern matches.
    """
    spans = find_spans(text)
    while spans or more:
        parts, done = [], 0
        for start, end, kind in sorted([*spans, *more]):
            if start >= done:
                name = "" if kind == "removed" else _word_kind(text[start:end]) if kind == "generalised" else f"[{kind.upper()}]"
                parts += [text[done:start], name]
            done = max(done, end)
        text, more = "".join(parts) + text[done:], ()
        spans = find_spans(text)
    return text


def _disclosing_spans(texts: list[str | None], terms: np.ndarray, removed: np.ndarray) -> Iterator[list[Span]]:
    """For each text, the places of the disclosing ``terms`` (sorted hashes) outside its personal data."""
    for low in range(0, len(texts), _TEXTS_HASHED):
        part = texts[low:low + _TEXTS_HASHED]
        own = [set(terms_of(text)) for text in part]
        distinct = list(set().union(*own))
        hashes = hash_terms(distinct)
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        kinds = {distinct[i]: "removed" if removed[at[i]] else "generalised" for i in np.flatnonzero(terms[at] == hashes)}
        by_text = {term.decode("utf-8", "surrogatepass"): kind for term, kind in kinds.items()}
        for text, some in zip(part, own):
            yield [] if kinds.keys().isdisjoint(some) else [
                (start, end, by_text[term]) for term, start, end in terms_outside(text, find_spans(text)) if term in by_text]


def redact_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     length_col: str = "n_chars") -> DataFrame:
    """``docs`` with every text as ``redact`` leaves it; all other columns stay.

    ``length_col``, if there is one, gets the new length of the texts that
    changed.  Null texts stay null.  Up to ``TERMS_SENT`` disclosing terms go to
    the texts, which then aren't shuffled; beyond that, texts that hold any are
    joined with their places.
    """
    disclosing = disclosing_terms(docs, text_col)
    few = disclosing.limit(TERMS_SENT + 1).count() <= TERMS_SENT
    rows = _redacted_in_place(docs, disclosing, text_col) if few else _redacted_by_join(docs, disclosing, id_col, text_col)
    row = F.col("row").withField(text_col, F.col("new"))
    if length_col in docs.columns:
        same = F.col("row").getField(text_col).eqNullSafe(F.col("new"))
        length = F.when(same, F.col("row").getField(length_col)).otherwise(F.char_length("new"))
        row = row.withField(length_col, length.cast(docs.schema[length_col].dataType))
    return rows.select(row.alias("row")).select("row.*")


def _redacted_in_place(docs: DataFrame, disclosing: DataFrame, text_col: str) -> DataFrame:
    """Each row of ``docs`` as ``row`` with its text's redacted form ``new``."""
    known = disclosing.select("term", (F.col("action") == "removed").alias("removed")).toArrow().sort_by("term")
    sent = docs.sparkSession.sparkContext.broadcast((known["term"].to_numpy(), known["removed"].to_numpy()))

    def redacted(texts: pd.Series) -> pd.Series:
        terms, removed = sent.value
        texts = texts.tolist()
        more = _disclosing_spans(texts, terms, removed) if len(terms) else ([] for _ in texts)
        return pd.Series([text if text is None else redact(text, spans) for text, spans in zip(texts, more)], dtype=object)

    rows = with_library(docs.select(F.struct("*").alias("row")))
    return rows.withColumn("new", F.pandas_udf(redacted, "string")(F.col("row").getField(text_col)))


def _redacted_by_join(docs: DataFrame, disclosing: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The same rows; texts that hold disclosing terms are joined with the places of these."""
    def redacted(texts: pd.Series, more: pd.Series) -> pd.Series:
        return pd.Series([
            text if text is None else redact(text, [(s["start"], s["end"], s["kind"]) for s in spans])
            for text, spans in zip(texts, more)], dtype=object)

    found = find_personal_data(docs, id_col, text_col, disclosing)
    more = cut_lineage(found.where("size(more) > 0").select(
        row_key(id_col, "text_hash").alias("row_key"), "more").dropDuplicates(["row_key"]), "more")
    plain, marked = named_rows(keyed_rows(docs, id_col, text_col), more)
    none = F.array().cast(more.schema["more"].dataType)
    return plain.withColumn("more", none).unionByName(marked.join(more, "row_key", "left")).select(
        "row", F.pandas_udf(redacted, "string")(F.col("row").getField(text_col), F.coalesce("more", none)).alias("new"))
