"""How the tokens of two tokenizers correspond, text by text and over the whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text falls into groups that can be compared on their own; two tokens
are linked where their bytes overlap.  How often an id pair is linked in all
texts tells which ids stand for each other.

Long texts are cut into byte ranges that tasks work on separately.  A range
knows every token end inside it, so it yields a fragment: tokens up to its
first common end (the open head), whole groups, and tokens after its last
common end (the open tail).  Joining neighbouring fragments closes the group
between them.  The joining is associative, so fragments of one text are joined
in a tree, many at a time, and only open parts travel up.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from estrela.llm.bpe import ByteBpe
from estrela.llm.rows import with_library
from estrela.session import cut_lineage

RANGE_CHARS = 1 << 16  # longer texts are cut into ranges of about this size
CONTEXT_CHARS = 1 << 12  # how far beyond a range its task reads at most
JOINED_AT_ONCE = 16  # neighbouring fragments
TEXT_CHARS_AT_ONCE = 1 << 20
BROADCAST_PAIRS = 1 << 22  # linked id pairs whose counts are sent to all tasks; more are joined
_COUNTED_PAIRS = 1 << 22
_PAIR_BITS = np.uint64(40)
_ALIGNED = ["number", "id", "n_a", "n_b", "groups_sha256", "n_groups", "pairs", "counts"]
_SPACE_MARK = "▁"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Before a space that follows something else and isn't the last character, both tokenizers start anew.
_BOUNDARY = re.compile(r"(?<=\S) (?=.)", re.DOTALL)


class Run(NamedTuple):
    """Consecutive tokens of both tokenizers: their ids and the byte offsets at which they end."""

    a_ids: np.ndarray
    a_ends: np.ndarray
    b_ids: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Run) -> Run:
        return Run(*(np.concatenate(pair) for pair in zip(self, other)))

    def cut(self, low: int, high: int) -> Run:
        """The tokens that end after ``low`` and not after ``high``."""
        a, b = (slice(*np.searchsorted(ends, [low, high], "right")) for ends in (self.a_ends, self.b_ends))
        return Run(self.a_ids[a], self.a_ends[a], self.b_ids[b], self.b_ends[b])


NO_TOKENS = Run(*[np.empty(0, np.int64)] * 4)


class Fragment(NamedTuple):
    """The open parts of a byte range; without a common end all its tokens are in ``head``."""

    head: Run
    tail: Run
    has_end: bool


def fragment(run: Run) -> tuple[Fragment, Run]:
    """The open parts of a range's tokens, and the whole groups between them."""
    common = np.intersect1d(run.a_ends, run.b_ends, assume_unique=True)
    if not len(common):
        return Fragment(run, NO_TOKENS, False), NO_TOKENS
    last = np.iinfo(np.int64).max
    return Fragment(run.cut(-1, common[0]), run.cut(common[-1], last), True), run.cut(common[0], common[-1])


def join_fragments(left: Fragment, right: Fragment) -> tuple[Fragment, Run]:
    """Two neighbouring fragments as one, and the group that this closes (or no tokens)."""
    if not right.has_end:
        if left.has_end:
            return Fragment(left.head, left.tail + right.head, True), NO_TOKENS
        return Fragment(left.head + right.head, NO_TOKENS, False), NO_TOKENS
    if left.has_end:
        return Fragment(left.head, right.tail, True), left.tail + right.head
    return Fragment(left.head + right.head, right.tail, True), NO_TOKENS


def _byte_of(char: str) -> int:
    """The byte that a character of byte-level vocabularies stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    one another from U+0100 on.
    """
    return _OTHER_BYTES[ord(char) - 256] if ord(char) >= 256 else ord(char)


_OTHER_BYTES = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]


def byte_level_ranks(tokenizer_json: bytes) -> bytes:
    """The rank file of a byte-level BPE tokenizer that is stored as JSON."""
    model = json.loads(tokenizer_json)["model"]
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    made = [model["vocab"]["".join(pair)] for pair in pairs]
    if made != sorted(made):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    tokens = {token: rank for token, rank in model["vocab"].items() if len(token) == 1} | dict(
        zip(map("".join, pairs), made))
    return b"\n".join(base64.b64encode(bytes(map(_byte_of, token))) + b" %d" % rank for token, rank in tokens.items())


class Tokenizers:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, tokenizer_json: bytes, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        ranks = byte_level_ranks(tokenizer_json)
        self._a, self._b = ByteBpe(ranks), SentencePieceProcessor(model_proto=piece_model)
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
            raise ValueError("a piece holds a space after another character, so texts can't be cut at spaces")
        self.b_bytes = [
            bytes.fromhex(byte[1]) if (byte := _BYTE_PIECE.fullmatch(piece)) else piece.replace(_SPACE_MARK, " ").encode()
            for piece in pieces]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        # Every id with each mark that can follow it: A's, then B's.
        self._written = pa.array([
            f"{i}{mark}" for x, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for mark in marks for i in range(len(x))])

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of both for a text that begins with a space, or None if either stands for other bytes."""
        a, b, data = self._a.encode(text), self._b.encode(text[1:]), text.encode("utf-8", "surrogatepass")
        same = b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else None

    def run(self, a: list[int], b: list[int], first: int = 0) -> Run:
        """Tokens whose text begins at the byte offset ``first``."""
        a_ids, b_ids = np.array(a, np.int64), np.array(b, np.int64)
        return Run(a_ids, self._a_sizes[a_ids].cumsum() + first, b_ids, self._b_sizes[b_ids].cumsum() + first)

    def links(self, run: Run) -> tuple[np.ndarray, np.ndarray]:
        """The id pair of every link in whole groups, as one number each, and the byte at which it ends.

        Each stretch between two neighbouring token ends lies in one token of
        either side, and each two overlapping tokens share one such stretch.
        """
        if not len(run.a_ids):
            return run.a_ids, run.a_ends
        first = min(run.a_ends[0], run.b_ends[0])
        ended = np.zeros((2, run.a_ends[-1] - first + 1), np.int32)  # by byte, as texts are short for their tokens
        ended[0, run.a_ends - first] = ended[1, run.b_ends - first] = 1
        ends = np.flatnonzero(ended.any(0))
        a, b = (side.cumsum()[ends] - side[ends] for side in ended)  # tokens that ended before
        return run.a_ids[a] * len(self.b_bytes) + run.b_ids[b], ends + first

    def written(self, run: Run) -> tuple[memoryview, np.ndarray, np.ndarray]:
        """Whole groups as ``a1,a2|b1;a3|b2;``, and where each ends, in what is written and in the text."""
        common = np.intersect1d(run.a_ends, run.b_ends, assume_unique=True)
        a_group, b_group = (np.searchsorted(common, ends) for ends in (run.a_ends, run.b_ends))
        a_last, b_last = (np.diff(group, append=len(common)) > 0 for group in (a_group, b_group))
        parts = np.concatenate([run.a_ids + a_last * len(self.a_bytes),
                                run.b_ids + b_last * len(self.b_bytes) + 2 * len(self.a_bytes)])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        text = self._written.take(pa.array(parts[order]))
        _, offsets, data = text.buffers()
        places = np.frombuffer(offsets, np.int32, len(text) + 1) if len(text) else np.zeros(1, np.int32)
        tokens = np.cumsum(np.bincount(a_group, minlength=len(common)) + np.bincount(b_group, minlength=len(common)))
        return memoryview(data or b""), places[tokens], common

    def packed_links(self, owners: np.ndarray, pairs: np.ndarray, rows: int) -> tuple[pa.Array, pa.Array]:
        """The distinct pairs of every row and how often each occurs, as packed numbers."""
        keys, counts = np.unique(owners.astype(np.uint64) << _PAIR_BITS | pairs.astype(np.uint64), return_counts=True)
        bounds = np.searchsorted(keys >> _PAIR_BITS, np.arange(rows + 1, dtype=np.uint64))
        return tuple(pa.array([values[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())
                     for values in ((keys & (np.uint64(1) << _PAIR_BITS) - np.uint64(1)).astype(self.pair_type),
                                    counts.astype(np.uint32)))

    @property
    def pair_type(self) -> type:
        return np.uint32 if len(self.a_bytes) * len(self.b_bytes) <= 1 << 32 else np.uint64


@functools.lru_cache(maxsize=1)
def _loaded(tokenizer_json: bytes, piece_model: bytes) -> Tokenizers:
    return Tokenizers(tokenizer_json, piece_model)


def byte_ranges(text: str, size: int | None = None) -> Iterator[tuple[str, int, int, int]]:
    """Cut a text into byte ranges: what to read for each, where that begins, and the range's first and last offset.

    What is read reaches from one safe boundary to another, a little beyond the
    range on either side.  Where no boundary is near, the range ends at the next one.
    """
    size = size or RANGE_CHARS
    start = first = read_from = read_first = 0
    while start < len(text):
        end = min(start + size, len(text))
        after = _BOUNDARY.search(text, end)
        read_to = after.start() if after else len(text)
        before = [m.start() for m in _BOUNDARY.finditer(text, max(start + 1, end - CONTEXT_CHARS), end + 2)]
        if not before or read_to - end > CONTEXT_CHARS:
            end, before = read_to, [read_to]
        last = first + len(text[start:end].encode("utf-8", "surrogatepass"))
        yield text[read_from:read_to], read_first, first, last
        read_from, read_first = before[-1], last - len(text[before[-1]:end].encode("utf-8", "surrogatepass"))
        start, first = end, last


def _encode_whole(docs: DataFrame, files: Broadcast) -> DataFrame:
    """Groups and links of texts that one task can take whole, many of them at a time."""
    def described(tokenizers: Tokenizers, rows: pa.RecordBatch) -> pa.RecordBatch:
        encoded = [(tokenizers.encode(f" {text}") if text else None) or ([], []) for text in rows.column(2).to_pylist()]
        n_a, n_b = (np.array([len(ids[side]) for ids in encoded]) for side in (0, 1))
        run = tokenizers.run([i for a, _ in encoded for i in a], [i for _, b in encoded for i in b])
        text_ends = np.concatenate([[0], run.a_ends])[n_a.cumsum()]  # the texts stand one after the other
        written, places, common = tokenizers.written(run)
        groups = np.searchsorted(common, text_ends, "right")
        cuts = np.concatenate([[0], places])[np.concatenate([[0], groups])].tolist()
        pairs, ends = tokenizers.links(run)
        # Several texts end where one without tokens follows another; the first of them has the links.
        return pa.RecordBatch.from_arrays([
            rows.column(0), rows.column(1), pa.array(n_a), pa.array(n_b),
            pa.array([hashlib.sha256(written[i:j - 1]).hexdigest() if i < j else "" for i, j in zip(cuts, cuts[1:])]),
            pa.array(np.diff(groups, prepend=0)),
            *tokenizers.packed_links(np.searchsorted(text_ends, ends), pairs, rows.num_rows)], _ALIGNED)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(*files.value)
        for batch in batches:
            passed = np.cumsum([len(text or "") for text in batch.column(2).to_pylist()]) // TEXT_CHARS_AT_ONCE
            starts = np.flatnonzero(np.diff(passed, prepend=-1)).tolist()
            for low, high in zip(starts, [*starts[1:], batch.num_rows]):
                yield described(tokenizers, batch.slice(low, high - low))

    return with_library(docs).mapInArrow(
        encode, f"number long, id {docs.schema['id'].dataType.simpleString()}, n_a long, n_b long, "
                "groups_sha256 string, n_groups long, pairs binary, counts binary")


def _closed(tokenizers: Tokenizers, run: Run) -> list[dict]:
    """Whole groups that follow one another, ready to be put together; none for no tokens."""
    if not len(run.a_ids):
        return []
    written, _, common = tokenizers.written(run)
    pairs, _ = tokenizers.links(run)
    packed = [column[0].as_py() for column in tokenizers.packed_links(np.zeros(len(pairs)), pairs, 1)]
    return [{"place": int(run.a_ends[0]), "written": bytes(written).decode(), "n_groups": len(common),
             "pairs": packed[0], "counts": packed[1]}]


_RUN = "struct<a_ids: array<long>, a_ends: array<long>, b_ids: array<long>, b_ends: array<long>>"
_FRAGMENT = f"number long, place long, head {_RUN}, tail {_RUN}, has_end boolean, " \
            "closed array<struct<place: long, written: string, n_groups: long, pairs: binary, counts: binary>>"


def _fragment_row(number: int, place: int, part: Fragment, closed: list[dict]) -> dict:
    return {"number": number, "place": place, "head": part.head._asdict(), "tail": part.tail._asdict(),
            "has_end": part.has_end, "closed": closed}


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _encode_ranges(docs: DataFrame, files: Broadcast) -> DataFrame:
    """A stored fragment for every byte range of the texts, with the range's ``n_a``, ``n_b`` and whether it is ``valid``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for place, (part, begin, first, last) in enumerate(byte_ranges(f" {text}")):
                    yield pa.RecordBatch.from_pylist([dict(
                        number=number, place=place, part=part, begin=begin, first=first, last=last)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(*files.value)
        for batch in batches:
            for row in batch.to_pylist():
                encoded = tokenizers.encode(row["part"])
                run = tokenizers.run(*(encoded or ([], [])), row["begin"]).cut(row["first"], row["last"])
                part, inner = fragment(run)
                closed = _closed(tokenizers, inner)
                if not row["place"]:  # a text's start is a common end
                    part, group = join_fragments(Fragment(NO_TOKENS, NO_TOKENS, True), part)
                    closed += _closed(tokenizers, group)
                yield _batch([_fragment_row(row["number"], row["place"], part, closed) | {
                    "n_a": len(run.a_ids), "n_b": len(run.b_ids), "valid": encoded is not None}], schema)

    parts = with_library(docs.select("number", "text")).mapInArrow(
        split, "number long, place long, part string, begin long, first long, last long")
    kind = f"{_FRAGMENT}, n_a long, n_b long, valid boolean"
    schema = _arrow_schema(docs, kind)
    return cut_lineage(parts.repartition("number", "place").mapInArrow(encode, kind), "fragments")


def _arrow_schema(df: DataFrame, kind: str) -> pa.Schema:
    return to_arrow_schema(df.sparkSession.createDataFrame([], kind).schema)


def _join_all(fragments: DataFrame, files: Broadcast) -> list[DataFrame]:
    """Join the fragments of each text in a tree; returns the stored fragments of every level."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(*files.value)
        held: tuple[int, int] | None = None
        part, closed = None, []
        for batch in batches:
            for row in batch.to_pylist():
                node = row["number"], row["place"] // JOINED_AT_ONCE
                own = Fragment(_run(row["head"]), _run(row["tail"]), row["has_end"])
                if node == held:
                    part, group = join_fragments(part, own)
                    closed += _closed(tokenizers, group)
                    continue
                if held:
                    yield _batch([_fragment_row(*held, part, closed)], schema)
                held, part, closed = node, own, []
        if held:
            yield _batch([_fragment_row(*held, part, closed)], schema)

    schema = _arrow_schema(fragments, _FRAGMENT)
    levels = [fragments]
    while levels[-1].where("place > 0").limit(1).count():
        parent = F.floor(F.col("place") / JOINED_AT_ONCE)
        levels.append(cut_lineage(
            levels[-1].select("number", "place", "head", "tail", "has_end").repartition("number", parent)
            .sortWithinPartitions("number", "place").mapInArrow(join, _FRAGMENT), "fragments"))
    return levels


def _run(value: dict) -> Run:
    return Run(*(np.array(value[name], np.int64) for name in Run._fields))


def _align_long(docs: DataFrame, files: Broadcast) -> DataFrame:
    """As ``_encode_whole`` for long texts; their links stand in further rows without an id."""
    fragments = _encode_ranges(docs, files)
    totals = fragments.groupBy("number").agg(
        F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"), F.bool_and("valid").alias("valid"))
    levels = _join_all(fragments, files)
    closed = functools.reduce(DataFrame.unionByName, [level.select("number", F.inline("closed")) for level in levels])
    closed = closed.join(totals.where("valid").select("number"), "number")
    written = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "written"))), lambda x: x["written"]), "")
    groups = closed.groupBy("number").agg(
        F.sha2(F.rtrim(written, F.lit(";")), 256).alias("groups_sha256"), F.sum("n_groups").alias("n_groups"))
    none = F.lit(b"")
    texts = docs.select("number", "id").join(totals.where("valid"), "number", "left").join(groups, "number", "left").select(
        "number", "id", F.coalesce("n_a", F.lit(0)).alias("n_a"), F.coalesce("n_b", F.lit(0)).alias("n_b"),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"), F.coalesce("n_groups", F.lit(0)).alias("n_groups"),
        none.alias("pairs"), none.alias("counts"))
    return texts.unionByName(closed.select("number", "pairs", "counts"), allowMissingColumns=True)


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its weights."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def pair_counts(aligned: DataFrame, kind: type, b_size: int) -> DataFrame:
    """``pair``, ``n`` (how many links of all texts hold it) and ``best``: whether no pair of its B id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, totals = np.empty(0, kind), np.empty(0, np.int64)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return summed(*(np.concatenate(x) for x in zip((keys, totals), *held)))

        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                held.append((_numbers(rows.column(0), kind), _numbers(rows.column(1), np.uint32).astype(np.int64)))
                size += len(held[-1][0])
                if size >= _COUNTED_PAIRS:
                    keys, totals = merged()
                    held, size = [], 0
                    if len(keys) >= _COUNTED_PAIRS:
                        yield batch_of(keys, totals)
                        keys, totals = keys[:0], totals[:0]
        yield batch_of(*merged())

    def batch_of(keys: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(totals)], ["pair", "n"])

    counts = cut_lineage(with_library(aligned.select("pairs", "counts")).mapInArrow(count, "pair long, n long").groupBy(
        "pair").agg(F.sum("n").alias("n")), "pairs").withColumn("b", F.col("pair") % b_size)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return cut_lineage(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")


def _score(aligned: DataFrame, counts: DataFrame, kind: type) -> DataFrame:
    """``number``, ``n_links``, ``n_best`` and ``count_sum`` of the links in each row of ``aligned``."""
    links = with_library(aligned.select("number", "pairs", "counts"))
    if counts.count() > BROADCAST_PAIRS:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, pairs, times in zip(*(column.to_pylist() for column in batch.columns)):
                    pair = np.frombuffer(pairs, kind).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(pair), number)), pa.array(pair),
                        pa.array(np.frombuffer(times, np.uint32).astype(np.int64))], ["number", "pair", "times"])

        return links.mapInArrow(unpack, "number long, pair long, times long").join(counts, "pair").groupBy("number").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    table = counts.toArrow().sort_by("pair")
    known = links.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy().astype(kind), table["n"].to_numpy(), table["best"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                at = np.searchsorted(pair, _numbers(rows.column(1), kind))
                times = _numbers(rows.column(2), np.uint32).astype(np.int64)
                ends = np.cumsum([len(packed) // 4 for packed in rows.column(2).to_pylist()])
                sums = [np.diff(np.concatenate([[0], x.cumsum()])[ends], prepend=0) for x in (
                    times, times * best[at], times * n[at])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *map(pa.array, sums)], ["number", "n_links", "n_best", "count_sum"])

    return links.mapInArrow(score, "number long, n_links long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in every whole text, one row per row of ``docs``.

    ``byte_level_path`` is a byte-level BPE tokenizer stored as JSON (A),
    ``piece_path`` a SentencePiece model that adds a leading space (B); A gets
    the same space.  Returns ``id_col``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups_sha256`` (digest of ``a1,a2|b1;a3|b2``), ``n_links``
    (overlapping token pairs), ``n_best`` (those whose id pair is the most
    frequent one of its B id in all texts, ties included) and ``count_sum`` (the
    id pairs' counts in all texts, over the links).  Null and empty texts, and
    texts that either tokenizer changes, have no tokens: zeros and an empty
    digest.  Repeated rows and null ids stay.
    """
    contents = []
    for path in (byte_level_path, piece_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(tuple(contents))
    tokenizers = Tokenizers(*contents)
    is_long = F.coalesce(F.char_length(text_col) > RANGE_CHARS, F.lit(False))

    def numbered(part: int) -> DataFrame:
        """The short (0) or long (1) texts, with numbers that the other kind doesn't have."""
        return docs.where(is_long == F.lit(bool(part))).select(
            (2 * F.monotonically_increasing_id() + part).alias("number"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    aligned = _encode_whole(numbered(0), files)
    long_texts = cut_lineage(numbered(1), "long-texts")
    if not long_texts.isEmpty():
        aligned = aligned.unionByName(_align_long(long_texts, files))
    aligned = cut_lineage(aligned, "aligned")
    scores = _score(aligned, pair_counts(aligned, tokenizers.pair_type, len(tokenizers.b_bytes)), tokenizers.pair_type)
    rows = aligned.drop("pairs", "counts").unionByName(scores, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return rows.groupBy("number").agg(F.max("id").alias(id_col), F.max("groups_sha256").alias("groups_sha256"), *sums).select(
        F.col(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
