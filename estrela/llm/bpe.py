"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded by the ``tiktoken`` library.  Its pattern matcher runs out of
stack on very long runs of white space, and one call holds all ids of its text,
so a long text is first cut at boundaries that no match of the split pattern
can cross: before white space that follows something else.  The pieces' ids,
one after the other, are those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from estrela.llm.rows import with_library

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The characters of Unicode's White_Space property, which is what \s means to the split pattern.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_SPACE = re.compile(f"[{_SPACE}]{{4096,}}")

PIECE_CHARS = 1 << 16
ROWS_AT_ONCE = 128  # ids take several times the memory of their text until they are packed


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut ``text`` into parts that encode independently, of about ``size`` characters.

    Yields each part and whether it is one match of the split pattern: a long
    run of white space, whose last character belongs to what follows it.  A
    part is longer than ``size`` only where no boundary comes sooner.
    """
    if len(text) <= 4096:
        yield text, False
        return
    start = 0
    runs = itertools.chain(((m.start(), m.end()) for m in _LONG_SPACE.finditer(text)), [(len(text), len(text))])
    for run, run_end in runs:
        while start < run:
            cut = _BOUNDARY.search(text, start + size, run) if start + size < run else None
            end = cut.start() if cut else run
            yield text[start:end], False
            start = end
        if run < run_end:
            start = run_end if run_end == len(text) else run_end - 1
            yield text[run:start], True


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte sequences and their ranks."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._texts = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; strings that look like special tokens are ordinary text."""
        ids: list[int] = []
        for part, single in pieces(text):
            ids += (self._whole if single else self._texts).encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes the ids stand for, which need not be valid UTF-8 for a part of a text."""
        return self._texts.decode_bytes(ids)


@functools.lru_cache(maxsize=2)
def _loaded(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def encode_texts(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN,
                 id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every whole text, one row per row of ``docs``.

    Returns ``id_col`` and ``ids`` (array of int), and with ``decode`` also
    ``decoded`` (binary): the bytes that the ids decode to.  A null text counts
    as empty and has no ids; repeated rows stay; other columns are not read.
    The rank file at ``rank_path`` is read where the query is planned and sent
    along, so executors need no copy of it.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = [bpe.encode(text or "") for text in rows.column(1).to_pylist()]
                columns = [rows.column(0), pa.array(ids, pa.list_(pa.int32()))]
                if decode:
                    columns.append(pa.array([bpe.decode(x) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(id_col, text_col)
    names = [id_col, "ids"] + ["decoded"] * decode
    schema = f"`{id_col}` {source.schema[0].dataType.simpleString()}, ids array<int>" + ", decoded binary" * decode
    return with_library(source).mapInArrow(encode, schema)
