"""Token counts under a unigram vocabulary, without producing the tokens.

A unigram tokenizer splits a text into the pieces whose scores sum highest.
To count them, one pass over the text is enough: an Aho-Corasick automaton
names the vocabulary pieces that end at each character, and per position only
the best score and the number of pieces on the way there are kept.

The ties follow the common implementations: positions are relaxed from left to
right and a later candidate replaces an earlier one only if it scores higher,
so of equal splits the one with the longest last piece wins.  A character that
no piece covers costs ten more than the worst piece and is counted as its
UTF-8 bytes.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from estrela.llm.rows import with_library

SPACE = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
CACHED_WORDS = 200_000
HELD_CHARS = 1 << 16  # of a long word whose scores are kept at a time


class UnigramCounter(dict):
    """Counts pieces; as a dict it maps words met lately to their counts.

    ``vocabulary`` maps pieces to scores.  No piece may hold a space after
    another character: words then split independently, and the best split of a
    text is the best split of each of its words.
    """

    def __init__(self, vocabulary: dict[str, float]) -> None:
        super().__init__()
        if not vocabulary or any(SPACE in piece.lstrip(SPACE) for piece in vocabulary):
            raise ValueError("the vocabulary is empty, or a piece holds a space after another character")
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._longest = max(map(len, vocabulary))
        self._single = {piece for piece in vocabulary if len(piece) == 1}
        self._unknown = min(vocabulary.values()) - UNKNOWN_PENALTY

    def count_pieces(self, word: str) -> int:
        """Number of pieces in the best split of ``word``."""
        ends = self._pieces.iter(word)
        end, match = next(ends, (len(word), None))
        best, count, at = [0.0], [0], 0
        for i, char in enumerate(word):
            at += 1
            score, pieces = -math.inf, 0
            while end == i:  # the longest piece first
                length, gain = match
                if best[at - length] + gain > score:
                    score, pieces = best[at - length] + gain, count[at - length] + 1
                end, match = next(ends, (len(word), None))
            if char not in self._single and best[-1] + self._unknown > score:
                score, pieces = best[-1] + self._unknown, count[-1] + len(char.encode("utf-8", "surrogatepass"))
            best.append(score)
            count.append(pieces)
            if at >= HELD_CHARS + self._longest:  # no piece reaches further back than the longest
                del best[:-self._longest], count[:-self._longest]
                at = self._longest - 1
        return count[-1]

    def __missing__(self, word: str) -> int:
        found = self.count_pieces(word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def count(self, text: str) -> int:
        """Number of pieces in ``text``, which begins as if after a space; 0 if it is empty."""
        if not text:
            return 0
        words = _WORD.finditer(SPACE + text.replace(" ", SPACE))
        return sum(self[word.group()] for word in words)


def read_vocabulary(path: str) -> dict[str, float]:
    """The text pieces of a sentencepiece model, scored as a unigram vocabulary.

    The model orders its pieces by frequency and holds no probabilities, so a
    piece's score is the logarithm that Zipf's law gives its place.  Scores are
    multiples of 1/1024: their sums are exact, and ties don't depend on where
    in a text a word stands.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return {piece: -round(1024 * math.log(place + 2)) / 1024 for place, piece in enumerate(texts)}


@functools.lru_cache(maxsize=1)
def _loaded(vocabulary: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(dict(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: dict[str, float],
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_chars`` and ``n_tokens`` of every whole text, one row per row of ``docs``.

    Null and empty texts have no tokens; repeated rows stay; other columns are
    not read.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _loaded(pieces.value)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array(map(counter.count, texts), pa.int64())], [id_col, "n_chars", "n_tokens"])

    source = docs.select(id_col, text_col)
    return with_library(source).mapInArrow(
        count, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_chars long, n_tokens long")
