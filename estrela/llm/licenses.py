"""Licence notices in texts: short notices, file headers, SPDX tags and whole licence texts.

Every sentence or licence text that may speak of a licence is compressed with
each licence's wordings as dictionary.  The licence that saves most comes first
and must be confirmed by the exact wording: the clauses by which whole texts
differ, or the name with its version after words that grant something, such as
"released under".  Compression hardly notices a changed version or a "not".  Of
licences that save equally much the first by name is tried first.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from estrela.llm.license_wordings import CLAUSES, NAMES, SPDX_IDS, TEMPLATES, TEXTS
from estrela.llm.rows import with_library

LEVEL = 3  # of compression: its time grows with the block's length only
MIN_SAVED = 0.3  # of the bytes of a whole licence text

_OPENING = re.compile(r"permission[\W_]+is[\W_]+hereby[\W_]+granted[\W_]+free|redistribution[\W_]+and[\W_]+use[\W_]+in[\W_]+source"
                      r"|permission[\W_]+to[\W_]+use[\W_]+copy[\W_]+modify|this[\W_]+is[\W_]+free[\W_]+and[\W_]+unencumbered"
                      r"|this[\W_]+software[\W_]+is[\W_]+provided[\W_]+as[\W_]+is[\W_]+without[\W_]+any")
_CLOSING = re.compile(r"possibility[\W_]+of[\W_]+such[\W_]+damages?|dealings[\W_]+in[\W_]+the[\W_]+software"
                      r"|performance[\W_]+of[\W_]+this[\W_]+software|from[\W_]+any[\W_]+source[\W_]+distribution|by[\W_]+any[\W_]+means")
_SIGNS = ("licen", "public domain", "creative", "cc by", "cc-by", "cc0", "gpl", "apache", "bsd", "under ", "permission",
           "redistribution", "unencumbered", "as-is")
_CUE = re.compile(rf"(?P<opening>{_OPENING.pattern})|licen[sc]|public domain|creative ?commons|\bcc[ -]by|\bcc0"
                  r"|gpl|\bapache|bsd|\bunder (?:the )?(?:mit|mpl|wtfpl|gfdl|eu?pl|cddl|boost|artistic|ofl|odbl)\b")
_LINE_EDGE = re.compile(r"\n|(?<=[.!?;])[ \t]+(?=[^\W\d_a-zß-öø-ÿ])")
_EDGE = re.compile(r"\n[ \t#*/;%-]*\n(?!\s*(?:1\.\s|(?i:preamble)))|(?<=[.!?;])\s+(?=[^\W\d_a-zß-öø-ÿ])")
_WORK = (r"(?:project|software|librar(?:y|ies)|packages?|code|sources?|programs?|repository|modules?|works?|tools?|files?|texts?"
         r"|documents?|articles?|content|data|datasets?|images?|photos?|fonts?|models?)")
_GRANTED = re.compile(rf"\b(?:(?:re|sub|dual[\W_]?)?licen[sc](?:ed?|es|ing)|releas\w+|(?:re)?distribut\w+|publish\w+|available|provided|offered"
                    rf"|shared|issued|contributed|dedicated|permitted|usable|falls?|{_WORK})\b")
_GRANT = re.compile(rf"\b(?P<under>under)\b|\bsubject[\W_]+to\b|\bterms[\W_]+(?:and[\W_]+conditions[\W_]+)?of\b"
                    rf"|\b(?:governed|covered)[\W_]+by\b|\blicen[sc](?:e|ed|es|ing)\b[ \t]*(?:[:=]|\b(?:is|as|via|with)\b)"
                    rf"|\bpublic[\W_]+domain\b|\b{_WORK}[\W_]+(?:uses|carries|has)\b")
_DENIED = re.compile(r"\b(?:not|never|no longer|neither|nor|[a-z]+n['’]t)(?:\s+(?!only\b)\w+){0,2}\s*$")
_GRANTED_AFTER = re.compile(r"[\s-]*licen[sc]ed\b")
_DATED = re.compile(r",?\s+(?:\d{1,2}\s+)?(?:january|february|march|april|may|june|july|august|september|october|november|december)"
                    r"\s+\d{4}")
_TITLE = re.compile(r"[\W_]*\n[\W_]*(?:1\.?[\W_]*$|preamble\b|1\.?[\W_]+definitions\b)")  # the licence's own terms follow
_HEADING = re.compile(rf"\bversion\W{{1,3}}\d(?:\.\d)?{_DATED.pattern}")
_TERMS_END = re.compile(r"end of terms and conditions")
_TAG = re.compile(r"spdx-license-identifier:[ \t]*(?P<expression>[^\n]*)")
_TAG_PART = re.compile(r"[\s()]*([\w.+-]+)[\s()]*")
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

Notice = tuple[int, int, str, float, list[str]]  # start, end, licence, share of bytes saved, words that differ


def _lower(text: str) -> str:
    """``text`` lower-cased at equal length: a few letters grow, and offsets must stay."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _next(places: list[int], place: int, otherwise: int) -> int:
    """The first of the sorted ``places`` from ``place`` on."""
    found = bisect_left(places, place)
    return places[found] if found < len(places) else otherwise


def candidate_blocks(text: str | None) -> Iterator[tuple[int, int]]:
    """Start and end of the sentences and licence texts that may speak of a licence, however long."""
    text = text or ""
    lower = _lower(text)
    if not any(sign in lower for sign in _SIGNS):
        return
    edges = [m.span() for m in _EDGE.finditer(text)]
    starts, ends = [0] + [end for _, end in edges], [start for start, _ in edges]
    openings = [m.start() for m in _OPENING.finditer(lower)]
    closings = [m.end() for m in _CLOSING.finditer(lower)]
    done = 0
    for cue in _CUE.finditer(lower):
        if cue.start() < done:
            continue
        opening = _next(openings, cue.end(), len(text))
        if cue["opening"]:
            start, closing = cue.start(), _next(closings, cue.end(), len(text) + 1)
            # Without its last words before the next licence text, only the sentence is taken.
            done = closing if closing <= opening else min(_next(ends, cue.end(), len(text)), opening)
        else:
            start = max(done, starts[bisect_right(starts, cue.start()) - 1])
            done = min(_next(ends, cue.end(), len(text)), opening)
        yield start, done


class LicenseMatcher:
    """Finds the licences that a block grants."""

    def __init__(self) -> None:
        self._plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False)
        self._notices, self._texts = ({name: self._compressor(wording) for name, wording in wordings.items()}
                                      for wordings in (TEMPLATES, TEXTS))
        self._clauses = {name: self._clauses_of(text.lower()) for name, text in TEXTS.items()}
        self.find = lru_cache(4096)(self._find)

    def match(self, block: str) -> tuple[str, float, list[str]] | None:
        """Licence, share of bytes saved and the words that differ, of the notice nearest to its template, or None."""
        return max((notice[2:] for notice in self.find(block)), key=lambda notice: notice[1], default=None)

    def _find(self, block: str) -> list[Notice]:
        """All notices in ``block``, each licence once; differing words are marked ``-`` missing or ``+`` added."""
        lower = _lower(block)
        if _OPENING.match(lower):
            return self._whole_text(lower)
        tagged = {name: tag.span() for tag in _TAG.finditer(lower) for name in self._tagged(tag["expression"])}
        named: dict[str, list[tuple[int, int]]] = {}
        for start, end, name in self._names(lower):
            named.setdefault(name, []).append((start, end))
        work = _GRANTED.search(lower)  # "contracts under" grants nothing
        grants = [m.start() for m in _GRANT.finditer(lower) if not m["under"] or work and work.end() <= m.start()]
        notices = []
        for _, name in self._ranked(lower, self._notices):
            place = tagged.get(name) or self._granted(lower, named.get(name, []), grants)
            if place is None:
                continue
            start, end = place
            low = max((m.end() for m in _LINE_EDGE.finditer(block, 0, start)), default=0)
            edge = _LINE_EDGE.search(block, end)
            part = lower[start:end]
            changes = min((self._differences(_WORD.findall(wording.lower()), _WORD.findall(part))
                           for wording in TEMPLATES[name].split("\n")), key=len)
            notices.append((low, edge.start() if edge else len(block), name,
                            round(self._saved(part, self._notices[name]), 3), changes))
        return notices

    def _whole_text(self, lower: str) -> list[Notice]:
        clauses = self._clauses_of(lower)
        for saved, name in self._ranked(lower, self._texts):
            if saved >= MIN_SAVED and self._clauses[name] == clauses:
                changes = self._differences(_WORD.findall(TEXTS[name].lower()), _WORD.findall(lower))
                return [(0, len(lower), name, round(saved, 3), changes)]
        return []

    @staticmethod
    def _clauses_of(lower: str) -> tuple[bool, ...]:
        words = " ".join(re.findall(r"[^\W_]+", lower))
        return tuple(clause in words for clause in CLAUSES)

    @staticmethod
    def _tagged(expression: str) -> Iterator[str]:
        """The licences of an SPDX expression, up to where it ends; exceptions are left out."""
        place, operator = 0, "or"
        while part := _TAG_PART.match(expression, place):
            if operator in ("and", "or"):
                name = re.sub(r"(?:-only|-or-later|\+)$", "", part[1].rstrip("."))
                if name not in SPDX_IDS:
                    return
                yield SPDX_IDS[name]
                operator = ""
            elif operator == "with":
                operator = ""
            elif part[1] in ("and", "or", "with"):
                operator = part[1]
            else:
                return
            place = part.end()

    @staticmethod
    def _names(lower: str) -> list[tuple[int, int, str]]:
        """Names of licences that don't overlap; of overlapping ones the longest stays."""
        named = sorted(((m.start(), m.end(), name(m)) for pattern, name in NAMES for m in pattern.finditer(lower)),
                       key=lambda found: found[0] - found[1])
        kept: list[tuple[int, int, str | None]] = []  # in order of place
        for found in named:
            at = bisect_left(kept, found[0], key=lambda other: other[0])
            if (at == 0 or kept[at - 1][1] <= found[0]) and (at == len(kept) or kept[at][0] >= found[1]):
                kept.insert(at, found)
        return [found for found in kept if found[2]]

    @staticmethod
    def _granted(lower: str, names: list[tuple[int, int]], grants: list[int]) -> tuple[int, int] | None:
        """The first granting words with a name of the licence that they grant, from ``names``."""
        for start, end in names:
            at = bisect_left(grants, start) - 1
            place = grants[at] if at >= 0 else start
            if _DENIED.search(lower, max(0, place - 40), place):
                continue
            credited = lower.startswith(("cc by", "cc-by", "creativecommons.org"), start)  # as below a picture
            if at >= 0 or credited or any(after.match(lower, end) for after in (_GRANTED_AFTER, _DATED, _TITLE)):
                return place, end
        return None

    @staticmethod
    def _compressor(wording: str) -> zstandard.ZstdCompressor:
        raw = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(
            level=LEVEL, dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False)

    def _saved(self, lower: str, known: zstandard.ZstdCompressor) -> float:
        """Share of the compressed bytes that a dictionary saves."""
        data = lower.encode("utf-8", "surrogatepass")
        return 1 - len(known.compress(data)) / len(self._plain.compress(data))

    def _ranked(self, lower: str, known: dict[str, zstandard.ZstdCompressor]) -> list[tuple[float, str]]:
        """All licences with the share of bytes that their wordings save, the largest first."""
        data = lower.encode("utf-8", "surrogatepass")
        plain = len(self._plain.compress(data))
        return sorted(((1 - len(compressor.compress(data)) / plain, name) for name, compressor in known.items()),
                      key=lambda found: (-found[0], found[1]))

    @staticmethod
    def _differences(template: list[str], words: list[str]) -> list[str]:
        changes = []
        for kind, a, b, c, d in difflib.SequenceMatcher(None, template, words, autojunk=False).get_opcodes():
            if kind != "equal":
                changes += ["-" + word for word in template[a:b]] + ["+" + word for word in words[c:d]]
        return changes


def find_notices(text: str | None, matcher: LicenseMatcher) -> list[Notice]:
    """All notices in a text, in order; what a licence's own terms say of other licences is none."""
    notices, done = [], 0
    headings, terms = [], []
    for start, end in candidate_blocks(text):
        if start < done:
            continue
        found = [(start + low, start + high, *rest) for low, high, *rest in matcher.find(text[start:end])]
        notices += sorted(found, key=lambda notice: notice[:3])
        if found and _DATED.search(_lower(text[start:end])):
            if not headings:
                lower = _lower(text)
                headings = [m.start() for m in _HEADING.finditer(lower)]
                terms = [m.end() for m in _TERMS_END.finditer(lower)] or [-1]
            close = _next(terms, end, -1)
            if close <= _next(headings, end, len(text)):  # else they are another licence's terms
                done = max(done, close)
    return notices


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in every whole text, one row per row of ``docs``.

    Returns ``id_col``, ``licenses`` (distinct, sorted) and ``notices``: start
    and end in code points, licence, share of bytes saved and words that differ.
    Null and empty texts have none; repeated rows stay.
    """
    notice = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("license", pa.string()),
                        ("saved", pa.float64()), ("changes", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher()
        for batch in batches:
            notices = []
            for text in batch.column(1).to_pylist():
                notices.append([dict(start=start, end=end, license=name, saved=saved, changes=changes)
                                for start, end, name, saved, changes in find_notices(text, matcher)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted({n["license"] for n in row}) for row in notices], pa.list_(pa.string())),
                 pa.array(notices, pa.list_(notice))], [id_col, "licenses", "notices"])

    source = docs.select(id_col, text_col)
    return with_library(source).mapInArrow(
        scan, f"`{id_col}` {source.schema[0].dataType.simpleString()}, licenses array<string>, notices array<struct<"
              "start: int, end: int, license: string, saved: double, changes: array<string>>>")
