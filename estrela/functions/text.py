"""Text cleaning as native Spark column expressions.

The raw extracts pad values with many kinds of whitespace, mix upper and lower
case and write missing values as text tokens.  Everything here is a plain
``Column`` expression, so it stays inside whole-stage codegen; there is no
Python UDF on the data path.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters Python's ``str.strip()`` removes: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spark's ``trim`` removes only the ASCII space, so ``btrim`` gets this set.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-field values that the extracts' CSV reader turns into a missing value.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# ASCII spellings for letters and signs whose Unicode decomposition is not ASCII,
# following the common transliteration of the Latin-1 block.  Upper-casing Latin-1
# text can also produce the capitals Y-diaeresis (from y-diaeresis), Greek Mu (from
# the micro sign) and capital sharp s, so those are covered too.
FOLD_SPECIAL = {
    "Æ": "AE", "æ": "ae", "Ð": "D", "ð": "d", "Ø": "O", "ø": "o", "Þ": "TH", "þ": "th",
    "ß": "ss", "ẞ": "SS", "Μ": "M", "µ": "u", "×": "x", "÷": "/", "´": "'", "¨": '"',
    "¸": ",", "¯": "-", "¡": "!", "¿": "?", "«": "<<", "»": ">>", "¢": "C/", "£": "PS",
    "¤": "$?", "¥": "Y=", "¦": "|", "§": "SS", "©": "(c)", "®": "(r)", "°": "deg",
    "±": "+-", "¶": "P", "·": "*", "¬": "!", "\xad": "", "\xa0": " ",
    "¼": " 1/4", "½": " 1/2", "¾": " 3/4",
}


_LATIN_NAME = re.compile(r"LATIN (CAPITAL|SMALL) (?:LETTER|LIGATURE) ([A-Z]{1,2})(?: WITH .*)?")
_MARKS = [chr(code) for code in range(0x300, 0x370)]  # combining diacritics that stand alone


def _latin_letters() -> Iterator[tuple[str, str]]:
    """Every Latin letter beyond Latin-1 with its ASCII spelling, where it has one.

    The spelling is the decomposition without combining marks (``Š`` to ``S``) or
    else the letter that the character's name gives (``Ł`` is an L with stroke).
    """
    for code in range(0x100, 0x10000):
        ch = chr(code)
        name = unicodedata.name(ch, "")
        if name.startswith("LATIN "):
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
            named = _LATIN_NAME.fullmatch(name)
            if base.isascii():
                yield ch, base
            elif named:
                yield ch, named[2] if named[1] == "CAPITAL" else named[2].lower()


def _fold_table() -> dict[str, str]:
    """ASCII replacement for the characters of Latin-1 and for all further Latin letters.

    C1 control characters have no spelling and are removed, as are combining
    marks that stand apart from their letter.

    Letters with diacritics are folded by rule: the NFKD decomposition with its
    combining marks removed (``Ç`` to ``C``, ``ª`` to ``a``, ``²`` to ``2``).  The
    characters whose decomposition is not ASCII come from ``FOLD_SPECIAL``.
    """
    table: dict[str, str] = {chr(code): "" for code in range(0x80, 0xA0)}  # C1 controls are dropped
    table |= dict.fromkeys(_MARKS, "") | dict(_latin_letters())
    for code in [*range(0xA0, 0x100), 0x178, 0x39C, 0x1E9E]:
        ch = chr(code)
        if ch in FOLD_SPECIAL:
            table[ch] = FOLD_SPECIAL[ch]
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if base and base.isascii():
            table[ch] = base
    return table


def _plain_letters() -> dict[str, str]:
    """Every letter that decomposes into one other character and combining marks."""
    table = {}
    for code in range(0xC0, 0x2000):
        base = "".join(x for x in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(x))
        if len(base) == 1 and base != chr(code):
            table[chr(code)] = base
    return table


FOLD_TABLE = _fold_table()
_PLAIN_LETTERS = _plain_letters()


def na_to_null(c: Column) -> Column:
    """Null when the whole field is null or an NA token, else the text unchanged."""
    return F.when(~c.isin(*NA_TOKENS), c)


def strip(c: Column) -> Column:
    """Remove Unicode whitespace at both ends; inner blanks stay."""
    return F.btrim(c, F.lit(WHITESPACE))


def upper(c: Column) -> Column:
    """Full Unicode upper-casing (``ß`` becomes ``SS``), as Python's ``str.upper``."""
    return F.upper(c)


def remove_text(c: Column, text: str) -> Column:
    """Delete every occurrence of ``text``."""
    return F.replace(c, F.lit(text), F.lit(""))


def ascii_fold(c: Column) -> Column:
    """Transliterate Latin text to ASCII; other scripts pass through unchanged.

    One-to-one letters go through a single ``translate``; the few expansions
    (``Æ`` to ``AE``) need one ``replace`` each, which ``translate`` cannot do.
    """
    single = {k: v for k, v in FOLD_TABLE.items() if len(v) == 1}
    dropped = [k for k, v in FOLD_TABLE.items() if v == ""]
    matching = "".join(single) + "".join(dropped)
    out = F.translate(c, matching, "".join(single.values()))
    for k, v in FOLD_TABLE.items():
        if len(v) > 1:
            out = F.replace(out, F.lit(k), F.lit(v))
    return out


def id_to_text(c: Column) -> Column:
    """An identifier as text; text input is kept exactly, so leading zeros survive."""
    return c.cast("string")


def clean(c: Column) -> Column:
    """The shared cleaning rule: NA token to null, strip, upper-case.

    Idempotent, and values that differ only in case or outer whitespace clean
    equal; accented and unaccented spellings stay different.
    """
    return upper(strip(na_to_null(c)))


def clean_name(c: Column) -> Column:
    """A person's name: strip, upper-case, drop ASCII apostrophes, then fold to ASCII.

    Folding runs last, so it can bring back an apostrophe (from ``´``) or lower
    case (from ``ª``).  A null or NA-token name stays null.
    """
    return ascii_fold(remove_text(upper(strip(na_to_null(c))), "'"))


def clean_identity(df: DataFrame, name_col: str, id_col: str, name_out: str = "nome",
                   id_out: str = "cpf") -> DataFrame:
    """Fold a person's name to upper-case ASCII and keep the tax id as exact text."""
    return df.withColumns({
        name_out: clean_name(F.col(name_col)),
        id_out: na_to_null(id_to_text(F.col(id_col))),
    })


def is_padded(c: Column) -> Column:
    """True when the text starts or ends with whitespace."""
    return c.isNotNull() & (strip(c) != c)


def strip_accents(c: Column) -> Column:
    """Remove diacritics from letters (``Ã`` to ``A``) and keep everything else."""
    return F.translate(c, "".join([*_PLAIN_LETTERS, *_MARKS]), "".join(_PLAIN_LETTERS.values()))
