"""URL filtering by site rules and by a weighted vocabulary.

Site rules allow or block a host with its subdomains below a path; the longest
rule that fits decides.  Where none fits, the words of the URL do: an
Aho-Corasick automaton finds the vocabulary's terms in one pass, a match counts
if it stands as a word, and the URL is blocked when the weights of its distinct
terms reach the limit.  A strict term reaches it alone, soft terms only
together.  One companion word, such as "free", can stand for a second soft
term, and every harmless word, such as "education", takes one away.

Host names are often words written together.  There a term also counts inside
a run of letters that vocabulary words fill completely, so "onlinepoker" holds
"poker", but "essex" doesn't hold "sex".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from estrela.llm.rows import with_library

LIMIT = 2
# All words below also count with a final "s".
# Terms that mark adult, gambling and pharmacy spam sites by themselves.
STRICT_TERMS = (
    "porn", "porno", "pornstar", "xxx", "hentai", "milf", "camgirl", "sexcam", "sexchat", "blowjob", "handjob", "bdsm",
    "gangbang", "creampie", "cumshot", "upskirt", "bukkake", "femdom", "shemale", "callgirl", "fuck",
    "bigtits", "onlinecasino", "casinobonus", "sportsbook", "freespin", "viagra", "cialis", "levitra", "kamagra",
)
# Terms that also stand in harmless URLs.
SOFT_TERMS = (
    "adult", "sex", "sexy", "nude", "naked", "nudity", "erotic", "erotica", "escort", "fetish", "webcam", "lingerie", "stripper",
    "striptease", "swinger", "hookup", "topless", "busty", "horny", "slut", "tits", "boobs", "pussy", "anal", "lesbian", "orgy",
    "casino", "poker", "bet", "betting", "gambling", "gamble", "slot", "jackpot", "roulette", "blackjack", "baccarat", "bingo",
    "lottery", "lotto", "wager", "bookmaker", "bookie", "bonus", "pill", "pharmacy", "drugstore", "steroid", "tramadol", "xanax",
    "prescription", "payday", "loan", "replica", "backlink", "weightloss",
)
# Words that go with soft terms on such sites and say nothing by themselves.
COMPANIONS = (
    "free", "online", "cheap", "best", "hot", "live", "girl", "teen", "video", "movie", "tube", "cam", "chat", "dating", "win",
    "winner", "lucky", "royal", "vip", "vegas", "bonus", "deal", "buy", "discount", "order", "generic", "instant", "fast", "cash",
    "money", "real", "play", "top", "toy", "club", "hub",
)
# Words of URLs that speak about a subject and don't sell it.
HARMLESS_TERMS = (
    "education", "health", "school", "learning", "university", "college", "news", "history", "museum", "research", "study", "law",
    "policy", "prevention", "addiction", "recovery", "therapy", "support", "charity", "church", "science", "biology", "equality",
    "gender", "student", "hospital", "clinic", "literacy", "safety", "wiki", "dictionary",
)
# Further words that host names are joined from.
JOINING_WORDS = ("my", "the", "your", "all", "go", "get", "world", "site", "web", "net", "zone", "city", "star", "for", "and", "now", "shop", "store")

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class UrlFilter:
    """Judges URLs; ``rules`` are (verdict, host, path), ``weights`` maps terms to weights."""

    def __init__(self, rules: Iterable[tuple[str, str, str]], weights: dict[str, int], limit: int = LIMIT,
                 companions: Iterable[str] = COMPANIONS, harmless: Iterable[str] = HARMLESS_TERMS) -> None:
        self._limit, self._weights = limit, weights
        self._companions, self._harmless = set(companions) - weights.keys(), set(harmless) - weights.keys()
        self._rules: dict[str, list[tuple[str, str]]] = {}
        for verdict, host, path in rules:
            self._rules.setdefault(host, []).append((path, verdict))
        self._labels = max((host.count(".") + 1 for host in self._rules), default=1)
        words = {*weights, *self._companions, *self._harmless, *JOINING_WORDS}
        self._words = ahocorasick.Automaton()
        for word in words:
            self._words.add_word(word, (len(word), word))
            if word + "s" not in words:
                self._words.add_word(word + "s", (len(word) + 1, word))
        self._words.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, as its text and verdict."""
        labels = host.rsplit(".", self._labels)[-self._labels:]
        suffixes = [".".join(labels[i:]) for i in range(len(labels))]
        fits = [(suffix + start, verdict) for suffix in suffixes
                for start, verdict in self._rules.get(suffix, ()) if path.startswith(start)]
        return max(fits, key=lambda rule: len(rule[0]), default=None)

    def _in_host(self, host: str) -> Iterator[str]:
        """Vocabulary words in runs of letters that such words fill completely."""
        def inside(at: int) -> bool:
            return 0 < at < len(host) and host[at - 1].isalpha() and host[at].isalpha()

        reached, ends = [], set()
        for last, (length, word) in self._words.iter(host):
            start = last + 1 - length
            if start in ends or not inside(start):
                reached.append((start, last + 1, word))
                ends.add(last + 1)
        starts = set()
        for start, end, word in reversed(reached):
            if end in starts or not inside(end):
                starts.add(start)
                yield word

    def _in_rest(self, text: str) -> Iterator[str]:
        """Vocabulary words that no letter or digit adjoins."""
        for last, (length, word) in self._words.iter(text):
            start = last + 1 - length
            if not text[max(0, start - 1):start].isalnum() and not text[last + 1:last + 2].isalnum():
                yield word

    def words(self, url: str) -> set[str]:
        """The distinct vocabulary words of ``url``, without a plural's "s"."""
        text = url.translate(_LOWER)
        host = split_url(text)[0]
        at = text.find("://") + 3 if host else 0
        return {*self._in_host(host), *self._in_rest(text[at + len(host):])}

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, list[str]]:
        """Host, path, rule, verdict and the terms found, which matter where no rule fits."""
        host, path = split_url(url)
        rule = self.rule(host, path)
        words = self.words(url or "")
        terms = sorted(words & self._weights.keys())
        if rule:
            return host, path, *rule, terms
        weights = [self._weights[term] for term in terms]
        together = sum(weights) + (not words.isdisjoint(self._companions)) - len(words & self._harmless)
        blocked = bool(terms) and max(*weights, together) >= self._limit
        return host, path, None, "block" if blocked else "allow", terms


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]],
               strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, host, path, rule, verdict and terms of every URL, one row per row of ``pages``.

    ``verdict`` is ``allow`` or ``block``; ``rule`` is the deciding rule's host
    and path, null where the vocabulary decided.  A null URL has an empty host
    and path and no terms, and is allowed unless a rule says otherwise.
    """
    rules, weights = list(rules), dict.fromkeys(soft, 1) | dict.fromkeys(strict, LIMIT)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        urls = UrlFilter(rules, weights)
        for batch in batches:
            judged = [urls.judge(url) for url in batch.column(1).to_pylist()]
            columns = list(zip(*judged)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns[:4]),
                 pa.array(columns[4], pa.list_(pa.string()))],
                [id_col, "host", "path", "rule", "verdict", "terms"])

    source = pages.select(id_col, url_col)
    return with_library(source).mapInArrow(judge, f"`{id_col}` {source.schema[0].dataType.simpleString()}, host string, "
                                    "path string, rule string, verdict string, terms array<string>")
