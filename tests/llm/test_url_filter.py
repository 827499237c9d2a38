"""Site rules and the weighted vocabulary, row by row."""

import random
import re

import pytest

from estrela.llm import url_filter

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


@pytest.mark.parametrize("url, host, path", [
    (None, "", ""), ("no scheme/x", "", ""), ("HTTP://WWW.A.com/B?c#d", "www.a.com", "/B"), ("x://h#/p", "h", ""),
    ("x://h?q=/p", "h", ""), ("http://", "", ""), ("a://b/c://d", "b", "/c://d"), ("a://É.com", "É.com", "")])
def test_split(url, host, path):
    assert url_filter.split_url(url) == (host, path)


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://a.example.com/en/1", "example.com/en/", "block"), ("http://www.example.com/en/1", "www.example.com/en/", "allow"),
    ("http://m.www.example.com/en/1", "www.example.com/en/", "allow"), ("http://example.com/fr", "com/", "allow"),
    ("http://example.com", None, "allow"), ("http://notexample.com/en/", "com/", "allow"),
    ("http://x.net/es/porn", "net/es/", "block"), ("http://x.net/en/porn", None, "block"),
    ("http://x.net/en/pornography", None, "allow"), ("http://x.org/casino", None, "allow"),
    ("http://x.org/casino/casino", None, "allow"), ("http://x.org/casino-bonus", None, "block"), (None, None, "allow")])
def test_verdict(url, rule, verdict):
    judge = url_filter.UrlFilter(RULES, dict.fromkeys(url_filter.SOFT_TERMS, 1) | dict.fromkeys(url_filter.STRICT_TERMS, 2))
    assert judge.judge(url)[2:4] == (rule, verdict)


def test_long_urls_take_linear_time():
    judge = url_filter.UrlFilter(RULES, dict.fromkeys(url_filter.SOFT_TERMS, 1)).judge
    assert judge("http://" + "a." * 300_000 + "example.com/en/")[2] == "example.com/en/"
    assert judge("http://x.org/" + "bet-" * 300_000)[4] == ["bet"]


@pytest.mark.parametrize("host, terms", [
    ("essex.ac.uk", []), ("sussexcams.org", []), ("alphabet.com", []), ("therapist.org", []), ("onlinepokers.org", ["poker"]),
    ("24bets.org", ["bet"]), ("my-casino.hub.org", ["casino"]), ("pokerface.org", []), ("freesexchat.org", ["sex", "sexchat"])])
def test_terms_inside_joined_host_names(host, terms):
    assert url_filter.UrlFilter([], dict.fromkeys(url_filter.SOFT_TERMS, 1) | {"sexchat": 2}).judge(f"http://{host}/")[4] == terms


def plain_host_words(host, words):
    """Words on any complete split of a run of letters, by trying all splits."""
    def splits(run):
        return [[]] if not run else [[word, *rest] for word in words for form in (word, word + "s") if run.startswith(form)
                                     for rest in splits(run[len(form):])]
    return {word for run in re.findall("[a-z]+", host) for split in splits(run) for word in split}


def test_host_words_equal_all_splits():
    rng = random.Random(4)
    words = ["ab", "abc", "cd", "d", "bca", "a"]
    judge = url_filter.UrlFilter([], dict.fromkeys(words, 1), companions=(), harmless=())
    for _ in range(3_000):
        host = "".join(rng.choices("abcds-1.", k=rng.randrange(1, 10)))
        assert set(judge.judge(f"x://{host}")[4]) == plain_host_words(host, words), host


# Names of the kinds of site that the vocabulary is for, and harmless ones that look alike.  None served to choose its terms.
UNWANTED = """xxxtube.example bestpornvideos.example freehentai.example hotmilfs.example nudegirls.example adult-dating.example
live-sex-cams.example escorts-online.example teen-porn-hub.example sexymovies.example eroticvideos.example camgirls.example
sexdating.example bdsmclub.example vipescorts.example nakedteens.example lesbianvideos.example luckycasino.example
bestonlinecasino.example playpoker.example livebetting.example vegas-slots.example royalroulette.example bingocash.example
freeblackjack.example sportsbook-bonus.example bet-win.example topbookmakers.example jackpotcity.example lotterywinners.example
buyviagra.example cheapcialis.example discount-pharmacy.example genericpills.example order-tramadol.example buysteroids.example
instantloans.example fastpaydayloan.example cheap-replicas.example buybacklinks.example""".split()
HARMLESS = """essex.example middlesex-council.example sexual-health.example sex-education.example adulteducation.example
adult-learning.example girls-school.example hotel-girona.example women-in-science.example gambling-addiction-help.example
therapists.example expertsexchange.example penisland.example tibet-travel.example alphabet.example betterhomes.example
diabetes.example elizabeth-museum.example analytics.example canal-boats.example cocktails.example dickens-society.example
scunthorpe.example peacock-garden.example pharmacy-college.example student-loans.example loanwords.example timeslots.example
free-online-videos.example best-deals.example hot-chocolate.example livechat.example girlsfootball.example toyshop.example
sextant-sailing.example hospital-pharmacy.example lesbian-history.example webcam-weather.example nude-paintings-museum.example
swingers-jazz.example""".split()


def test_held_out_hosts():
    judge = url_filter.UrlFilter([], dict.fromkeys(url_filter.SOFT_TERMS, 1) | dict.fromkeys(url_filter.STRICT_TERMS, 2)).judge
    blocked = [{host for host in hosts if judge(f"https://www.{host}/")[3] == "block"} for hosts in (UNWANTED, HARMLESS)]
    assert len(blocked[0]) >= 0.9 * len(UNWANTED) and len(blocked[1]) <= 0.05 * len(HARMLESS)
