"""Judging web addresses against plain versions; all addresses are made up for the test."""

import itertools
import math

import pytest

from eventlens.llm import url_filter
from eventlens.llm.url_filter import AddressModel

URLS = ["http://a.Example.NET/en/1", "https://example.net/de/1?x=/en/", "http://example.net", "http://x.example.com/de/", "http://EXAMPLE.com/DE/",
        "https://b.org/fr/2#x", "http://borg/fr/", "http://notnet/", "ftp://free-bets.example.com/x", "http://freebets.example.com/x",
        "no address", "", None, "http://", "://net/", "a://b://net/", "http://citylibrary.example.org/en/3", "http://x.org?q=http://y.net/",
        "http://" + "é" * 5000 + ".com/", "http://a.com/\nline/b"]


@pytest.fixture(scope="module")
def model():
    return AddressModel({label: places.split() for label, places in url_filter.EXAMPLES.items()}, {"the": 0.1, "cat": 0.01})


def test_hosts_paths_and_rules(spark, model):
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(rows, url_filter.RULES, model).collect()}
    assert got[0].asDict().keys() == {"page_id", "url", "host", "path", "rule", "verdict"}
    for i, url in enumerate(URLS):
        rest = url.partition("://")[2] if url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].partition("?")[0].partition("#")[0]
        fits = [r for r in url_filter.RULES for d, _, p in [r.place.partition("/")]
                if (host == d or host.endswith("." + d)) and path.startswith("/" + p)]
        rule = max(fits, key=lambda r: len(r.place), default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule and rule.place)
        assert got[i].verdict == (rule.verdict if rule else "block" if model.blocks(host + path) else "allow")
    assert (got[8].verdict, got[9].verdict, got[16].verdict, got[12].verdict) == ("block", "block", "allow", "allow")


def test_split_is_the_likeliest_of_all():
    share = {"a": 0.2, "ab": 0.1, "b": 0.01, "abc": 0.002, "ca": 0.05, "bca": 0.03}

    def chance(words):
        return sum(math.log(share.get(w) or url_filter.UNKNOWN_WORD * url_filter.UNKNOWN_LETTER ** len(w)) for w in words)

    for name in map("".join, itertools.product("abc", repeat=6)):
        splits = [[name[i:j] for i, j in itertools.pairwise([0, *cuts, 6])] for n in range(6) for cuts in itertools.combinations(range(1, 6), n)]
        assert chance(url_filter.split_words(name, share)) == pytest.approx(max(map(chance, splits)))
    assert url_filter.split_words("", share) == []


def test_new_combinations_are_told_apart(model):
    """None of these is an example; the words run together."""
    unwanted = ["cheapcasino.com/win", "betsbonus.org", "www.adultchat.com/live", "pillssale.com", "clicktracker.com/spam"]
    wanted = ["dailymaps.com/world", "gardenrecipes.org", "www.villagemuseum.com/visit", "newsjournal.com", "booksarchive.com/the/cat"]
    assert all(map(model.blocks, unwanted)) and not any(map(model.blocks, wanted))


def test_word_shares_leave_out_markup(spark):
    html = ["<p class='no'>Cat cat</p><script>no()</script><!-- no --> dog &amp; é", None, "", "<" * 100_000 + " cat", "<!-- no", "<style>no"]
    assert url_filter.count_words(spark.createDataFrame([(h,) for h in html], "html string")) == {"cat": 0.6, "dog": 0.2, "é": 0.2}


def test_empty_table(spark, tmp_path, model):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert url_filter.judged_pages(spark, str(tmp_path)).columns == ["page_id", "host", "path", "rule", "verdict"]
    assert url_filter.judged_pages(spark, str(tmp_path)).count() == 0
