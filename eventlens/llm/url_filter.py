"""Judging web addresses: a list of rules first, then naive Bayes over the words of host and path.

Hosts run words together. The likeliest split under word frequencies, counted over the texts of all
pages, takes them apart again; so ``cheappills`` and ``cheap-pills`` are judged alike.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from eventlens.llm.tables import written
from eventlens.llm.textbatch import append_columns

LEAST_SHARE = 1e-5
"""Words rarer than this among all words are left out, so there are at most 100,000 of them."""
LONGEST_WORD = 24
UNKNOWN_WORD, UNKNOWN_LETTER = 1e-6, 0.05
"""Probability of a word that was never counted, and of each letter in it."""
SMOOTHING = 0.5
REMEMBERED_NAMES = 100_000
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
NAME = re.compile(r"[^\W\d_]+")

EXAMPLES = {
    # Web addresses made up to show what is to be blocked (true) and what is not.
    True: """cheap-pills.example/buy-now online-casino.example/bonus free-bets.example/win adult-cams.example/live
             ads-track.example/click spam-farm.example/links sexy-singles.example/chat payday-loans.example/fast
             replica-watches.example/sale poker-win.example/jackpot porn-tube.example/video viagra-shop.example/order
             betting-tips.example/odds free-crack.example/download ad-server.example/banner tracker-pixel.example/track
             hot-adult-dating.example/meet pills-pharmacy.example/discount slots-casino.example/spin xxx-movies.example/free""",
    False: """city-library.example/books daily-news.example/world open-university.example/research garden-club.example/plants
              science-museum.example/visit health-service.example/advice cooking-school.example/recipes travel-guide.example/maps
              football-club.example/results history-archive.example/letters weather-report.example/today music-festival.example/programme
              public-radio.example/podcast code-forum.example/questions village-council.example/meetings book-review.example/authors
              free-encyclopedia.example/article data-journal.example/issue win-the-race.example/story fast-trains.example/timetable""",
}


class Rule(NamedTuple):
    """``place`` is a host and the start of a path, such as ``example.org/en/``."""

    place: str
    verdict: str


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule whose host is this one or a parent domain and whose path begins this path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        domain, slash, start = rule.place.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule.place)).otherwise(found)
    return found


def count_words(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Share of every word among the words of all pages' visible texts, if at least ``LEAST_SHARE``."""
    letters = F.regexp_replace(F.lower(F.regexp_replace(html, MARKUP, " ")), r"[^\p{L}]+", " ")
    counted = written(pages.select(F.explode(F.split(letters, " ")).alias("word"))
                      .where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")), "page-words")
    total = counted.agg(F.sum("n")).first()[0] or 0
    return {row["word"]: row["n"] / total for row in counted.where(F.col("n") >= total * LEAST_SHARE).collect()}


def split_words(name: str, share: dict[str, float]) -> list[str]:
    """The likeliest split of a name into words that are drawn one by one by their share."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        choices = []
        for start in range(max(0, end - LONGEST_WORD), end):
            known = share.get(name[start:end]) or UNKNOWN_WORD * UNKNOWN_LETTER ** (end - start)
            choices.append((best[start][0] + math.log(known), start))
        best.append(max(choices))
    found, end = [], len(name)
    while end:
        start = best[end][1]
        found.append(name[start:end])
        end = start
    return found[::-1]


class AddressModel:
    """Multinomial naive Bayes over the words of addresses.

    ``examples`` is a small labelled list: addresses that are to be blocked (true) and others. Words
    that no example has tell nothing. ``share`` has the word frequencies; words of the examples count
    as known ones.
    """

    def __init__(self, examples: dict[bool, list[str]], share: dict[str, float]):
        taught = {label: Counter(word for place in places for word in NAME.findall(place.lower())) for label, places in examples.items()}
        words = taught[True] | taught[False]
        self.share = dict.fromkeys(words, LEAST_SHARE) | share
        totals = {label: taught[label].total() + SMOOTHING * len(words) for label in taught}
        self.lean = {word: math.log((taught[True][word] + SMOOTHING) / totals[True])
                     - math.log((taught[False][word] + SMOOTHING) / totals[False]) for word in words}
        self.prior = math.log((len(examples[True]) or SMOOTHING) / (len(examples[False]) or SMOOTHING))
        self.names: dict[str, float] = {}

    def _lean_of(self, name: str) -> float:
        if name not in self.names:
            if len(self.names) >= REMEMBERED_NAMES:
                self.names.clear()
            self.names[name] = sum(self.lean.get(word, 0.0) for word in split_words(name, self.share))
        return self.names[name]

    def blocks(self, place: str) -> bool:
        """Whether blocking is likelier than not; a tie, as with no known word, is allowed."""
        return self.prior + sum(map(self._lean_of, NAME.findall(place.lower()))) > 1e-9


@lru_cache(maxsize=1)
def _model(pickled: bytes) -> AddressModel:
    """One per Python worker, so that names stay split between batches."""
    return pickle.loads(pickled)


def judge(pages: DataFrame, rules: list[Rule], model: AddressModel, url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``block`` or ``allow``).

    The longest fitting rule decides; without one, the model does. An address that is null or has no
    ``://`` has an empty host and path and is allowed. Repeated rows are judged each; input columns of
    the same names are replaced. ``rules`` is a short list: each is tested on every row.
    """
    new = ("host", "path", "rule", "verdict")
    kept = [c for c in (pages.columns if keep is None else keep) if c.lower() not in (*new, "__blocked", "__place")]
    host, path = host_and_path(url)
    placed = pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"))
    placed = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("__place", F.concat("host", "path"))
    shared = pages.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def compute(places: pa.Array) -> dict[str, pa.Array]:
        blocks = _model(shared.value).blocks
        return {"__blocked": pa.array([blocks(place) for place in places.to_pylist()], pa.bool_())}

    judged = append_columns(placed, "__place", compute, [StructField("__blocked", BooleanType(), False)], [*kept, "host", "path", "rule"])
    verdict = F.when(F.col("__blocked"), "block").otherwise("allow")
    for rule in rules:
        verdict = F.when(F.col("rule") == rule.place, rule.verdict).otherwise(verdict)
    return judged.select(*[F.col(f"`{c}`") for c in kept], "host", "path", "rule", verdict.alias("verdict"))


RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page; word frequencies come from the texts of all pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    model = AddressModel({label: places.split() for label, places in EXAMPLES.items()}, count_words(pages))
    return judge(pages, RULES, model, keep=["page_id"])
