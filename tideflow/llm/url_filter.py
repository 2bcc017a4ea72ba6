"""Allow or block URLs by rules, and by a model where no rule speaks.

A rule names a host and the beginning of a path; it fits the host and all its subdomains, and
the longest rule that fits decides. All other URLs are judged by a logistic regression on
hashed character n-grams of host and path, trained from a small table of labelled URLs.

Null URLs and those without ``://`` have an empty host and path; no rule fits them and the
model judges them like any other. Rows and their other columns stay.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import workers_ready

SLOTS = 1 << 14  # of the hashed n-grams
LENGTHS = (3, 4, 5)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL."""
    rest = F.coalesce(F.regexp_extract(url.cast("string"), "(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, start = text.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def slots(host: str, path: str) -> np.ndarray:
    """The slots of the distinct n-grams of a URL; those of host and path differ."""
    marked = f"^{host}$".encode(), f"{path}\n".encode()
    found = {zlib.crc32(part[i:i + n]) % SLOTS for part in marked for n in LENGTHS for i in range(len(part) - n + 1)}
    return np.array(sorted(found) or [0])


class UrlModel:
    """Logistic regression; rows are scaled to length 1, so long URLs weigh no more than short ones."""

    def __init__(self):
        self.weights, self.constant = np.zeros(SLOTS), 0.0

    def fit(self, urls: list[tuple[str, str]], blocked: list[int], ridge: float = 1e-4, rounds: int = 2000) -> "UrlModel":
        found = [slots(*u) for u in urls]
        sizes = np.array([len(f) for f in found])
        column, row = np.concatenate(found), np.repeat(np.arange(len(found)), sizes)
        value, target = np.repeat(1 / np.sqrt(sizes), sizes), np.array(blocked, float)
        for _ in range(rounds):
            error = _sigmoid(np.bincount(row, value * self.weights[column], len(found)) + self.constant) - target
            self.weights -= 2 * (np.bincount(column, value * error[row], SLOTS) / len(found) + ridge * self.weights)
            self.constant -= error.mean()
        return self

    def probability(self, urls: list[tuple[str, str]]) -> np.ndarray:
        found = [slots(*u) for u in urls]
        return _sigmoid(np.array([self.weights[f].sum() / np.sqrt(len(f)) for f in found]) + self.constant)


def judged(urls: DataFrame, labelled: DataFrame, rules: dict[str, str], url_col: str = "url",
           most_labelled: int = 10_000) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (allow or block).

    ``labelled`` has ``url`` and ``blocked`` (1 or 0); at most ``most_labelled`` rows of it are
    learned from, so the driver holds a bounded number. Without any, the model allows all.
    """
    workers_ready(urls.sparkSession)
    host, path = url_parts(F.col("url"))
    known = (labelled.where("blocked IN (0, 1)").select(host.alias("host"), path.alias("path"), F.col("blocked").cast("int"))
             .distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(most_labelled).collect())
    model = UrlModel()
    if known:
        model.fit([(r.host, r.path) for r in known], [r.blocked for r in known])
    else:
        model.constant = -1.0

    def score(batches):
        for b in batches:
            pairs = list(zip(b["host"].to_pylist(), b["path"].to_pylist()))
            yield b.append_column("block_score", pa.array(model.probability(pairs), pa.float64()))

    kept = urls.drop("host", "path", "rule", "block_score", "verdict", *(() if url_col == "verdict" else ("__verdict",)))
    host, path = url_parts(F.col(url_col))
    parts = kept.withColumns({"host": host, "path": path})
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "__verdict": verdict})
    scored = parts.mapInArrow(score, ", ".join([*(f"`{c}` {t}" for c, t in parts.dtypes), "block_score DOUBLE"]))
    by_model = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("__verdict", by_model)).drop("__verdict")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


# What to block and what to allow, as a start for the model; all names are made up.
# Both lists hold the same subdomains, which say nothing.
BLOCKED_URLS = """
http://blog.grand-casino.example/slots/12
https://casino-spins.example.org/en/3
http://m.royalcasino.example.net/fr/roulette
https://casinobonus.example.com/de/77
http://www.online-poker.example.org/table/9
https://poker-jackpot.example.net/en/4
http://blog.jackpot-slots.example.com/win/
https://win-big-money.example.org/en/1
http://m.lucky-win.example.net/es/8
http://sports-betting.example.com/odds/7
https://www.bets-today.example.org/en/22
http://bestbets.example.net/de/odds.html
https://blog.free-spins.example.com/en/5
http://free-money-now.example.org/claim
https://m.free-gift-cards.example.net/en/6
http://get-free-coins.example.com/es/2
https://www.pills-online.example.com/en/31
http://discount-pills.example.net/buy/5
https://blog.diet-pills.example.org/fr/9
http://cheap-meds.example.com/en/12
https://m.cheap-watches.example.net/replica/3
http://cheap-viagra.example.org/en/order
https://www.no-prescription-pharmacy.example.net/de/4
http://replica-bags.example.com/sale/
https://blog.adult-videos.example.org/en/18
http://adult-chat.example.com/cam/7
https://m.adultdating.example.net/fr/6
http://xxx-cams.example.org/en/69
https://www.sexy-singles.example.com/de/2
http://hot-porn.example.net/watch/11
https://blog.porn-tube.example.org/en/3
http://escort-girls.example.com/es/5
https://m.ads-server.example.net/click/88
http://ads.bannerfeed.example.com/en/1
https://www.popup-ads.example.org/serve.html
http://adserver-track.example.net/px/4
https://blog.tracker-pixel.example.com/track/9
http://click-track.example.org/en/redirect
https://m.tracking-links.example.net/fr/17
http://affiliate-clicks.example.com/go/6
https://www.spam-mailer.example.org/en/2
http://bulk-spam.example.net/send/
https://blog.seo-spam-links.example.com/de/8
http://link-farm.example.org/en/55
https://m.content-farm.example.net/es/article/1
http://click-farm.example.com/en/9
https://www.buy-followers.example.org/fr/3
http://fast-loans.example.net/apply/2
https://blog.payday-loans.example.com/en/7
http://crypto-doubler.example.org/de/invest
https://m.get-rich-quick.example.net/en/4
http://miracle-cure.example.com/es/order/6
https://www.warez-downloads.example.org/crack/5
http://keygen-crack.example.net/en/13
https://blog.free-movies-hd.example.com/fr/stream
http://account-verify-login.example.org/bank/
https://m.prize-winner.example.net/en/claim/2
http://lottery-winner.example.com/de/1
https://www.adult-photos.example.com/en/40
http://adult-shop.example.org/fr/2
https://blog.adult-stories.example.net/de/16
http://adults-only.example.com/es/9
https://m.adult.example.org/en/7
http://spam-blast.example.org/fr/12
https://www.spam-sender.example.com/en/61
http://comment-spam.example.net/de/3
https://blog.ads-network.example.org/es/20
http://best-ads.example.com/en/8
https://m.sports-bets.example.com/fr/14
http://casino.example.net/en/21
https://www.pills.example.org/de/10
"""
ALLOWED_URLS = """
https://www.citynews.example/politics/2024/a.html
http://blog.harbour.example.com/en/12
https://m.weather.example.net/de/77
https://docs.library.example.org/en/3
http://wiki.gardening.example.net/fr/roses
https://www.university.example.org/courses/9
http://museum.example.com/es/8
https://recipes.example.net/en/22/bread.html
http://blog.mountains.example.org/de/5
https://history.example.com/en/1815
http://www.townhall.example.net/fr/notices/6
https://m.football.example.com/en/31
http://science.example.org/articles/5
https://physics.example.net/en/14
http://therapy.example.org/en/90
https://blog.theatre.example.com/fr/4
http://www.thinking.example.net/en/452
https://station.example.org/de/18.html
http://m.nation.example.com/en/7
https://education.example.net/es/2
http://tradition.example.com/en/608/
https://blog.translation.example.org/fr/33
http://www.other.example.com/de/246
https://weaver.example.net/en/9
http://thread.example.org/en/801
https://m.hearth.example.net/es/15
http://blog.northern.example.com/en/64.html
https://www.earth.example.org/fr/370
http://theory.example.net/de/11
https://instrument.example.com/en/955
http://www.engineering.example.org/en/48/
https://blog.hospital.example.net/de/6
http://health.example.org/en/advice/3
https://m.painting.example.com/fr/29
http://music.example.net/en/712
https://www.river.example.org/es/84
http://blog.railway.example.com/de/130
https://astronomy.example.net/en/66
http://m.kitchen.example.org/fr/207
https://parents.example.com/en/540
http://www.language.example.net/es/91
https://blog.insurance-law.example.org/en/17
http://open-source.example.com/en/docs/4
https://local-history.example.net/de/23
http://city-council.example.org/fr/minutes/8
https://www.book-club.example.com/en/35
http://bird-watching.example.net/es/12
https://blog.long-distance.example.org/en/702
http://m.school-meals.example.com/de/3
https://public-transport.example.net/fr/58
http://www.farming.example.org/en/19
https://adventure.example.com/de/44
http://blog.address-book.example.net/en/5
https://winter-sports.example.org/es/73
http://www.freedom.example.com/en/461
https://better-homes.example.net/fr/26
http://m.trade-union.example.org/de/9
https://www.spanish.example.com/es/118
http://m.gathering.example.org/fr/84
https://blog.withthem.example.com/en/3120
http://another.example.net/en/275.html
https://www.question.example.org/de/690
http://action.example.com/fr/1504/
https://m.therapist.example.net/en/88
http://authors.example.org/es/2033
https://blog.weathering.example.com/de/417
http://www.breath.example.net/fr/956
https://thousand.example.org/en/6401
http://m.method.example.com/es/320
https://north-sea.example.net/en/71
http://blog.father-and-son.example.org/fr/8
"""
