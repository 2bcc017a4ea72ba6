"""Toxicity scores by weak supervision.

1. *Voters.* From a bounded sample of labelled texts, every word and word beginning that
   stands almost only in toxic ones becomes a voter: word entries are lexicon voters,
   beginnings are pattern voters.
2. *Label model.* A generative model of the votes, fitted by expectation maximisation,
   estimates how often each voter speaks up on toxic and on clean texts. Voters that agree
   more than their accuracies explain are correlated and share their weight. The result is
   a probability for each text of the sample.
3. *Classifier.* A logistic regression over the voters' words learns those probabilities
   and scores every whole text of the table.

Only the text decides a score. Texts that are null, empty or without any voter's word get
the score of a text about which nothing speaks. Rows and their other columns stay.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import workers_ready

BEGINNINGS = range(3, 9)
_WORD = re.compile(r"[^\W\d_]+")


def entries(text: str | None, lengths=BEGINNINGS) -> set[str]:
    """The words of a text and, marked with ``*``, their beginnings of the given lengths."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in lengths))


def find_voters(texts: list[tuple[str, ...]], toxic: np.ndarray, most: int = 256, odds: float = 25.0,
                common: float = 0.04) -> list[str]:
    """Entries at least ``odds`` times as frequent in toxic texts as in clean ones.

    Each next voter is the one found in most toxic texts that no earlier voter speaks up
    on, so a text that was copied often cannot make its own chance words into voters. Words
    that stand in a share ``common`` of all toxic texts are voters in any case.
    """
    in_toxic, in_clean = Counter(), Counter()
    for found, y in zip(texts, toxic):
        (in_toxic if y else in_clean).update(found)
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    support = max(2, n_toxic // 300)
    telling = {e for e, n in in_toxic.items()
               if n >= support and n / n_toxic >= odds * (in_clean[e] + 0.1) / n_clean}
    where = defaultdict(set)  # of the entries that can become voters only; the others would fill the memory
    for i, (found, y) in enumerate(zip(texts, toxic)):
        if y:
            for e in telling.intersection(found):
                where[e].add(i)

    def rank(entry, left):  # of equals, the whole word and then the longer beginning
        return 2 * in_clean[entry] - left, entry.endswith("*"), -len(entry), entry

    queue = [rank(e, len(at)) for e, at in where.items()]
    heapq.heapify(queue)
    heard, voters = set(), []
    while queue and len(voters) < most:
        entry = heapq.heappop(queue)[3]
        left = len(where[entry] - heard)
        if left < support:
            continue
        now = rank(entry, left)
        if queue and now > queue[0]:
            heapq.heappush(queue, now)
            continue
        voters.append(entry)
        heard |= where[entry]
    often = sorted(e for e, n in in_toxic.items()
                   if not e.endswith("*") and not in_clean[e] and n >= max(4, common * n_toxic))
    return list(dict.fromkeys([*voters, *often]))[:most]


class LabelModel:
    """Two classes, voters that speak up with a rate of their own in each."""

    def fit(self, votes: np.ndarray, labels: np.ndarray, share: float, rounds: int = 50) -> "LabelModel":
        """``labels`` only hold the rates near what was counted; otherwise the classes could drift to other topics."""
        self.prior = np.log(share / (1 - share))
        counted = [(w @ votes + 0.05) / (w.sum() + 1) for w in (labels, 1 - labels)]
        belief = np.where(votes.any(1), 0.95, 0.01)
        for _ in range(rounds):
            self.rates = [(w @ votes + 3 * w.sum() * c) / (4 * w.sum() + 1e-9)
                          for w, c in zip((belief, 1 - belief), counted)]
            self.weight = np.ones(votes.shape[1])
            if votes.shape[1] > 1:
                rest = votes - belief[:, None] * self.rates[0] - (1 - belief)[:, None] * self.rates[1]
                spread = np.sqrt((rest ** 2).mean(0)) + 1e-6
                together = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread) - 0.3, 0, 1)
                np.fill_diagonal(together, 1)
                self.weight = 1 / together.sum(1)
            new = self.probability(votes)
            if np.abs(new - belief).max() < 1e-4:
                break
            belief = new
        return self

    def probability(self, votes: np.ndarray) -> np.ndarray:
        hit, false = (np.clip(r, 1e-4, 1 - 1e-4) for r in self.rates)
        yes, no = np.log(hit / false), np.log((1 - hit) / (1 - false))
        # What voters say adds up by weight; silence speaks for clean, though never against a word that was found.
        heard = votes @ (self.weight * yes)
        silent = (1 - votes) @ (self.weight * no)
        return _sigmoid(self.prior + heard + np.where(votes.any(1), 0, silent))


def fit_classifier(votes: np.ndarray, target: np.ndarray, ridge: float = 1e-4, rounds: int = 30) -> np.ndarray:
    """Logistic regression on probabilities by Newton's method; the last weight is the constant."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    w = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], ridge * len(x) / 10)
    keep[-1] = 1e-6
    for _ in range(rounds):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(keep), x.T @ (target - p) - keep * w)
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-4:
            break
    return w


def train(texts: list[str], toxic: list[int], share: float) -> dict[str, float]:
    """Weights of the voters' entries and, under ``""``, the constant."""
    one = {}  # texts share the string of each entry
    found, labels = [tuple(one.setdefault(e, e) for e in entries(t)) for t in texts], np.array(toxic, float)
    voters = find_voters(found, labels)
    if not voters:
        return {"": float(np.log(share / (1 - share)))}
    place = {e: i for i, e in enumerate(voters)}
    votes = np.zeros((len(found), len(voters)))
    for i, f in enumerate(found):
        votes[i, [place[e] for e in f if e in place]] = 1
    believed = LabelModel().fit(votes, labels, float(np.clip(labels.mean(), 0.01, 0.99))).probability(votes)
    weights = fit_classifier(votes, believed)
    return dict(zip([*voters, ""], weights.tolist()))


def score(texts: list[str | None], weights: dict[str, float]) -> np.ndarray:
    known = weights.keys() - {""}
    lengths = {len(e) - 1 for e in known if e.endswith("*")}
    return _sigmoid(np.array([weights[""] + sum(sorted(weights[e] for e in known & entries(t, lengths)))
                              for t in texts], float))


def scored(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
           most_toxic: int = 1500, most_clean: int = 3000) -> DataFrame:
    """``docs`` with ``score DOUBLE``; learns from at most ``most_toxic`` and ``most_clean`` labelled rows.

    ``labels`` has ``id_col`` and ``toxic`` (1 or 0, others are ignored); ``usable`` tells
    which of its rows may be learned from. Without usable labels every score is 0.
    """
    workers_ready(docs.sparkSession)
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select(
        F.col(id_col).alias("__id"), F.col("toxic").cast("int").alias("__toxic")).dropDuplicates(["__id"])
    counts = {r[0]: r[1] for r in known.groupBy("__toxic").count().collect()}
    weights = {"": -50.0}
    if counts.get(1):
        drawn = [known.where(F.col("__toxic") == y).orderBy(F.xxhash64("__id"), "__id").limit(n)
                 for y, n in ((1, most_toxic), (0, most_clean))]
        # Bounded by the two limits above, hence the broadcast.
        sample = (docs.select(F.col(id_col).alias("__id"), F.col(text_col).cast("string").alias("text"))
                  .join(F.broadcast(drawn[0].unionAll(drawn[1])), "__id").orderBy("__id", "text").toArrow())
        share = (counts[1] + 1) / (sum(counts.values()) + 2)
        if sample.num_rows:
            weights = train(sample["text"].to_pylist(), sample["__toxic"].to_pylist(), share)

    def run(batches):
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                yield part.append_column("score", pa.array(score(part[text_col].to_pylist(), weights)))

    docs = docs.drop("score")
    return docs.mapInArrow(run, ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes), "score DOUBLE"]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
