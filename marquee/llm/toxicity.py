"""Score toxicity by weak supervision.

Voters are many weak signs of toxicity: words that labelled toxic texts use far
more often than others, and patterns over them.  A generative model explains
the votes of all sampled texts by a hidden class; it estimates how often each
voter fires in either class and how strongly voters repeat each other, and
gives each text a posterior label.  A linear classifier trained on these labels
then scores whole texts.
"""

from __future__ import annotations

import dataclasses
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import hashed_sample, whole_text
from marquee.storage import saved

#: Texts that models are fitted on at most: labelled ones to find voters, and all.
LABELLED_TEXTS = 20_000
VOTING_TEXTS = 20_000
LEXICON_WORDS = 400
#: Least log-likelihood ratio of a word to become a voter.
LEAST_EVIDENCE = 15.0
#: Insults that vote from the start, however few labels there are.
SEED_WORDS = ("idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "imbecile", "dumb")
_WORD = re.compile(r"[^\W\d_]+")
_PATTERNS = 3


@dataclasses.dataclass
class Classifier:
    lexicon: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        margin = features(votes(texts, self.lexicon)) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def lexicon(labelled: DataFrame, size: int = LEXICON_WORDS, least: float = LEAST_EVIDENCE) -> list[str]:
    """The words that speak most for toxic texts.

    ``labelled`` has ``text`` and ``toxic``.  A word's evidence is the
    log-likelihood ratio of its use in toxic texts against its overall use.
    """
    toxic = F.col("toxic") == 1
    n, n_toxic = labelled.agg(F.count(F.lit(1)), F.count_if(toxic)).first()
    if not 0 < n_toxic < n:
        return sorted(SEED_WORDS)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = labelled.select(toxic.alias("toxic"), F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if("toxic").cast("double").alias("hits"), F.count(F.lit(1)).cast("double").alias("uses")
    )
    base = n_toxic / n
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    misses = F.col("uses") - F.col("hits")
    evidence = 2 * (part(F.col("hits"), F.col("uses") * base) + part(misses, F.col("uses") * (1 - base)))
    strong = counts.where((F.length("word") > 1) & (F.col("hits") > 3 * base * F.col("uses")) & (F.col("hits") > 4 * misses))
    found = strong.select("word", evidence.alias("evidence")).where(F.col("evidence") >= least)
    best = found.orderBy(F.desc("evidence"), "word").limit(size).collect()
    return sorted({row["word"] for row in best} | set(SEED_WORDS))


def votes(texts: pd.Series, words: dict[str, int]) -> np.ndarray:
    """How often each text uses each word, then the patterns.

    Patterns are: two different words of the lexicon, three of them, and a
    lexicon word in one of fifty words.
    """
    table = np.zeros((len(texts), len(words) + _PATTERNS), dtype=np.float32)
    for row, text in enumerate(texts):
        said = _WORD.findall(text.lower())
        hits = Counter(words[word] for word in said if word in words)
        for column, count in hits.items():
            table[row, column] = count
        table[row, -3:] = len(hits) >= 2, len(hits) >= 3, 50 * sum(hits.values()) >= max(len(said), 1)
    return table


def features(table: np.ndarray) -> np.ndarray:
    return np.log1p(table, dtype=np.float32)


def posterior(voted: np.ndarray, known: np.ndarray, texts: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The chance of each text to be toxic under the generative label model.

    ``voted`` is a boolean table with a row for texts with equal votes, and
    ``texts`` says how many they are; ``known`` has 0 or 1 for labelled texts
    and NaN for others.  Expectation maximisation estimates the
    firing rates of each voter in either class.  A voter's say is divided by
    the sum of its correlations with all voters inside the toxic class, so
    voters that repeat each other count as one.
    """
    fired = voted.astype(np.float32)
    labelled = ~np.isnan(known)
    start = np.where(fired.any(axis=1), 0.9, 0.05)
    chance = np.where(labelled, known, start)
    for _ in range(rounds):
        toxic, clean = (texts * chance).astype(np.float32), (texts * (1 - chance)).astype(np.float32)
        mass = toxic.sum(), clean.sum()
        rates = [(weight @ fired + 0.01 * share) / (total + share) for weight, total, share in ((toxic, mass[0], 1.0), (clean, mass[1], 0.1))]
        # Voters are signs of toxicity, so they never speak for the clean class.
        rates[0] = np.maximum(rates[0], np.minimum(2 * rates[1], 0.99))
        centred = (fired - rates[0].astype(np.float32)) * np.sqrt(toxic)[:, None]
        spread = centred.T @ centred
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        repeated = np.clip(spread / scale[:, None] / scale, 0, 1).sum(axis=1)
        say = 1 / np.maximum(repeated, 1)
        fire, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        margin = np.log((mass[0] + 1) / (mass[1] + 1)) + fired @ (say * fire) + (1 - fired) @ (say * silent)
        if 0 < known[labelled].sum() < labelled.sum():
            # Labelled texts set the scale, which correlated votes distort.
            slope, level = train_linear(margin[labelled, None] / margin.std(), known[labelled], texts[labelled])
            margin = slope[0] * margin / margin.std() + level
        chance = np.where(labelled, known, 1 / (1 + np.exp(-margin)))
    return 1 / (1 + np.exp(-margin))


def train_linear(
    table: np.ndarray, chance: np.ndarray, texts: np.ndarray, steps: int = 300, ridge: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient descent."""
    x = np.hstack([table, np.ones((len(table), 1))]).astype(np.float32)
    share = (texts / texts.sum()).astype(np.float32)
    rate = 4 / max(np.linalg.eigvalsh((x * share[:, None]).T @ x)[-1], 1e-9)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (share * (1 / (1 + np.exp(-x @ ahead.astype(np.float32))) - chance)) + ridge * ahead
        new = ahead - rate * slope
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights[:-1], float(weights[-1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    labelled_texts: int = LABELLED_TEXTS,
    voting_texts: int = VOTING_TEXTS,
) -> Classifier:
    """Find voters, explain their votes, and train the classifier.

    ``labels`` holds only rows that may be learned from.  The texts come from
    samples by a hash of the id, bounded by ``labelled_texts`` and
    ``voting_texts``.  Null labels and texts are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic is not null")
    known = saved(hashed_sample(known, labelled_texts, "id"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    labelled = saved(texts.join(known, "id"))
    words = {word: i for i, word in enumerate(lexicon(labelled))}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = votes(batch["text"], words)
            packed = [row.tobytes() for row in np.minimum(counts, 255).astype(np.uint8)]
            yield pd.DataFrame({"toxic": batch["toxic"].astype("float64"), "votes": packed})

    others = hashed_sample(docs.select(F.col(id_col).alias("id")), voting_texts, "id")
    unlabelled = texts.join(saved(others), "id").join(known, "id", "left_anti").withColumn("toxic", F.lit(None).cast("int"))
    sample = labelled.select("text", "toxic").unionByName(unlabelled.select("text", "toxic"))
    voted = sample.mapInPandas(vote, "toxic double, votes binary")
    # Most texts have no votes at all; equal votes reach the driver once.
    voted = voted.groupBy("toxic", "votes").count().toPandas()
    if not len(voted):
        return Classifier(words, np.zeros(len(words) + _PATTERNS), -5.0)
    table = np.frombuffer(b"".join(voted["votes"]), dtype=np.uint8).reshape(len(voted), -1)
    texts = voted["count"].to_numpy(dtype=float)
    chance = posterior(table > 0, voted["toxic"].to_numpy(dtype=float), texts)
    return Classifier(words, *train_linear(features(table), chance, texts))


def score_texts(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher: more likely toxic) of every document.

    Null texts count as empty and get the score of a text without any vote.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")

    return docs.select(F.col(id_col), score(whole_text(text_col)).alias("score"))
