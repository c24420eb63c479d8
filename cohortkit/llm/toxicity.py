"""Toxicity severity by cumulative-link ordinal regression on the words of a text.

The model keeps one weight per word and ordered thresholds, so that
``P(grade > k) = sigmoid(sum of the weights of the text's words - threshold[k])`` for all
grades alike; the expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import free_name, settle

SAMPLE = 20_000    # labelled documents used for fitting, at most
SEEN_IN = 5        # labelled documents that must hold a term
TELLING = 3.0      # standard deviations by which its share of toxic texts must differ


def terms(text: Column) -> Column:
    """The distinct lower-case words of a text and, marked by ``~``, the first four letters
    of the longer ones, which inflected and compound forms share.  None for NULL."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > 4), lambda w: F.concat(F.substring(w, 1, 4), F.lit("~")))
    return F.array_distinct(F.concat(words, stems))


def _finder(known: list[str]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function that finds ``known`` terms in texts' terms: the texts' and terms' places."""
    known = pa.array(known, pa.string())

    def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        place = pc.fill_null(pc.index_in(texts.flatten(), value_set=known), -1).to_numpy()
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(texts).to_numpy())
        return text[place >= 0], place[place >= 0]
    return find


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def score(self, docs: DataFrame, severity: str = "severity", toxic: str = "toxic") -> DataFrame:
        """``docs`` with ``severity`` (expected grade) and ``toxic`` (grade over 0 likelier
        than not).  Every row stays.  A text is toxic only if its words speak for it, so a NULL
        or empty one never is.  Columns of these two names are replaced."""
        find, weights = _finder(list(self.weights)), np.array([*self.weights.values()], float)

        def total(texts: pa.Array) -> pa.Array:
            text, place = find(texts)
            return pa.array(np.bincount(text, weights[place], len(texts)).astype(float))

        link = free_name(docs, "link")
        total = F.arrow_udf(total, "double").asNondeterministic()  # or a filter on the result would compute it again
        above = lambda threshold: 1 / (1 + F.exp(threshold - F.col(link)))
        return docs.withColumn(link, total(terms(F.col("text")))).withColumns({
            severity: sum((above(t) for t in self.thresholds[1:]), above(self.thresholds[0])),
            toxic: (above(self.thresholds[0]) >= 0.5) & (F.col(link) > 0),
        }).drop(link)


def fit_ordinal(text: np.ndarray, term: np.ndarray, width: int, grade: np.ndarray, penalty: float = 1.0, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``width`` terms and ordered thresholds that fit grades 0..K to the texts.

    ``text`` and ``term`` say which text holds which term.  Minimises the summed log loss of
    the K questions "is the grade above k?" with shared weights, plus an L2 penalty, by
    accelerated gradient steps.  A threshold whose grade is as rare is as high, so the
    thresholds come out in order.
    """
    by_text = lambda weights: np.bincount(text, weights[term], len(grade))
    by_term = lambda errors: np.bincount(term, errors[text], width)
    above = (grade[:, None] > np.arange(grade.max())).astype(float)
    share = above.mean(axis=0).clip(1e-4, 1 - 1e-4)
    weights, thresholds = np.zeros(width), np.log((1 - share) / share)
    w, t = weights.copy(), thresholds.copy()
    longest = np.ones(width)  # the direction in which texts differ most bounds the step
    for _ in range(30):
        longest = by_term(by_text(longest / np.linalg.norm(longest)))
    size = 1 / (0.25 * above.shape[1] * (1.05 * np.linalg.norm(longest) + len(grade)) + penalty)
    for step in range(steps):
        error = 1 / (1 + np.exp(t - by_text(w)[:, None])) - above
        new_w, new_t = w - size * (by_term(error.sum(axis=1)) + penalty * w), t + size * error.sum(axis=0)
        pull = step / (step + 3)
        w, t = new_w + pull * (new_w - weights), new_t + pull * (new_t - thresholds)
        weights, thresholds = new_w, new_t
    return weights, np.maximum.accumulate(thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit a model to documents labelled ``toxic`` 0 or 1.

    At most ``sample`` labelled documents are used, chosen by a hash of ``doc_id``.  Every term
    that five of them hold gets a weight, if it tells toxic from clean texts by more than
    chance.  The labels only tell toxic from clean; among toxic
    texts those with more words typical of toxic texts than the median get grade 2, the others
    grade 1.  Labels without document, ``doc_id`` or ``toxic`` are ignored, and of documents
    with one ``doc_id`` the first text counts.  Without both kinds of label the model finds
    nothing toxic.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    held = settle(texts.select("doc_id", "toxic", terms(F.col("text")).alias("terms")), "labelled-terms")  # at most `sample` rows
    words = held.select("toxic", F.explode("terms").alias("word")).where("word <> ''")
    total = {r["toxic"]: r["count"] for r in held.groupBy("toxic").count().collect()}
    if set(total) != {0, 1}:
        return SeverityModel({}, (20.0, 20.0))
    share = total[1] / (total[0] + total[1])
    deviation = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    seen = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where(F.col("n") >= SEEN_IN).select(
        "word", deviation.alias("deviation")).where(F.abs("deviation") > TELLING).orderBy("word").toPandas()
    typical = seen["deviation"].to_numpy() > 4

    find = _finder(list(seen["word"]))

    def places(texts: pa.Array) -> pa.Array:
        text, place = find(texts)
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place, pa.int32()))

    found = held.orderBy("doc_id").select("toxic", F.arrow_udf(places, "array<int>")("terms").alias("places")).toArrow()
    toxic, lists = found["toxic"].to_numpy(), found["places"].combine_chunks()
    text, term = np.repeat(np.arange(len(toxic)), pc.list_value_length(lists).to_numpy()), lists.flatten().to_numpy()
    typical_words = np.bincount(text, typical[term], len(toxic))
    grade = toxic + ((toxic == 1) & (typical_words > np.median(typical_words[toxic == 1])))
    weights, thresholds = fit_ordinal(text, term, len(seen), grade)
    return SeverityModel(dict(zip(seen["word"], weights.tolist())), tuple(map(float, thresholds)))
