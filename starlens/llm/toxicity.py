"""Toxic spans by a linear-chain conditional random field.

Words and word stems that stand in toxic documents far more often than in others are
marks.  The field reads each token as unmarked or as a mark of some strength and tags it
as toxic or not; it is fitted to labelled documents, in which the marks of toxic
documents are the toxic tokens.  Forward-backward gives each mark's marginal.  The number
of toxic tokens to expect, alone and for the text's length, gives the document's score,
and likely marks give the offending offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.common import lower_ascii, stored

TOKEN = r"[^\x00-/:-@\[-`{-\x7F]+"  # no ASCII white space, control character or punctuation
STEMS = range(4, 8)  # lengths in characters; inflected words share their stem
STRENGTHS = 4
STRETCH = 32


def learn_marks(labelled: DataFrame, least_share: float = 0.3, evidence: float = 14.0) -> dict[str, int]:
    """Words and stems (``stem*``) that mark toxic documents, with a strength from 1 to :data:`STRENGTHS`.

    ``labelled`` has ``text`` (A-Z lower-cased) and the boolean ``toxic``.  Places of a
    word that have the same word before them may be copies, so a word's share of
    toxic places is taken both with and without them, and the lower one counts.
    It is ``least_share`` at least for a mark, and the distinct places stand out
    from the overall share by ``evidence`` (a log likelihood ratio, high enough for
    a million words to be tried).  All words that qualify are kept; there are no
    more than the labelled documents hold.
    """
    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    pairs = labelled.select("toxic", tokens.alias("tokens")).select(
        "toxic", F.explode(F.arrays_zip("tokens", F.concat(F.array(F.lit("")), "tokens").alias("before"))).alias("pair")
    )
    places = pairs.groupBy(F.col("pair.tokens").alias("word"), F.xxhash64("pair.before").alias("before")).agg(
        F.count_if("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")
    )
    stems = [F.when(F.char_length("word") >= k, F.concat(F.left("word", F.lit(k)), F.lit("*"))) for k in STEMS]
    counts = (
        places.where("word is not null")
        .select(F.explode(F.array_compact(F.array("word", *stems))).alias("word"), "toxic", "all")
        .groupBy("word")
        .agg(
            F.count_if(F.col("toxic") > 0).alias("bad"),
            F.count(F.lit(1)).alias("n"),
            (F.sum("toxic") / F.sum("all")).alias("with_copies"),
        )
    )
    overall = labelled.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    if not 0 < overall < 1:
        return {}
    share, rest = F.col("bad") / F.col("n"), 1 - F.col("bad") / F.col("n")
    ratio = F.col("n") * (share * F.log(share / overall) + F.when(rest > 0, rest * F.log(rest / (1 - overall))).otherwise(0.0))
    rows = (
        counts.where(F.col("bad") > 0)
        .select("word", F.ceil(F.least(share, "with_copies") * STRENGTHS).cast("int").alias("strength"), F.least(share, "with_copies").alias("share"), ratio.alias("ratio"))
        .where((F.col("share") >= max(least_share, overall)) & (F.col("ratio") >= evidence))
        .collect()  # words of the bounded number of documents learned from
    )
    return {r["word"]: r["strength"] for r in rows}


class Strengths(dict):
    """The strength of every word asked for: that of its strongest mark, or 0.

    Answers are kept for the next text; at ``limit`` words it starts afresh.
    """

    def __init__(self, marks: dict[str, int], limit: int = 1_000_000):
        self.marks, self.limit = marks, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        keys = [word, *(f"{word[:k]}*" for k in STEMS if k <= len(word))]
        self[word] = strength = max(self.marks.get(key, 0) for key in keys)
        return strength


@dataclass(frozen=True)
class Field:
    """Log potentials of being toxic: by mark strength, and of following a toxic token."""

    marks: tuple[float, ...]  # at 0: unmarked tokens
    after_clean: float
    after_toxic: float

    def step(self, strength: int) -> np.ndarray:
        """The 2 x 2 matrix from the last token's tag to that of a token of this strength."""
        to_toxic = np.exp([self.after_clean + self.marks[strength], self.after_toxic + self.marks[strength]])
        return np.stack([np.ones(2), to_toxic], axis=1)

    def across(self, gap: int) -> np.ndarray:
        """The scaled product of ``gap`` unmarked steps, by repeated squaring."""
        out, power = np.eye(2), self.step(0)
        while gap:
            if gap & 1:
                out = out @ power
                out /= out.max()
            power = power @ power
            power /= power.max()
            gap >>= 1
        return out

    def marginals(self, places: list[int], strengths: list[int], length: int) -> list[float]:
        """The chance that each marked token is toxic, in a text of ``length`` tokens.

        Runs of unmarked tokens are crossed in one step, so the whole text counts
        at the cost of its marks.
        """
        gaps = [b - a - 1 for a, b in zip([-1, *places], [*places, length], strict=True)]
        forward = [np.array([1.0, 0.0])]
        for gap, strength in zip(gaps, strengths, strict=False):
            at = forward[-1] @ self.across(gap) @ self.step(strength)
            forward.append(at / at.sum())
        backward, out = self.across(gaps[-1]) @ np.ones(2), []
        for k in range(len(places) - 1, -1, -1):
            both = forward[k + 1] * backward
            out.append(float(both[1] / both.sum()))
            backward = self.across(gaps[k]) @ self.step(strengths[k]) @ backward
            backward /= backward.max()
        return out[::-1]


def fit_field(stretches: np.ndarray, tags: np.ndarray, weights: np.ndarray, steps: int = 400) -> Field:
    """Maximize the tags' likelihood over ``stretches`` of mark strengths, with a light prior."""
    theta, speed = np.zeros(STRENGTHS + 3), np.zeros(STRENGTHS + 3)
    size = np.zeros(STRENGTHS + 3)
    n, length = stretches.shape
    one_hot = np.eye(STRENGTHS + 1)[stretches]
    last = np.concatenate([np.zeros((n, 1), int), tags[:, :-1]], axis=1)
    seen = np.concatenate(
        [
            np.einsum("nt,ntk,n->k", tags, one_hot, weights),
            [np.einsum("nt,n->", tags * (last == 0), weights), np.einsum("nt,n->", tags * (last == 1), weights)],
        ]
    )
    for k in range(1, steps + 1):
        field = Field(tuple(theta[:-2]), theta[-2], theta[-1])
        moves = np.stack([field.step(s) for s in range(STRENGTHS + 1)])[stretches]  # n x length x 2 x 2
        forward, backward = [np.tile([1.0, 0.0], (n, 1))], [np.ones((n, 2))]
        for t in range(length):
            at = np.einsum("na,nab->nb", forward[-1], moves[:, t])
            forward.append(at / at.sum(axis=1, keepdims=True))
            at = np.einsum("nab,nb->na", moves[:, length - 1 - t], backward[-1])
            backward.append(at / at.max(axis=1, keepdims=True))
        expected = np.zeros_like(theta)
        for t in range(length):
            pair = forward[t][:, :, None] * moves[:, t] * backward[length - 1 - t][:, None, :]
            toxic = (pair / pair.sum(axis=(1, 2), keepdims=True))[:, :, 1] * weights[:, None]
            expected[:-2] += toxic.sum(axis=1) @ one_hot[:, t]
            expected[-2:] += toxic.sum(axis=0)
        slope = (seen - expected) / weights.sum() - 1e-4 * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2  # Adam
        theta = theta + 0.1 * (speed / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)
    return Field(tuple(theta[:-2].tolist()), float(theta[-2]), float(theta[-1]))


def marked_stretches(labelled: DataFrame, marks: dict[str, int]) -> DataFrame:
    """How often each stretch of mark strengths occurs in clean and in toxic documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strengths = Strengths(marks)
        for batch in batches:
            stretches, toxic = [], []
            for text, bad in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                classes = bytes(map(strengths.__getitem__, re.findall(TOKEN, text)))
                parts = [classes[i : i + STRETCH].ljust(STRETCH, b"\0") for i in range(0, len(classes), STRETCH)]
                stretches += parts
                toxic += [bad] * len(parts)
            yield pa.RecordBatch.from_arrays([pa.array(stretches, pa.binary()), pa.array(toxic, pa.bool_())], ["stretch", "toxic"])

    rows = labelled.select("text", "toxic").mapInArrow(cut, "stretch binary, toxic boolean")
    return rows.groupBy("stretch", "toxic").agg(F.count(F.lit(1)).alias("n"))


def tagged(texts: DataFrame, marks: dict[str, int], field: Field) -> DataFrame:
    """``texts`` with, in place of ``text``, ``length`` (tokens), ``expected`` (toxic ones) and ``marked``.

    ``marked`` has start, end (in characters) and chance of every mark.
    """
    marked_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))
    others = [c for c in texts.columns if c != "text"]

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strength_of = Strengths(marks)
        for batch in batches:
            lengths, marked = [], []
            for text in batch["text"].to_pylist():
                strengths = [strength_of[w] for w in re.findall(TOKEN, text)]
                places = [k for k, s in enumerate(strengths) if s]
                found, at = [], []
                if places:
                    found = field.marginals(places, [strengths[k] for k in places], len(strengths))
                    at = [m.span() for m in re.finditer(TOKEN, text)]
                lengths.append(len(strengths))
                marked.append([(*at[k], chance) for k, chance in zip(places, found, strict=True)])
            expected = [sum(m[2] for m in ms) for ms in marked]
            columns = [pa.array(lengths, pa.int64()), pa.array(expected, pa.float64()), pa.array(marked, marked_type)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *columns], [*others, "length", "expected", "marked"])

    kinds = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in others)
    return texts.mapInArrow(
        tag, f"{kinds}length bigint, expected double, marked array<struct<start: int, end: int, chance: double>>"
    )


def fit_score(lengths: np.ndarray, expected: np.ndarray, toxic: np.ndarray, steps: int = 30) -> tuple[float, float, float]:
    """Weights of a document's log odds of being toxic: see :func:`toxic_score`.

    Newton's method on the likelihood, with a light prior.
    """
    x = np.stack([np.ones(len(toxic)), np.log1p(expected), np.log(expected / np.maximum(lengths, 1) + 1e-3)], axis=1)
    weights = np.zeros(3)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - chance) - 0.1 * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(3)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return tuple(weights.tolist())


def toxic_score(length: Column, expected: Column, weights: tuple[float, float, float]) -> Column:
    """A document's chance of being toxic, from the toxic tokens to expect and their share of all."""
    share = expected / F.greatest(length, F.lit(1))
    return 1 / (1 + F.exp(-(weights[0] + weights[1] * F.log1p(expected) + weights[2] * F.log(share + 1e-3))))


def score_toxicity(docs: DataFrame, labels: DataFrame, likely: float = 0.5, most_labelled: int = 20_000) -> DataFrame:
    """Score every document and locate its toxic spans.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1) for the documents to learn from; other columns are
    ignored.  At most ``most_labelled`` of them are learned from, chosen by a
    hash of their ids.  A null text counts as empty.  With no toxic document to
    learn from, all scores are 0.

    Returns doc_id, score (0 to 1) and spans (start, end and chance of each mark
    that is toxic with at least ``likely``, in characters), one row per input row.
    """
    texts = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    known = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    sample = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled), "toxic-labels")
    found = texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
    labelled = stored(found.select("text", "toxic"), "toxic-labelled")
    marks = learn_marks(labelled)
    # Sorted, so that sums run in the same order each time.
    stretches = sorted(marked_stretches(labelled, marks).collect())
    field = Field((0.0,) * (STRENGTHS + 1), 0.0, 0.0)
    if stretches:
        classes = np.stack([np.frombuffer(r["stretch"], np.uint8) for r in stretches]).astype(int)
        tags = ((classes > 0) & np.array([r["toxic"] for r in stretches])[:, None]).astype(int)
        field = fit_field(classes, tags, np.array([float(r["n"]) for r in stretches]))

    known_rows = tagged(labelled, marks, field).select("length", "expected", F.col("toxic").cast("int")).collect()
    lengths, expected, toxic = np.array(known_rows, float).reshape(-1, 3).T  # most_labelled rows at most
    score = F.lit(0.0)
    if toxic.any():
        score = toxic_score(F.col("length"), F.col("expected"), fit_score(lengths, expected, toxic))
    spans = F.filter("marked", lambda m: m["chance"] >= likely)
    return tagged(texts, marks, field).select("doc_id", score.alias("score"), spans.alias("spans"))
