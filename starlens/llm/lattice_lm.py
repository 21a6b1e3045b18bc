"""A unigram language model over all subword segmentations of each word.

The pieces come from an existing vocabulary; their probabilities are learned from
the distinct words of the training documents.  A word's probability is the sum over every way
to spell it with pieces, computed by a forward recursion in log space.  A word seen in
training is also a piece of its own; the weight left to spelling is the share of
training tokens that occur once, an estimate of how often a new word comes up.  So is a
word that the document already used: texts repeat their names and topics.

Words are scored once each, not once per occurrence.  Documents are kept in blocks:
a block lists its distinct words, and its documents are arrays of places in that list.
Word lists go to the word table and back; texts are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from math import inf, log, log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starlens.llm.common import stored

START = "▁"  # the vocabulary's mark for the start of a word


@lru_cache(maxsize=1)
def _processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def vocabulary(path: str) -> list[str]:
    """The pieces of the sentencepiece model at ``path`` that a lower-cased word can be spelled with.

    Byte pieces (``<0x41>``) are among them, so every word can be spelled.
    """
    model = _processor(path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i)))
    return [p for p in pieces if p[:3] == "<0x" or (p.encode().lower() == p.encode() and START not in p[1:])]


class Spelling:
    """Scores of vocabulary pieces, and the words they can spell.

    Words of equal length are worked on together: each pair of places in them is
    one array operation over all words.
    """

    def __init__(self, pieces: list[str], counts: np.ndarray | None = None):
        self.pieces = {p: i for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        held = (np.zeros(len(pieces)) if counts is None else counts) + 0.01
        scores = np.log(held / held.sum())
        self.bytes = {b: scores[self.pieces[f"<0x{b:02X}>"]] for b in range(256)}
        self.scores = np.append(scores, -inf)  # at -1: no such piece

    def arcs(self, words: list[str]) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each end in ``words``: (start, the piece between in each word, its log score).

        A character that is no piece (-1) is spelled with its bytes.
        """
        out: list[list] = [[] for _ in range(len(words[0]) + 1)]
        for end in range(1, len(out)):
            for start in range(max(0, end - self.longest), end):
                ids = np.array([self.pieces.get(w[start:end], -1) for w in words])
                scores = self.scores[ids]
                if end == start + 1:
                    for k in np.flatnonzero(ids < 0):
                        scores[k] = sum(self.bytes[b] for b in words[k][start].encode())
                if (scores > -inf).any():
                    out[end].append((start, ids, scores))
        return out

    def forward(self, arcs: list[list[tuple[int, np.ndarray, np.ndarray]]]) -> list[np.ndarray]:
        """Log probability of each prefix of each word, over all its segmentations."""
        totals = [np.zeros(len(arcs[1][0][1]))]
        for arriving in arcs[1:]:
            totals.append(np.logaddexp.reduce([totals[start] + scores for start, _, scores in arriving]))
        return totals

    def expected(self, words: list[str]) -> np.ndarray:
        """How often each piece is expected in random segmentations of ``words``."""
        arcs, counts = self.arcs(words), np.zeros(len(self.pieces))
        before = self.forward(arcs)
        after = [np.full(len(words), -inf) for _ in before[1:]] + [np.zeros(len(words))]
        for end in range(len(arcs) - 1, 0, -1):
            for start, ids, scores in arcs[end]:
                share = np.exp(before[start] + scores + after[end] - before[-1])
                counts += np.bincount(ids[ids >= 0], share[ids >= 0], len(counts))
                after[start] = np.logaddexp(after[start], scores + after[end])
        return counts

    def totals(self, words: list[str]) -> np.ndarray:
        """Log probability of each of ``words``, which may differ in length."""
        out = np.empty(len(words))
        for places in by_length(words):
            out[places] = self.forward(self.arcs([START + words[k] for k in places]))[-1]
        return out


def times_before(values: np.ndarray) -> np.ndarray:
    """How often each of ``values`` occurs before its place."""
    order = np.argsort(values, kind="stable")
    ordered, at = values[order], np.arange(len(values))
    first = np.maximum.accumulate(np.where(np.diff(ordered, prepend=-1) != 0, at, 0))
    out = np.empty(len(values), np.int64)
    out[order] = at - first
    return out


def by_length(words: list[str]) -> list[np.ndarray]:
    """The places of ``words``, grouped by their length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    return [g for g in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(g)]


def word_blocks(docs: DataFrame, held_out: Column, block_bytes: int = 1 << 25) -> DataFrame:
    """The documents in blocks of about ``block_bytes`` of text: rows of words and rows of documents.

    Word rows have block, place, word and used (times it occurs in documents
    that are not held out).  Document rows have block, doc_id, held_out and
    places (32-bit places of its words, in order).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32

        def emptied() -> None:
            nonlocal places, ids, held, texts, size
            places, ids, held, texts, size = defaultdict(count().__next__), [], [], [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            learned = [text for text, out in zip(texts, held, strict=True) if not out]
            used = np.bincount(np.concatenate([np.empty(0, np.int32), *learned]), minlength=len(places))
            names = ["block", "place", "word", "used", "doc_id", "held_out", "places"]
            n, m = len(places), len(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, block)), pa.array(np.arange(n, dtype=np.int32)), pa.array(places, pa.binary()).cast(pa.string()),
                    pa.array(used), pa.nulls(n, doc_type), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.binary()),
                ],
                names,
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(m, block)), pa.nulls(m, pa.int32()), pa.nulls(m, pa.string()), pa.nulls(m, pa.int64()),
                    pa.array(ids, doc_type), pa.array(held), pa.array([t.tobytes() for t in texts]),
                ],
                names,
            )

        places = ids = held = texts = size = None
        emptied()
        for batch in batches:
            doc_type = batch["doc_id"].type
            for doc_id, out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"], strict=True):
                words = text.as_py().lower().split()
                ids.append(doc_id)
                held.append(out)
                texts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                size += len(text.as_py())
                if size >= block_bytes:
                    yield from rows()
                    emptied()
                    block += 1
        if ids:
            yield from rows()

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select("doc_id", held_out.alias("held_out"), text).mapInArrow(
        blocks,
        f"block bigint, place int, word string, used bigint, doc_id {kind}, held_out boolean, places binary",
    )


def learn_spelling(words: DataFrame, model: str, steps: int = 1) -> Spelling:
    """Learn the pieces' probabilities from the words that ``words`` has seen used.

    Starts from the vocabulary's own segmentation of each word and takes
    ``steps`` of expectation maximization over all segmentations.  Every distinct
    word counts once: spelling is for new words, which are like rare ones.
    """
    pieces = vocabulary(model)

    def segmented(found: list[str]) -> np.ndarray:
        places = {p: i for i, p in enumerate(pieces)}
        ids = [places[p] for word in _processor(model).encode(found, out_type=str) for p in word if p in places]
        return np.bincount(ids, minlength=len(pieces)).astype(float)

    def counted(count_pieces) -> np.ndarray:
        """``count_pieces`` summed over all words; each task returns a number for each piece it met."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(pieces))
            for batch in batches:
                sums += count_pieces(batch["word"].to_pylist())
            met = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(sums[met])], ["piece", "n"])

        found = words.where("used > 0").select("word").mapInArrow(partial, "piece bigint, n double")
        out = np.zeros(len(pieces))
        for piece, n in found.groupBy("piece").agg(F.sum("n")).collect():
            out[piece] = n
        return out

    spelling = Spelling(pieces, counted(segmented))
    for _ in range(steps):

        def expected(found: list[str], spelling: Spelling = spelling) -> np.ndarray:
            groups = [spelling.expected([START + found[k] for k in places]) for places in by_length(found)]
            return np.sum([np.zeros(len(pieces)), *groups], axis=0)

        spelling = Spelling(pieces, counted(expected))
    return spelling


def score_documents(docs: DataFrame, held_out: Column, model: str, steps: int = 1, inertia: float = 1000.0) -> DataFrame:
    """Log10 probability of every document under the subword model and under smoothed word counts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Rows
    for which ``held_out`` is true are scored but not learned from.  A-Z are
    lower-cased; a text is its words and one end.  A null text has no words.
    After n words of a text, its own word counts have weight n / (n + ``inertia``).
    With nothing to learn from, all pieces are equally likely.  ``model`` is the
    path of a sentencepiece file that every executor can read.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (word counts plus one half) and score, one row per
    input row.
    """
    rows = stored(word_blocks(docs, held_out), "word-blocks")
    listed, texts = rows.where("word is not null"), rows.where("word is null")
    words = stored(listed.groupBy("word").agg(F.sum("used").alias("used")), "words")
    ends = texts.where("not held_out").count()
    total, distinct, once = words.agg(
        F.coalesce(F.sum("used"), F.lit(0)), F.count_if(F.col("used") > 0), F.count_if(F.col("used") == 1)
    ).first()
    total, distinct = total + ends, distinct + (ends > 0)
    spelled = (once + 1) / (total + 1)
    spelling = learn_spelling(words, model, steps)

    def probability(used: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Log10 of each token's chance as a known token or by ``spelling`` (a natural logarithm)."""
        known = np.log(np.maximum((1 - spelled) * used / max(total, 1), 1e-300))
        return np.logaddexp(log(spelled) + spelling, known) / log(10)

    def marginal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = probability(batch["count"].to_numpy(), spelling.totals(batch["_word"].to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], ["_word", "count", "score"])

    known = words.select(F.col("word").alias("_word"), F.col("used").alias("count")).mapInArrow(
        marginal, "_word string, count bigint, score double"
    )
    base = total + 0.5 * (distinct + 1)
    end_known, end_base, end_score = int(ends > 0), log10((ends + 0.5) / base), float(probability(np.array(ends), np.array(-700.0)))
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def summed(words: pa.Table, texts: pa.Table) -> pa.Table:
        place = words["place"].to_numpy()
        counts, values = np.empty(len(place)), np.empty(len(place))
        counts[place], values[place] = words["count"].to_numpy(), words["score"].to_numpy()
        bases = np.log10((counts + 0.5) / base)
        found = []
        for places in texts["places"]:
            at = np.frombuffer(places.as_py(), np.int32)
            n_known = int((counts[at] > 0).sum()) + end_known
            # Kept apart from the word's own score, which can lie below the smallest float.
            chances = inertia * 10 ** values[at] + times_before(at)
            seen = np.log10(chances, where=chances > 0, out=np.full(len(at), -inf))
            own = (np.maximum(values[at] + log10(inertia), seen) - np.log10(inertia + np.arange(len(at)))).sum()
            end = end_score - log10(1 + len(at) / inertia)
            found.append((len(at) + 1, n_known, total, bases[at].sum() + end_base, own + end))
        types = [pa.int64()] * 3 + [pa.float64()] * 2
        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
        return pa.table([texts["doc_id"], texts["held_out"], *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    valued = listed.join(known, F.col("word") == F.col("_word")).select("block", "place", "count", "score")
    return (
        valued.groupBy("block")
        .cogroup(texts.select(F.col("block").alias("_block"), "doc_id", "held_out", "places").groupBy("_block"))
        .applyInArrow(
            summed,
            f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        )
    )
