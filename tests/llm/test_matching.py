"""Hard negatives, tokenizer alignment and near-duplicates against brute-force versions, on invented rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starlens.llm import hard_negatives, lsh_forest, queries, token_alignment

# Extra columns carry names that an operator might use itself.
SCHEMA = "doc_id bigint, text string, component string, place string, set_id bigint, block bigint"
PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _rows(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, 1, i) for i, t in texts], SCHEMA).repartition(3)


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: prose, a chain of near copies, exact copies and odd texts."""
    rng = random.Random(3)

    def prose(n: int) -> list[str]:
        return ["".join(rng.choices("abdeinorst", k=rng.randint(1, 6))) for _ in range(n)]

    texts = [" ".join(prose(rng.randint(1, 120))) for _ in range(15)]
    for _ in range(2):
        words = prose(150)
        for _ in range(25):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    texts += [texts[20].upper(), texts[20], texts[3], None, None, "", " \n ", "a", "A", "a b", "a b c", "a b c d"]
    texts += ["two  spaces\r\nline {\r\n\tx}\r", "<|endoftext|> <s> <0x0A>", "▁ mark", "é" * 200, "😀🎉 ﬁ 　x", "x" * 3000]
    return [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, texts[20]), (None, "alone of its kind")]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _rows(spark, texts)


def _shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:], words[2:], strict=False)) or frozenset([tuple(words)] if words else [])


def _components(texts, percent=85):
    """n_shingles and smallest known id of the group of each row, by comparing all pairs."""
    sets = [_shingles(t) for _, t in texts]
    roots = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = roots[i], roots[j]
            roots = [a if r == b else r for r in roots]
    least = defaultdict(list)
    for (i, _), r in zip(texts, roots, strict=True):
        least[r] += [i] if i is not None else []
    ids = [i if not s else min(least[r], default=None) for (i, _), s, r in zip(texts, sets, roots, strict=True)]
    return Counter((i, len(s), c, i == c) for (i, _), s, c in zip(texts, sets, ids, strict=True))


@pytest.mark.parametrize("part", [128, 6])
def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts, part):
    assert Counter(map(tuple, lsh_forest.near_duplicates(docs, part=part).collect())) == _components(texts)


def test_near_duplicates_of_an_empty_table(spark):
    assert lsh_forest.near_duplicates(_rows(spark, [])).count() == 0


def test_crowded_regions_are_split_by_further_hashes(docs, texts):
    keyed = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sets = lsh_forest._sketched(keyed, 3).where("n_shingles > 0").dropDuplicates(["set_id"]).cache()
    whole = lsh_forest.connected_components(lsh_forest.candidate_links(sets, 0.85))
    split = lsh_forest.connected_components(lsh_forest.candidate_links(sets, 0.85, crowded=4))
    # Splitting finds at least the groups of near copies, and may link a crowded region whole.
    assert whole.groupBy("component").count().count() >= split.groupBy("component").count().count() > 0
    assert whole.count() <= split.count()


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for low, high in [(0, 1), (-3, 4), (-300, 300), (-(2**20), 2**20), (-(2**29), 2**29), (5, 6)]:
        a, b = rng.integers(low, high, (3, 8)), rng.integers(low, high, (7, 8))
        assert (hard_negatives.packed_products(a, b) == a @ b.T).all()
    with pytest.raises(OverflowError):
        hard_negatives.packed_products(np.array([[2**40]]), np.array([[2**40]]))


def _negatives(rows, positives=5, negatives=10):
    """All rows of the result, by sorting every anchor's scores."""
    best = {}
    for i, label, vector, anchor in rows:
        if None not in (i, label, vector) and None not in vector:
            best[i] = min(best.get(i, (label, vector, anchor)), (label, vector, anchor))
    out = []
    for i, (label, vector, _) in ((i, r) for i, r in best.items() if r[2]):
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), j, other) for j, (other, v, _) in best.items())
        for s, j, _ in [x for x in scored if x[2] == label and x[1] != i][:positives]:
            near = [(-t, k) for t, k, other in scored if other != label and -30 * s <= -100 * t <= -90 * s][:negatives]
            out += [(i, j, r + 1, k, -s, t) for r, (t, k) in enumerate(near)]
    return sorted(out)


def test_hard_negatives_equal_a_full_sort(spark):
    rng = random.Random(4)  # made-up vectors; small components, so that scores tie
    rows = [(i, i % 4, [rng.randint(-2, 6) for _ in range(5)], i % 9 == 0) for i in range(150)]
    rows += [(None, 1, [1] * 5, True), (500, None, [1] * 5, True), (501, 1, None, True), (502, 1, [1, None, 1, 1, 1], False)]
    rows += [rows[3], rows[9], (9, 3, [6] * 5, True), (503, 2, [6, 6], True), (504, 7, [3] * 5, True)]
    schema = "vec_id bigint, label int, components array<bigint>, is_anchor boolean"
    vectors = spark.createDataFrame(rows, schema).withColumns({"cell": F.lit("x"), "rank": F.lit(None)})
    want = _negatives(rows)
    assert len(want) > 100
    for block in (8192, 40):
        assert sorted(map(tuple, hard_negatives.mine_hard_negatives(vectors, block=block).collect())) == want
    assert hard_negatives.mine_hard_negatives(vectors.limit(0)).count() == 0


def test_hard_negatives_of_a_folder(spark, scratch):
    rows = [(i, [x / 256 + 0.001 for x in (i % 5, 3, i % 3)], i % 10) for i in range(205)]
    rows += [(300, [float("nan"), 1.0, 1.0], 1), (400, [float("inf"), 1.0, 1.0], 1), (600, None, 1), (700, [None, 1.0, 1.0], 1)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    whole = [(i, (k + 1) % 10 if i % 7 == 0 else k, [i % 5, 3, i % 3], i % 100 == 0) for i, _, k in rows[:205]]
    assert sorted(map(tuple, queries.hard_negatives(spark, scratch).collect())) == _negatives(whole)


def _aligned(texts):
    """Every column but the id, by tokenizing whole texts and comparing byte ranges."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    rows, links = [], []
    for _, text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in pieces]
        whole = f" {text}".encode() if text else b""
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = np.cumsum([0, *map(len, a_bytes)]), np.cumsum([0, *map(len, b_bytes)])
        links.append(
            [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if a_ends[i] < b_ends[j + 1] and b_ends[j] < a_ends[i + 1]]
            if len(a) < 3000
            else []
        )
        cuts = sorted(set(a_ends.tolist()) & set(b_ends.tolist()))
        groups = [
            ",".join(str(x) for x, e in zip(a, a_ends[1:], strict=True) if s < e <= t)
            + "|"
            + ",".join(str(x) for x, e in zip(b, b_ends[1:], strict=True) if s < e <= t)
            for s, t in zip(cuts, cuts[1:], strict=False)
        ]
        rows.append([len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    counts = Counter(x for found in links for x in found)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (*r[:3], len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), r[3])
        for r, x in zip(rows, links, strict=True)
    ]


def test_alignment_equals_whole_text_tokenization(docs, texts):
    want = Counter((i, *row) for (i, _), row in zip(texts, _aligned(texts), strict=True))
    assert Counter(map(tuple, token_alignment.align_tokenizers(docs, *PATHS).collect())) == want


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.align_tokenizers(_rows(spark, []), *PATHS).count() == 0


def test_pair_counts_give_documents_and_links(spark):
    index = token_alignment.aligned_documents(_rows(spark, [(1, "the the"), (2, "the"), (3, None)]), *PATHS).cache()
    assert [tuple(r)[2:] for r in token_alignment.pair_counts(index).collect()] == [(2, 3, True)]


def test_bitmaps_give_their_members_back():
    for size, count in [(1, 1), (64, 64), (1000, 3), (1000, 900), (1 << 14, 1 << 10)]:
        members = np.sort(np.random.default_rng(size).choice(size, count, replace=False))
        assert (token_alignment.places(token_alignment.bitmap(members, size)) == members).all()
