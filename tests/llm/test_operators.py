"""Every operator against a brute-force version, on small invented rows that include odd ones."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm import chunk_dedup, lattice_lm, packing, quality_rules, repeats, simhash, source_mix, token_files, toxicity, warc
from starlens.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, hash string, n bigint"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts() -> dict[int, str | None]:
    """Made-up documents: prose, copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeinorstÉß", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    shared = prose(60)
    texts: list[str | None] = [prose(rng.randint(1, 400)) + rng.choice(["", ".", "\n"]) for _ in range(30)]
    texts += [t.upper() for t in texts[:4]] + [texts[5]] * 3
    texts += [texts[k].replace(" ", "  x ", 1) for k in range(6, 10)]
    texts += [f"{prose(20)}\n{shared} {prose(30)}" for _ in range(3)]
    texts += [None, "", " \t\n", "a", "a b", "a b c", "\x1c\x85  x y", "ab " * 200, "line\nline\n\nline", prose(6000)]
    texts += ["don't  stop\r\n\tnow", "x" * 5000, "é" * 300 + "́", "😀 emoji 🎉🎉 #tag $5"]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as rows with extra columns whose names operators might use themselves."""
    rows = [(i, t, None, [None, "b", "", "a"][i % 4], "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode()


def test_exact_duplicates(docs, texts, empty):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[_bytes(text).lower()].append(i)
    want = {
        i: (max(ids), len(ids), i == max(ids), sha256(text).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {r[0]: tuple(r[1:]) for r in chunk_dedup.exact_duplicates(docs).collect()} == want
    assert chunk_dedup.exact_duplicates(empty).count() == 0


def test_exact_duplicates_choose_other_identifiers_when_two_chunks_share_one(docs):
    def weak_at_first(chunk, attempt):
        return chunk_dedup.identifier(chunk, attempt) if attempt else F.char_length(chunk)

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    assert chunk_dedup.verified_attempt(texts, weak_at_first) == 1
    assert chunk_dedup.exact_duplicates(docs, weak_at_first).where("kept").count() == chunk_dedup.exact_duplicates(docs).where("kept").count()


def _measures(text: bytes) -> tuple[int, ...]:
    words = text.split()
    triples = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
    lines = [line for line in text.split(b"\n") if line.split()]
    symbols = sum(text.count(c.encode()) for c in "#*$%&|<>")
    return len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_measures(docs, texts):
    rows = quality_rules.measured(docs).collect()
    assert {r["doc_id"]: tuple(r[1:6]) for r in rows} == {i: _measures(_bytes(t)) for i, t in texts.items()}


def test_quality_rules_find_the_planted_rule_and_keep_clean_documents(spark, empty):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(300):  # made up: every fifth document is full of symbols
        mark = "#" if i % 5 == 0 else ""
        rows.append((i, " ".join(f"w{rng.randint(0, 10**6)}{mark}" for _ in range(80)), "en", "s", "x", i))
        if i < 200:
            labels.append((i, int(not mark)))
    docs, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int")
    got = quality_rules.apply_quality_rules(docs, known).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {i: i % 5 != 0 for i in range(300)}
    assert all("symbols_per_word" in r["rejected_by"] for r in got if not r["kept"])
    unlabelled = quality_rules.apply_quality_rules(docs, known.limit(0))
    assert unlabelled.where("kept").count() == 300
    assert quality_rules.apply_quality_rules(empty, known).count() == 0


def _sainte_lague(votes: dict[str, float], seats: int) -> dict[str, int]:
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        won[min(votes, key=lambda p: (-votes[p] / (2 * won[p] + 1), p))] += 1
    return won


def test_apportionment_gives_each_seat_to_the_highest_quotient(spark):
    rng = random.Random(3)
    for seats in (0, 1, 5, 37, 200):
        votes = {f"p{k}": float(rng.choice([0, 1, 7, 50, 50, rng.randint(1, 900)])) for k in range(12)} | {"q": 3.5}
        rows = spark.createDataFrame([(p, v, seats) for p, v in votes.items()], "party string, votes double, seats bigint")
        got = {r["party"]: r["blocks"] for r in source_mix.apportioned(rows, ["party"]).collect()}
        assert got == _sainte_lague(votes, seats)


def test_source_mix(docs, texts, empty):
    rows = source_mix.mix_sources(docs, shard_words=2000, block_words=16).collect()
    sizes = {i: len(_bytes(t).split()) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    total = sum(sizes.values())
    open_weights = {s: w for s, w in zip(sorted(by_source, key=lambda s: (s is None, s)), (3, 1, 2, 3), strict=True)}
    size = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()}
    targets, left = {}, 1.5 * total
    while full := [s for s, w in open_weights.items() if left * w / sum(open_weights.values()) > 2 * size[s]]:
        for s in full:
            targets[s] = 2.0 * size[s]
            left -= targets[s]
            del open_weights[s]
    targets |= {s: left * w / sum(open_weights.values()) for s, w in open_weights.items()}
    for source, rs in by_source.items():
        assert rs[0]["target"] == pytest.approx(targets[source])
        assert sum(r["taken"] for r in rs) == pytest.approx(targets[source], abs=16 * (1 + size[source] // 2000 + 1))
    again = source_mix.mix_sources(docs.repartition(5), shard_words=2000, block_words=16).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted((r["doc_id"], r["taken"]) for r in rows)
    assert source_mix.mix_sources(empty).count() == 0


def _components(n: int, pairs) -> list[int]:
    roots = list(range(n))
    for a, b in pairs:
        ra, rb = roots[a], roots[b]
        roots = [min(ra, rb) if r in (ra, rb) else r for r in roots]
    return roots


def test_connected_components_of_long_chains_and_stars(spark):
    rng = random.Random(4)
    names = rng.sample(range(-1000, 1000), 120)
    pairs = [(k, k + 1) for k in range(59)] + [(60, k) for k in range(61, 100)] + [(100, 101)]
    edges = spark.createDataFrame([(names[a], names[b]) for a, b in pairs], "a bigint, b bigint")
    want = defaultdict(set)
    for k, root in enumerate(_components(120, pairs)):
        want[root].add(names[k])
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {x: min(group) for group in want.values() if len(group) > 1 for x in group}


def test_apportionment_keeps_groups_apart(spark):
    rng = random.Random(8)
    groups = {None: 9, "a": 0, "b": 60, "c": 13}
    votes = {g: {f"{g}{k}": float(rng.choice([0, 4, 4, rng.randint(1, 300)])) for k in range(9)} for g in groups}
    rows = [(g, p, v, groups[g]) for g in groups for p, v in votes[g].items()]
    parties = spark.createDataFrame(rows, "g string, party string, votes double, seats bigint")
    got = {r["party"]: r["blocks"] for r in source_mix.apportioned(parties, ["party"], "g").collect()}
    assert got == {p: n for g in groups for p, n in _sainte_lague(votes[g], groups[g]).items()}


def test_fingerprints_agree_in_more_parts_the_more_there_are():
    assert [simhash.parts_to_agree(n, 4) for n in (0, 10**6, 10**9, 10**11)] == [2, 2, 3, 4]


def test_near_pairs_match_plain_hamming_distances():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 5, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 6), dtype=np.uint64)
    prints = np.bitwise_xor.reduce(np.where(rng.random((400, 6)) < 0.5, flips, 0), axis=1) ^ rng.choice(centres, 400)
    buckets = np.sort(rng.integers(0, 4, 400))
    ends = np.searchsorted(buckets, buckets, side="right")
    for radius in (0, 3, 4, 7):
        got = {(int(i), int(j)) for a, b in simhash.near_pairs(prints, ends, radius) for i, j in zip(a, b, strict=True)}
        want = {
            (i, j) for i in range(400) for j in range(i + 1, int(ends[i])) if int(prints[i] ^ prints[j]).bit_count() <= radius
        }
        assert got == want


@pytest.mark.parametrize("agreed, block", [(None, 4096), (None, 3), (3, 4096), (4, 3)])
def test_fingerprint_links_connect_all_near_fingerprints(spark, agreed, block):
    rng = random.Random(6)
    prints = {0} | {rng.getrandbits(64) for _ in range(60)}
    prints |= {p ^ sum({1 << rng.randrange(64) for _ in range(4)}) for p in list(prints) for _ in range(3)}
    values = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = [(values.index(r["a"]), values.index(r["b"])) for r in simhash.fingerprint_links(rows, 4, agreed, block).collect()]
    near = [
        (i, j) for i in range(len(values)) for j in range(i) if ((values[i] ^ values[j]) & (2**64 - 1)).bit_count() <= 4
    ]
    assert _components(len(values), links) == _components(len(values), near)


def test_simhash_groups(docs, texts, empty):
    rows = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    ids = sorted(rows)
    assert ids == sorted(texts)
    assert rows[next(i for i, t in texts.items() if t == "")]["fingerprint"] == 0
    prints = [rows[i]["fingerprint"] & (2**64 - 1) for i in ids]
    near = [(a, b) for a in ids for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert [rows[i]["component_id"] for i in ids] == _components(len(ids), near)
    assert simhash.simhash_groups(empty).count() == 0


def test_packed_sequences_hold_every_token_once(docs, texts, empty):
    path = _tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, step_tokens=2048).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, windows, steps = defaultdict(list), defaultdict(list), Counter()
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        windows[r["sequence_id"]].append((r["offset"], r["length"], r["window"], r["step_id"]))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(part for _, part in sorted(pieces[i])) == ids
    for parts in windows.values():
        parts.sort()
        size = sum(length for _, length, _, _ in parts)
        assert size == parts[0][2] and size & (size - 1) == 0 and size <= 1024
        assert [at for at, *_ in parts] == [sum(p[1] for p in parts[:k]) for k in range(len(parts))]
        steps[parts[0][3]] += size
    assert max(steps.values()) == 2048 and sum(n < 2048 for n in steps.values()) <= docs.rdd.getNumPartitions()
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_give_back_all_ids(docs, texts, empty):
    path = _tokenizer("word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = {r["doc_id"]: tuple(r[1:]) for r in token_files.read_token_files(token_files.write_token_files(docs, path, 2)).collect()}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert rows[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, path, 2)).count() == 0


def test_spelling_sums_over_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", *(f"<0x{b:02X}>" for b in range(256))]
    spelling = lattice_lm.Spelling(pieces, np.arange(len(pieces), dtype=float))
    chance = {p: float(np.exp(spelling.scores[k])) for k, p in enumerate(pieces)}

    def total(word: str) -> float:
        if not word:
            return 1.0
        first = 0.0 if word[0] in chance else np.prod([chance[f"<0x{b:02X}>"] for b in word[0].encode()]) * total(word[1:])
        return first + sum(chance[word[:k]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in chance)

    words = ["ab", "a", "abab", "bé", "", "aabbab"]
    assert np.exp(spelling.totals(words)) == pytest.approx([total("▁" + w) for w in words])


def test_times_before():
    values = np.array([3, 1, 3, 3, 0, 1], np.int32)
    assert lattice_lm.times_before(values).tolist() == [0, 0, 1, 2, 0, 1]
    assert lattice_lm.times_before(values[:0]).tolist() == []


def test_language_model_scores(docs, texts, empty):
    model = _tokenizer("piece_bpe_32k.model")
    rows = {r["doc_id"]: r for r in lattice_lm.score_documents(docs, F.col("doc_id") % 5 == 1, model).collect()}
    tokens = {i: [*_bytes(t).lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert lattice_lm.score_documents(empty, F.lit(False), model).count() == 0


def test_warc_round_trip(spark):
    pages = {k: f"<p>{k % 7}</p>" * (5 if k % 3 else 400) for k in range(40)} | {40: None, 41: "", 42: "ü" * 700_000, 43: "\r\n\r\nWARC/1.1\r\n"}
    rows = [(k, f"http://example.test/{k}\n" if k % 2 else None, html, "x") for k, html in pages.items()]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(3)
    chunks = warc.read_warc(warc.write_warc(table), chunk_bytes=1 << 18).collect()
    latest = {html: k for k, html in pages.items() if len(_bytes(html)) >= 1000}
    found = defaultdict(list)
    for c in chunks:
        found[c["page_id"]].append(c)
    assert len(found[42]) == 6
    for k, html in pages.items():
        parts = sorted(found[k], key=lambda c: c["chunk"])
        origin = latest.get(html, k)
        assert (parts[-1]["payload_bytes"], parts[-1]["digest"]) == (len(_bytes(html)), sha1(_bytes(html)).hexdigest())
        assert [c["last"] for c in parts] == [False] * (len(parts) - 1) + [True]
        if origin == k:
            assert b"".join(bytes(c["data"]) for c in parts) == _bytes(html) and parts[0]["record_type"] == "response"
        else:
            assert (parts[0]["record_type"], parts[0]["refers_to"]) == ("revisit", origin)
    assert warc.read_warc(warc.write_warc(table.limit(0))).count() == 0


def test_warc_keeps_both_payloads_of_a_repeated_page(spark):
    rows = [(1, None, "a" * 2000), (1, None, "b" * 2000), (2, None, "a" * 2000)]
    chunks = warc.read_warc(warc.write_warc(spark.createDataFrame(rows, "page_id bigint, url string, html string"))).collect()
    assert sorted((c["page_id"], c["refers_to"] or 0, bytes(c["data"][:1])) for c in chunks) == [(1, 0, b"b"), (1, 2, b""), (2, 0, b"a")]


def test_toxicity_on_held_out_documents(spark, empty):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(400)]
    rows, labels = [], []
    for i in range(400):  # made up: "zork" and "blarg" stand for insults
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        for _ in range(2 * (i % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(["zork", "Blarg,"]))
        rows.append((i, " ".join(words), None, None, "x", i))
        if i % 3:
            labels.append((i, int(i % 4 == 0)))
    rows += [(400, None, None, None, "x", 1), (401, "", None, None, "x", 1)]
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert [i for i in sorted(got) if got[i]["score"] >= 0.3] == list(range(0, 400, 4))
    spans = {rows[i][1][s["start"] : s["end"]].lower() for i in range(400) for s in got[i]["spans"]}
    assert spans == {"zork", "blarg"}
    assert toxicity.score_toxicity(empty, known).count() == 0


def test_toxicity_finds_inflected_words_and_forgives_single_ones(spark):
    rng = random.Random(9)
    ends = ["".join(rng.choices("aeiou", k=3)) for _ in range(60)]
    rows, labels = [], []
    for i in range(600):  # made up: "zorkl..." stands for insults, once in a while in clean texts too
        words = [f"w{rng.randrange(400)}" for _ in range(100)]
        for _ in range(5 if i % 5 == 0 else i % 7 == 0):
            words.insert(rng.randrange(len(words)), "zorkl" + rng.choice(ends))
        rows.append((i, " ".join(words), None, None, "x", i))
        if i % 3:
            labels.append((i, int(i % 5 == 0)))
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    got = toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), known).where("score >= 0.3").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(0, 600, 5))
    nothing = toxicity.score_toxicity(spark.createDataFrame(rows[:5], SCHEMA), known.limit(0)).collect()
    assert [r["score"] for r in nothing] == [0.0] * 5


def test_field_marginals_match_enumeration():
    field = toxicity.Field((-2.0, 0.5, 1.0, 2.0, 3.0), -0.5, 0.7)
    strengths = [0, 0, 2, 0, 4, 1, 0, 0, 0]
    weight = np.zeros((2, len(strengths)))
    for tags in np.ndindex(*[2] * len(strengths)):
        p = np.prod([field.step(s)[a, b] for s, a, b in zip(strengths, (0, *tags), tags, strict=False)])
        for k, tag in enumerate(tags):
            weight[tag, k] += p
    places = [k for k, s in enumerate(strengths) if s]
    got = field.marginals(places, [strengths[k] for k in places], len(strengths))
    assert got == pytest.approx([(weight[1] / weight.sum(axis=0))[k] for k in places])


@pytest.mark.parametrize("window", [35, 4])
def test_repeated_passages(docs, texts, empty, window):
    tokens = {i: _bytes(t).split() for i, t in texts.items()}
    starts = Counter(tuple(ws[k : k + window]) for ws in tokens.values() for k in range(len(ws) - window + 1))
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs, window).collect()}
    for i, ws in tokens.items():
        gone = {k + j for k in range(len(ws) - window + 1) if starts[tuple(ws[k : k + window])] > 1 for j in range(window)}
        kept = b" ".join(w for k, w in enumerate(ws) if k not in gone)
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(ws), len(gone))
        assert rows[i]["kept_sha256"] == sha256(kept).hexdigest()
        assert rows[i]["kept_text"] == (kept.decode() if gone else None)
    assert repeats.remove_repeats(empty, window).count() == 0


def test_null_and_repeated_ids(spark):
    """Rows without an id or with a repeated one are measured and grouped like any other."""
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(None, text, None, None, "x", 1), (1, text, None, None, "x", 1), (1, text, None, None, "x", 2), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(str, chunk_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "kept").toLocalIterator())) == sorted(
        ["Row(doc_id=None, keep_id=1, kept=False)", "Row(doc_id=None, keep_id=None, kept=True)"]
        + ["Row(doc_id=1, keep_id=1, kept=True)"] * 2
    )
    assert [r["component_id"] for r in simhash.simhash_groups(docs).where("fingerprint != 0").collect()] == [1, 1, 1]
    assert source_mix.mix_sources(docs).count() == 4
    assert repeats.remove_repeats(docs).where("n_removed = 60").count() == 3
    assert sum(r["length"] for r in packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json")).where("doc_id is null").collect()) > 1
    assert token_files.read_token_files(token_files.write_token_files(docs, _tokenizer("word_bpe_49k.json"), 2)).count() == 4
