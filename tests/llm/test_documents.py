"""Each corpus operation against a plain version, on small rows with nulls, ties, repeats and odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log2, log10

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from changeflow.llm import exact_dedup, hilbert_shards, language_id, maxent_scores, ngram_join, piece_tokens, secrets, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, copies string, digest string"
WORDS = "the of and river stone light house green walk seven morning paper".split()


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def texts() -> list[str | None]:
    """Made-up texts: near copies of one another, equal ones but for case, short, long, empty and null ones."""
    rng = random.Random(5)
    base = [" ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(n)) for n in (40, 60, 300, 6000)]
    near = [t.replace(" ", f" word{i} ", 1) for i in range(3) for t in base]
    return [*base, *near, base[0].upper(), base[0], None, "", " \t\n", "...", "one two", "One  two", "é É", "É É", "x" * 70_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None, "é"][i % 4], "own", "own") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", "en", "a", "own", "own")], SCHEMA).repartition(3).cache()


def test_exact_copies(docs):
    rows = docs.collect()
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    found = exact_dedup.mark_copies(docs).select("doc_id", "text", "copies.*", "digest").collect()
    assert len(found) == len(rows)
    for r in found:
        same = groups[lower(r.text)]
        keep = max((i for i in same if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(lower(r.text).encode()).hexdigest() and r.digest == "own"
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r.copies for r in kept.collect()} == {"own"}


@pytest.mark.parametrize("task_ngrams", [None, 500])
def test_near_copies(docs, monkeypatch, task_ngrams):
    if task_ngrams:
        for name in ("SLICE_NGRAMS", "BITMAP_NGRAMS", "ARRAY_NGRAMS"):
            monkeypatch.setattr(ngram_join, name, task_ngrams)
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(r.text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    labels = [r.doc_id for r in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    labels[i] = min(labels[i], labels[j])
    found = Counter((r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.group_texts(docs).where("doc_id is not null").collect())
    assert found == Counter((r.doc_id, len(s), label) for r, s, label in zip(rows, sets, labels))


def test_near_copies_in_many_runs_of_sets(docs, monkeypatch):
    whole = Counter(tuple(r) for r in ngram_join.group_texts(docs).collect())
    for name, value in {"SLICE_NGRAMS": 100, "COUNTED_NGRAMS": 300, "MOST_SETS": 7}.items():
        monkeypatch.setattr(ngram_join, name, value)
    assert Counter(tuple(r) for r in ngram_join.group_texts(docs).collect()) == whole


def test_dealing_ngrams_takes_few_bytes_in_many_slices(spark):
    texts = spark.range(2000).selectExpr("array_join(transform(sequence(1, 100), x -> hash(id, x)), ' ') AS text").repartition(1)
    nothing = spark.sparkContext.broadcast(np.empty(0, np.uint64))
    sizes = {}
    for bits in (0, 8):
        dealt = texts.mapInArrow(ngram_join._deal(5, 75, nothing, bits), ngram_join.PACKED_SCHEMA)
        held = [F.sum(F.coalesce(F.octet_length(c), F.lit(0))) for c, kind in dealt.dtypes if kind == "binary"]
        sizes[bits] = sum(x or 0 for x in dealt.agg(*held).first())
    assert sizes[8] == sizes[0] < 8 * 2000 * 96


def test_secrets_match_regular_expressions(spark):
    # made-up credentials for the test
    parts = ["password", "Token", "api_key", "=", ":", " ", "'", "AKIA", "0123456789ab", "deadbeef", "ABCDEFGH", "é", "😀", "_", "?", "a"]
    rng, scanner = random.Random(2), secrets.Scanner(secrets.BASE_RULES)
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert scanner.find(text) == sorted(want)
    rows = spark.createDataFrame([(1, None), (2, "ghp_" + "a1" * 20)], "doc_id long, text string")
    assert [[s.kind for s in r.secrets] for r in secrets.find_secrets(rows).orderBy("doc_id").collect()] == [[], ["code_host", "hex"]]


def test_tokens_equal_the_library(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    with open(file, "rb") as opened:
        model = piece_tokens.PieceModel(opened.read())
    rng = random.Random(3)
    odd = ["a", " ", "  ", "the", "▁", "\n", "\t", "é", "😀", "͸", "aaaa", "<s>", "<0x41>", "\x00", "ab"]
    samples = ["".join(rng.choices(odd, k=rng.randrange(40))) for _ in range(2000)] + [t or "" for t in texts()]
    encoded = model.encode(pa.array(samples, pa.string()))
    assert encoded.to_pylist() == library.encode(samples)
    assert [t.decode() for t in model.decode(encoded)] == [library.decode(ids) for ids in encoded.to_pylist()]
    assert piece_tokens.encode_column(docs, file).where("tokens is null").count() == 0


def test_scores_by_counts(docs):
    rows = docs.collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lower(r.text)) + [None] for r in rows]
    held = [r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in rows]
    counts = Counter(w for own, out in zip(tokens, held) if not out for w in own)
    total = sum(counts.values())
    every = log10(total + 0.5 * (len(counts) + 1))
    want = sorted((len(t), sum(counts[w] > 0 for w in t), h, round(sum(log10(counts[w] + 0.5) - every for w in t), 4)) for t, h in zip(tokens, held))
    found = maxent_scores.score_texts(docs).collect()
    got = sorted((r.n_tokens, r.n_known, r.held_out, round(r.base_score, 4)) for r in found)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-3 for g, w in zip(got, want))
    assert {r.train_tokens for r in found} == {total} and all(r.score < 0 for r in found)


def test_scores_learn_word_order_from_all_texts(spark):
    # made-up texts: each of 2,000 pairs of words stands in four texts only
    rows = [(i, f"u{i % 2000} v{i % 2000} " * 8) for i in range(8000)]
    found = maxent_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    gains = sorted((r.score - r.base_score) / r.n_tokens for r in found)
    assert gains[len(gains) // 20] > 0.5


def test_shards_are_equal_runs(docs):
    own = F.lit("own")
    rows = docs.select("doc_id", "source", F.length("text").alias("size"), own.alias("Shard"), own.alias("slot"))
    placed = hilbert_shards.curve_shards(rows, ["source", "size"], "doc_id", 4)
    assert placed.columns == ["doc_id", "source", "size", "shard", "slot"]
    slots: dict[int, list[int]] = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2)])
def test_curve_visits_neighbours(spark, axes, bits):
    cells = spark.range(1 << axes * bits).select(*(F.shiftright("id", i * bits).bitwiseAND((1 << bits) - 1).cast("int").alias(f"c{i}") for i in range(axes)))
    rows = cells.withColumn("at", hilbert_shards.curve_index([F.col(f"c{i}") for i in range(axes)], bits)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(len(rows)))
    assert all(sum(abs(a - b) for a, b in zip(x[:-1], y[:-1])) == 1 for x, y in zip(rows, rows[1:]))


def test_mix_comes_near_its_targets(docs):
    plan = source_mix.plan_mix(docs).collect()
    assert len(plan) == docs.count()
    sources: dict = {}
    for r in plan:
        assert 0 <= r.copies <= 2
        sources.setdefault(r.source, []).append(r)
    for rows in sources.values():
        assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= max(r.size for r in rows)
    assert sum(rows[0].target for rows in sources.values()) == pytest.approx(1.5 * sum(r.size for r in plan))
    assert Counter(plan) == Counter(source_mix.plan_mix(docs).collect())


def test_copies_replace_a_column_of_that_name(spark):
    rows = spark.range(50).selectExpr("id", "'a' as source", "10 as size", "1.5 as expected", "'own' as copies")
    found = source_mix.round_copies(rows, "id")
    assert found.columns == ["id", "source", "size", "expected", "copies"]
    assert sum(r.copies for r in found.collect()) == 75


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    sounds = {"aa": "ba ke lo mi".split(), "bb": "sch ung ein ver".split()}
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(30)), k) for i in range(200) for k in ["aa" if i % 2 else "bb"]]
    rows += [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)]
    found = {r.doc_id: r.language for r in language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:200]) and {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in found.items())


def test_code_lengths_match_a_plain_coder():
    rng = random.Random(9)
    trained = {lang: ["".join(rng.choices(letters, k=60)) for _ in range(8)] for lang, letters in {"aa": "abc é", "bb": "abcd", "cc": "xyz a"}.items()}
    depth = language_id.DEPTH
    counts = {lang: Counter((t[i - depth : i + 1]) for text in own for t in [b"\n" * depth + text.encode()] for i in range(depth, len(t))) for lang, own in trained.items()}
    rows = [(i, int.from_bytes(w, "big"), n) for i, lang in enumerate(sorted(counts)) for w, n in counts[lang].items()]
    model = language_id.LanguageModel(sorted(counts), *(np.array(c) for c in zip(*rows)))
    shallow = language_id.LanguageModel(sorted(counts), *(np.array(c) for c in zip(*rows)), cells=1000)
    assert len(model.levels) == depth + 1 and 1 < len(shallow.levels) < depth + 1

    def plain(text: str, lang: str, depth: int) -> float:
        data, bits = b"\n" * language_id.DEPTH + text.encode(), 0.0
        for i in range(language_id.DEPTH, len(data)):
            for k in range(depth, -1, -1):
                after = Counter()
                for w, n in counts[lang].items():
                    if w[-1 - k : -1] == data[i - k : i]:
                        after[w[-1]] += n
                if after[data[i]]:
                    bits += log2((after.total() + len(+after)) / after[data[i]])
                    break
                if +after:
                    bits += log2((after.total() + len(+after)) / len(+after))
            else:
                bits += 8
        return bits

    samples = ["abcabc", "", None, "é", "xyz", "\n", "q" * 20, "a", trained["bb"][0]]
    for model in (model, shallow):
        want = [[plain(t or "", lang, len(model.levels) - 1) for lang in sorted(counts)] for t in samples]
        assert np.allclose(model.text_bits(pa.array(samples, pa.string())), want, atol=1e-3)


def test_only_texts_in_known_languages_stay(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("the cat sat on a mat with his old hat".split(), k=20)), "en" if i % 2 else None) for i in range(100)]
    rows += [(200 + i, " ".join(rng.choices("der hund und die katze im haus".split(), k=20)), "de") for i in range(50)]
    rows += [(300, "語" * 40, None), (301, None, "en"), (302, "12", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in language_id.keep_languages(docs).collect()}
    assert kept == {i: "en" for i in range(100)} | {200 + i: "de" for i in range(50)}
    assert {r.lang for r in language_id.keep_languages(docs, ["de"]).collect()} == {"de"}


def test_texts_without_any_language_label_are_kept(spark):
    rows = [(1, "a walk by the river", None), (2, None, None), (3, "12 !?", None), (4, "é", None)]
    kept = language_id.keep_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


@pytest.mark.parametrize("apply", [exact_dedup.drop_copies, ngram_join.drop_near_copies, language_id.keep_languages, source_mix.mix_documents, secrets.find_secrets, maxent_scores.score_texts])
def test_empty_tables(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).count() == 0
