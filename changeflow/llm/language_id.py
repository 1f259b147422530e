"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``DEPTH`` bytes long.  A byte seen
after the longest context is coded by its share there; otherwise an escape is
coded and the next shorter context tried.  The escape takes as much weight as the
context has different bytes.  The trees are frozen after training, so a byte's
code length depends on the bytes before it alone.  The trees of all languages are
stored together, as sorted tables of the byte sequences that were seen.  A text's
language is the one that codes the whole text in the fewest bits.

The trees are trained on ``TRAINING_BYTES`` of text at most, shared by the
languages and picked by a hash of the ids.  With many languages they are less
deep, so that they fit ``MODEL_CELLS``.  ``und`` is predicted for texts that are
null or have no letter, and for all texts if there is nothing to learn from.
Rows that repeat are predicted alike; of languages that code a text equally well,
the first by name is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import broadcast_if_small, fresh, held_out, limit_batches, release_memory, text_buffer, text_chunks
from changeflow.session import read_table

DEPTH = 4
TRAINING_BYTES = 16 << 20
MODEL_CELLS = 16 << 20
"""Most code lengths in a model: one for each byte sequence and language."""
UNKNOWN = "und"
FOLDS = 3
PLAIN_BITS = 8


def _windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte and the ``DEPTH`` bytes before it as one number; texts start after line feeds."""
    windows = data.astype(np.int64)
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), 10, np.int64)
        inside = np.flatnonzero(place[back:] >= back) + back
        before[inside] = data[inside - back]
        windows |= before << 8 * back
    return windows


def _count_windows(languages: list[str]):
    """Count the windows of each language's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, lang in enumerate(languages):
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for _, _, data, offsets in text_chunks(texts):
                    seen, counts = np.unique(_windows(data, offsets), return_counts=True)
                    yield pa.record_batch([pa.array(np.full(len(seen), number, np.int32)), pa.array(seen), pa.array(counts)], ["lang", "seen", "n"])

    return run


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class LanguageModel:
    """Frozen code lengths in bits, with a column for each language.

    ``levels[depth]`` holds the sequences of a context of ``depth`` bytes and the
    next byte, their code lengths, the contexts, and the lengths of their escapes.
    """

    def __init__(self, languages: list[str], lang: np.ndarray, windows: np.ndarray, counts: np.ndarray, cells: int = MODEL_CELLS):
        self.languages, self.levels = languages, []
        for depth in range(DEPTH + 1):
            seen, place = np.unique(windows & (1 << 8 * (depth + 1)) - 1, return_inverse=True)
            cells -= len(seen) * len(languages)
            if depth and cells < 0:
                break
            n = np.bincount(place * len(languages) + lang, counts, len(seen) * len(languages)).reshape(-1, len(languages))
            contexts, of = np.unique(seen >> 8, return_inverse=True)
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            kinds, total = np.add.reduceat(n > 0, starts, dtype=np.int64), np.add.reduceat(n, starts)
            escapes = np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1))
            shorter = self.levels[-1][1][_find(self.levels[-1][0], seen & (1 << 8 * depth) - 1)[0]] if depth else PLAIN_BITS
            bits = np.where(n > 0, np.log2((total + kinds)[of] / np.maximum(n, 1), where=n > 0, out=np.zeros_like(n)), escapes[of] + shorter)
            self.levels.append((seen, bits.astype(np.float32), contexts, escapes.astype(np.float32)))

    def byte_bits(self, windows: np.ndarray) -> np.ndarray:
        """The code length of each window's last byte in each language."""
        bits, left, keys = None, np.arange(len(windows)), windows
        for depth in range(len(self.levels) - 1, -1, -1):
            seen, lengths, contexts, escapes = self.levels[depth]
            keys = keys & (1 << 8 * (depth + 1)) - 1
            at, known = _find(seen, keys)
            if bits is None:
                bits = lengths[at]
                bits[~known] = 0
            else:
                bits[left[known]] += lengths[at[known]]
            left, keys = left[~known], keys[~known]
            at, known = _find(contexts, keys >> 8)
            bits[left[known]] += escapes[at[known]]
        bits[left] += PLAIN_BITS
        return bits

    def text_bits(self, texts: pa.Array) -> np.ndarray:
        """Code length of each whole text in each language; 0 for empty texts."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, _, data, offsets in text_chunks(texts):
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                out[first + filled] = np.add.reduceat(self.byte_bits(_windows(data, offsets)), offsets[:-1][filled], axis=0, dtype=np.float64)
        return out


def train(labelled: DataFrame, training_bytes: int = TRAINING_BYTES) -> LanguageModel | None:
    """Fit the trees to a table of (id, text, lang), taking about ``training_bytes`` of text at most."""
    labelled = labelled.where("lang is not null and text <> ''")
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).checkpoint()
    languages = sorted(r["lang"] for r in sizes.select("lang").collect())
    if not languages:
        return None
    share = sizes.select("lang", (F.lit(training_bytes / len(languages)) / F.col("size")).alias("share"))
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    picked = labelled.join(broadcast_if_small(share, 64), "lang").where(spread < F.col("share")).select("lang", "text")
    counted = picked.mapInArrow(_count_windows(languages), "lang int, seen long, n long").groupBy("lang", "seen").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    return LanguageModel(languages, *(found.column(c).to_numpy() for c in ("lang", "seen", "n"))) if len(found) else None


def has_letter(text_column: str) -> Column:
    """Whether a text has a letter; a null text has none."""
    return F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: held_out, lang_pred, score and byte_bits.

    The score is the probability of the predicted language among all learned
    ones, as 64 bytes of the text's average would give it.  ``byte_bits`` is the
    average code length of a byte; null if nothing was predicted.  A column named
    ``into`` is replaced.
    """
    docs = docs.drop(into)
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    model = train(rows.where(~held_out("id", FOLDS)))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("byte_bits"))
    if model is None:
        guess = nothing
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf("struct<lang_pred:string,score:double,byte_bits:double>")
        def guess_language(texts: pa.Array) -> pa.Array:
            model = shared.value
            bits = model.text_bits(texts)
            lengths = np.maximum(np.diff(text_buffer(texts)[1]), 1)
            gap = (bits - bits.min(1, keepdims=True)) * np.minimum(1, 64 / lengths)[:, None]
            best = np.take(np.array(model.languages, object), bits.argmin(1))
            release_memory()
            columns = [pa.array(best, pa.string()), pa.array(1 / np.exp2(-gap).sum(1)), pa.array(bits.min(1) / lengths)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "byte_bits"])

        # Marked so that a filter on the result does not make Spark predict twice.
        guess = F.when(has_letter(text_column), guess_language.asNondeterministic()(text_column)).otherwise(nothing)
    column = fresh(docs, "guess")
    guessed = docs.withColumn(column, guess)
    marked = F.struct(held_out(id_column, FOLDS).alias("held_out"), *[F.col(column)[c].alias(c) for c in ("lang_pred", "score", "byte_bits")])
    return guessed.select(*docs.columns, marked.alias(into))


def keep_languages(docs: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages``, by default any that could be learned; a null lang is filled in.

    A text is in none of them if it has no letter, or if the trees of its language
    code it no better than plain bytes do.  If no row has a lang, there is nothing
    to learn: all texts with a letter stay, whatever ``languages`` says.
    """
    language = fresh(docs, "language")
    found = F.col(language)
    fits = found["byte_bits"] < PLAIN_BITS
    if languages is not None:
        fits &= found["lang_pred"].isin(languages)
    unlearned = (found["lang_pred"] == UNKNOWN) & has_letter("text")
    kept = identify(docs, into=language).where(F.coalesce(fits, F.lit(False)) | unlearned)
    lang = F.coalesce("lang", F.nullif(found["lang_pred"], F.lit(UNKNOWN))).alias("lang")
    return kept.select(*[lang if c == "lang" else F.col(c) for c in docs.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")).select("doc_id", "language.*")
