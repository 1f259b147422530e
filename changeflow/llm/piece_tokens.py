"""Encode texts with a SentencePiece BPE model, and decode them again, in numpy.

Texts are cut before every run of blanks, since no piece of such a model has a
blank after another character.  The different words of a batch are merged
together: all symbols lie in one flat array, each round finds every word's best
pair, merges it, and drops the words in which no pair is left.

The merge order is the library's: the best score first, the leftmost of equal
ones.  A pair is merged everywhere in a word at once only if the new piece
cannot form a pair that would have come earlier; otherwise one at a time.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from changeflow.llm.common import limit_batches, release_memory, text_buffer
from changeflow.session import read_table

BLANK = "▁"
LAST = np.int32(2**31 - 1)
PART_BYTES = 1 << 19
UNKNOWN_SURFACE = " ⁇ "


class PieceModel:
    """Merge ranks, piece surfaces and byte pieces of a BPE model with byte fallback."""

    def __init__(self, serialized: bytes):
        model = model_pb2.ModelProto.FromString(serialized)
        self._check(model)
        kinds = model_pb2.ModelProto.SentencePiece
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        scores = np.array([p.score for p in model.pieces])
        order = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.size = len(model.pieces)
        self.char_symbols = np.arange(0x110000, dtype=np.int32) + self.size
        self.byte_ids = np.zeros(256, np.int32)
        surfaces = []
        for i, piece in enumerate(model.pieces):
            if piece.type == kinds.BYTE:
                self.byte_ids[int(piece.piece[3:5], 16)] = i
                surfaces.append(bytes([int(piece.piece[3:5], 16)]))
            elif piece.type == kinds.NORMAL:
                surfaces.append(piece.piece.replace(BLANK, " ").encode())
                if len(piece.piece) == 1:
                    self.char_symbols[ord(piece.piece)] = i
            else:
                surfaces.append(UNKNOWN_SURFACE.encode() if piece.type == kinds.UNKNOWN else b"")
        self.char_symbols[ord(" ")] = self.char_symbols[ord(BLANK)]
        self.surfaces = pa.array(surfaces, pa.binary())

        def symbol(text: str) -> int | None:
            return int(self.char_symbols[ord(text)]) if len(text) == 1 else normal.get(text)

        pairs = [
            (left, right, whole)
            for piece, whole in normal.items()
            for cut in range(1, len(piece))
            if (left := symbol(piece[:cut])) is not None and (right := symbol(piece[cut:])) is not None
        ]
        left, right, whole = np.array(pairs, np.int64).reshape(-1, 3).T
        self._fill_table(left << 32 | right, whole, order[whole])
        earliest = np.full(int(max(left.max(), right.max(), self.size)) + 1, LAST, np.int64)
        np.minimum.at(earliest, left, order[whole])
        np.minimum.at(earliest, right, order[whole])
        self.merges_at_once = earliest[: self.size] > order
        self.breaks = [b for b in (9, 10, 13) if not any(chr(b) in piece for piece in normal)]

    @staticmethod
    def _check(model: model_pb2.ModelProto) -> None:
        """Refuse models whose texts this module would encode differently."""
        spec, trainer = model.normalizer_spec, model.trainer_spec
        inner = any(BLANK in p.piece.lstrip(BLANK) for p in model.pieces)
        types = {p.type for p in model.pieces}
        special = types & {model_pb2.ModelProto.SentencePiece.USER_DEFINED, model_pb2.ModelProto.SentencePiece.UNUSED}
        plain = spec.add_dummy_prefix and spec.escape_whitespaces and not (spec.remove_extra_whitespaces or spec.precompiled_charsmap)
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or not plain or inner or special:
            raise ValueError("only BPE models with byte fallback, a blank put first and no other normalisation are supported")

    def _fill_table(self, keys: np.ndarray, whole: np.ndarray, order: np.ndarray) -> None:
        """An open hash table from pairs of symbols to the merged piece and its rank."""
        self.mask = (1 << (len(keys) * 8).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.whole = np.zeros(self.mask + 1, np.int32)
        self.order = np.full(self.mask + 1, LAST, np.int32)
        waiting, slot = np.arange(len(keys)), self._slot(keys)
        self.probes = 0
        while len(waiting):
            self.probes += 1
            free = self.keys[slot] == -1
            _, first = np.unique(slot, return_index=True)
            takes = np.zeros(len(slot), bool)
            takes[first] = True
            takes &= free
            self.keys[slot[takes]] = keys[waiting[takes]]
            self.whole[slot[takes]] = whole[waiting[takes]]
            self.order[slot[takes]] = order[waiting[takes]]
            waiting, slot = waiting[~takes], (slot[~takes] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(40)).astype(np.int64) & self.mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; ``LAST`` where no piece has the pair's text."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        order, whole = np.where(self.keys[slot] == keys, self.order[slot], LAST), self.whole[slot]
        unsure = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        for _ in range(self.probes):
            if not len(unsure):
                break
            slot[unsure] = (slot[unsure] + 1) & self.mask
            at = slot[unsure]
            hit = self.keys[at] == keys[unsure]
            order[unsure[hit]], whole[unsure[hit]] = self.order[at[hit]], self.whole[at[hit]]
            unsure = unsure[~hit & (self.keys[at] != -1)]
        return order, whole

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words, given one after another; return the same form."""
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        last = np.r_[word[1:] != word[:-1], True][: len(word)]
        order, whole = self.ranks(symbols, np.r_[symbols[1:], 0][: len(symbols)])
        order[last] = LAST
        done_symbols, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(order, starts)
            going = np.repeat(best < LAST, sizes)
            if not going.all():
                done_symbols.append(symbols[~going])
                done_words.append(word[~going])
                symbols, word, order, whole = symbols[going], word[going], order[going], whole[going]
                if not len(symbols):
                    break
                sizes, best = sizes[best < LAST], best[best < LAST]
            picked = np.flatnonzero(order == np.repeat(best, sizes))
            picked = picked[self._not_overlapping(picked, word[picked], whole[picked])]
            symbols[picked] = whole[picked]
            keep = np.ones(len(symbols), bool)
            keep[picked + 1] = False
            order[picked] = order[picked + 1]
            place = np.cumsum(keep) - 1
            symbols, word, order, whole = symbols[keep], word[keep], order[keep], whole[keep]
            changed = place[picked]
            before = changed[changed > 0] - 1
            changed = np.union1d(changed, before)
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            ends = place[picked]
            order[ends[np.r_[word[1:] != word[:-1], True][ends]]] = LAST
            order[changed], whole[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        words = np.concatenate([np.empty(0, np.int32), *done_words])
        by_word = np.argsort(words, kind="stable")
        return np.concatenate([np.empty(0, np.int32), *done_symbols])[by_word], np.bincount(words, minlength=len(lengths))

    def _not_overlapping(self, picked: np.ndarray, word: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Of the best pairs, those to merge now: every other one of touching pairs, or the first of the word."""
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(word)])
        mixed = whole != np.repeat(whole[starts], sizes)
        one_only = np.repeat(np.logical_or.reduceat(mixed | ~self.merges_at_once[whole], starts), sizes)
        is_first = np.zeros(len(word), bool)
        is_first[starts] = True
        runs = np.flatnonzero(is_first | np.r_[True, np.diff(picked) != 1])
        place = np.arange(len(picked)) - np.repeat(runs, np.diff(np.r_[runs, len(picked)]))
        return np.where(one_only, is_first, place % 2 == 0)

    def _word_tokens(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words, one after another, and how many each has."""
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        data, _ = text_buffer(words)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        symbols, counts = self.merge(self.char_symbols[chars], lengths)
        foreign = np.flatnonzero(symbols >= self.size)
        if not len(foreign):
            return symbols, counts
        raw = [chr(c).encode() for c in (symbols[foreign] - self.size).tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[foreign] = [len(r) for r in raw]
        starts = np.cumsum(sizes) - sizes
        out = np.repeat(symbols, sizes)
        spread = np.repeat(starts[foreign], sizes[foreign]) + _places(sizes[foreign])
        out[spread] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(counts)), counts)
        return out, np.bincount(word, sizes, minlength=len(counts)).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), BLANK, " ")
        filled = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_buffer(filled)
        if not len(data):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], pa.int32()))
        blank, alone = data == 32, np.isin(data, self.breaks)
        starts = alone.copy()
        starts[1:] |= alone[:-1] | (blank[1:] & ~blank[:-1])
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        begins = np.flatnonzero(starts)
        bounds = np.r_[begins, len(data)].astype(np.int32)
        words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        tokens, counts = self._word_tokens(words.dictionary)
        index = words.indices.to_numpy()
        sizes = counts[index]
        ends = np.cumsum(counts)
        ids = tokens[np.repeat((ends - counts)[index], sizes) + _places(sizes)]
        total = np.r_[0, np.cumsum(sizes)]
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(begins, offsets)].astype(np.int32)), pa.array(ids.astype(np.int32)))

    def decode(self, tokens: pa.ListArray) -> list[bytes]:
        """The texts of encoded ids, as UTF-8; the blank that encoding put first goes."""
        pieces = pa.ListArray.from_arrays(tokens.offsets, self.surfaces.take(tokens.values))
        return [raw.as_py().removeprefix(b" ") for raw in pc.binary_join(pieces, b"")]


def _places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... anew for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def text_parts(texts: pa.Array, size: int = PART_BYTES) -> Iterator[pa.Array]:
    """The column in slices of about ``size`` bytes, one text at least."""
    offsets, first = text_buffer(texts)[1], 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        release_memory()
        yield texts.slice(first, end - first)
        first = end


def _load(spark: SparkSession, model_file: str):
    limit_batches(spark)
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(PieceModel(file.read()))


def encode_column(docs: DataFrame, model_file: str, text_column: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with an array of token ids; a column named ``into`` is replaced."""
    shared = _load(docs.sparkSession, model_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(shared.value.encode, text_parts(texts))])

    return docs.withColumn(into, encode(text_column))


def token_digests(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct ``encoded``: token count, hash of the ids, and hash of the text they decode to."""
    shared = _load(docs.sparkSession, model_file)

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_parts(texts):
            tokens = shared.value.encode(part)
            decimal = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, tokens.values.cast(pa.string())), ",")
            for n, ids, text in zip(np.diff(tokens.offsets), decimal, shared.value.decode(tokens)):
                rows.append((int(n), hashlib.sha256(ids.as_py().encode()).hexdigest(), hashlib.sha256(text).hexdigest()))
        columns = list(zip(*rows)) or [(), (), ()]
        types = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("encoded", digest(text_column))


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document.  The model is ``piece_bpe_32k.model`` of the folder TOKENIZER_DIR, if not given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_digests(docs, model_file).select("doc_id", "encoded.*")
