"""Score texts with a hashed maximum-entropy language model.

All training tokens are counted.  The most frequent words form the model's
vocabulary, in classes of equal numbers of words.  A word's probability is that
of its class times that of the word in its class.  Both are softmaxes over sums
of weights, picked by the last word, the word before it (a skip) and the hash
of both.  All other words share one class, where a word's own count decides; as
last or skipped words they pick weights by their hash.  The hashed tables have
as many rows as there are words or pairs to tell apart, up to ``MOST_ROWS``,
since every task holds them.

Training starts from the counts and takes in all texts that are not held out.
They are dealt to parts of about ``PART_TOKENS`` tokens.  In each round, every
part is gone through by gradient steps from the shared weights.  Each row of
weights then moves by the mean change of the parts that used it.

Words are runs of characters other than blank, tab and line breaks, with A to Z
in lower case; each text has an end token, so an empty or null text scores as
that alone.  Words are told apart by 64-bit hashes.  Frequent words are looked
up in a table of bounded size that every task gets; the others meet their counts
in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import held_out, limit_batches, text_chunks
from changeflow.llm.words import mix, word_hashes
from changeflow.session import read_table

FOLDS = 5
END = np.uint64(0xE0D)
TABLE_WORDS = 1 << 18
WIDTH = 64
VOCABULARY = WIDTH * (WIDTH - 1)
OTHER = VOCABULARY
"""The vocabulary number of all words outside the vocabulary; its class is the last one."""
MOST_ROWS = 1 << 14
PART_TOKENS = 1 << 23
TRAIN_TASKS = 4
"""The least number of parts."""
SLICE_ROWS = 256
"""Weight rows whose changes are averaged together."""
PAIR_SHARE = 64
"""One in so many different pairs is counted, picked by hash."""
ROUNDS = 3
STEP = 0.3
BATCH = 2048


def tokens_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each run of texts: first row, end row, token hashes with an end token for each text, and their borders."""
    for first, end, data, offsets in text_chunks(texts):
        words, borders = word_hashes(data, offsets)
        yield first, end, np.insert(words, borders[1:], END), borders + np.arange(len(borders))


def _slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    return (hashes % np.uint64(slices)).astype(np.int64)


def _packed(slices: int, hashes: np.ndarray, values: np.ndarray, is_count: bool) -> pa.RecordBatch:
    """Hashes with a number each, dealt to slices: one row of packed arrays for each slice."""
    part = _slice_of(hashes, slices)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(slices + 1))
    rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
    columns = [
        pa.array([k for k, _ in rows], pa.int64()),
        pa.array([hashes[at].tobytes() for _, at in rows], pa.binary()),
        pa.array([values[at].astype(np.int64).tobytes() for _, at in rows], pa.binary()),
        pa.array([is_count] * len(rows), pa.bool_()),
    ]
    return pa.record_batch(columns, ["slice", "hashes", "numbers", "is_count"])


PACKED = "slice long, hashes binary, numbers binary, is_count boolean"


def _unpacked(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in (("hashes", np.uint64), ("numbers", np.int64)))


def _added(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes, sorted, with their summed counts."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    return hashes[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def count_words(texts: DataFrame, slices: int) -> DataFrame:
    """Count the tokens of a table of (text): packed rows, one for each slice of the hashes, with totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(tokens, return_counts=True) for _, _, tokens, _ in tokens_of(batch.column("text"))]
            if parts:
                yield _packed(slices, *_added(*map(np.concatenate, zip(*parts))), True)

    def add(group: pa.Table) -> pa.Table:
        hashes, counts = _added(*_unpacked(group))
        packed = _packed(slices, hashes, counts, True)
        return pa.Table.from_batches([packed]).append_column("words", pa.array([len(hashes)])).append_column("tokens", pa.array([int(counts.sum())]))

    return texts.mapInArrow(count, PACKED).groupBy("slice").applyInArrow(add, f"{PACKED}, words long, tokens long")


def frequent_words(counts: DataFrame, most: int = TABLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent words, at most ``most`` of them, by falling count."""

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers in batch.column("numbers"):
                level, n = np.unique(np.floor(np.log2(np.frombuffer(numbers.as_py(), np.int64)) * 16), return_counts=True)
                yield pa.record_batch([pa.array(level.astype(np.int64)), pa.array(n)], ["level", "n"])

    least, total = np.inf, 0
    for row in counts.mapInArrow(levels, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).orderBy(F.desc("level")).collect():
        total += row.n
        if total > most:
            break
        least = row.level

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, numbers in zip(batch.column("hashes"), batch.column("numbers")):
                numbers = np.frombuffer(numbers.as_py(), np.int64)
                kept = np.floor(np.log2(numbers) * 16) >= least
                yield pa.record_batch([pa.array(np.frombuffer(hashes.as_py(), np.int64)[kept]), pa.array(numbers[kept])], ["hash", "n"])

    found = counts.mapInArrow(pick, "hash long, n long").toArrow()
    hashes, numbers = found.column("hash").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.lexsort((hashes, -numbers))
    return hashes[order], numbers[order]


class Weights(NamedTuple):
    """Rows of class weights and of word weights; the last rows hold the start values from the counts."""

    classes: np.ndarray
    words: np.ndarray

    @property
    def pairs(self) -> int:
        """Rows for hashed pairs, in either table."""
        return len(self.words) - WIDTH

    @property
    def contexts(self) -> int:
        """Rows for last words, and as many for skipped ones."""
        return (len(self.classes) - self.pairs - 1) // 2


def table_rows(different: int) -> int:
    """Rows of a hashed table for so many different keys: a power of two."""
    return min(MOST_ROWS, 1 << max(different - 1, 0).bit_length())


class WordTable:
    """Frequent words by hash: their place in the vocabulary and the logarithm of their count.

    ``rare_rows`` is the number of contexts that the words outside the vocabulary are hashed to.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, rare_rows: int = 1):
        self.rare_rows = rare_rows
        numbers = np.minimum(np.arange(len(hashes)), OTHER)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], numbers[order].astype(np.int32)
        self.logs = np.log10(counts[order] + 0.5)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vocabulary number and log count of each token, and whether it is in the table."""
        if not len(self.hashes):
            return np.full(len(tokens), OTHER), np.zeros(len(tokens)), np.zeros(len(tokens), bool)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        found = self.hashes[at] == tokens
        return np.where(found, self.numbers[at], OTHER), np.where(found, self.logs[at], 0.0), found

    def contexts(self, tokens: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """What each token counts as for the words after it: its vocabulary number, or one from ``OTHER`` on by its hash."""
        return np.where(numbers == OTHER, OTHER + (tokens % np.uint64(self.rare_rows)).astype(np.int64), numbers)


def start_weights(counts: np.ndarray, total: int, rare_rows: int, pair_rows: int) -> Weights:
    """Weights with which the model gives each vocabulary word its share of all training tokens."""
    known = np.zeros(VOCABULARY)
    known[: len(counts[:VOCABULARY])] = counts[:VOCABULARY]
    by_class = known.reshape(-1, WIDTH) + 0.5 / WIDTH
    mass = np.r_[by_class.sum(1), max(total - known.sum(), 0) + 0.5]
    classes = np.zeros((2 * (VOCABULARY + rare_rows) + pair_rows + 1, WIDTH), np.float32)
    classes[-1] = np.log(mass / mass.sum())
    words = np.zeros((pair_rows + WIDTH, WIDTH), np.float32)
    words[pair_rows:-1] = np.log(by_class / by_class.sum(1, keepdims=True))
    return Weights(classes, words)


def words_before(contexts: np.ndarray, borders: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of the last word and of the one before it, for each token; texts start after two end tokens."""
    last, skip = np.empty_like(contexts), np.empty_like(contexts)
    last[1:], skip[2:] = contexts[:-1], contexts[:-2]
    starts = borders[:-1]
    last[starts] = skip[starts] = end
    skip[starts[np.diff(borders) > 1] + 1] = end
    return last, skip


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix((first << 32 | second).astype(np.uint64))


def features(weights: Weights, contexts: np.ndarray, borders: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of class weights and of word weights for each token."""
    last, skip = words_before(contexts, borders, end)
    own_class = np.minimum(contexts, OTHER) // WIDTH
    pair, in_class = ((_pair(last, x) % np.uint64(weights.pairs)).astype(np.int64) for x in (skip, own_class))
    every = weights.contexts
    classes = np.stack([last, every + skip, 2 * every + pair, np.full(len(last), 2 * every + weights.pairs)], 1)
    return classes, np.stack([in_class, weights.pairs + own_class], 1)


def _shares(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax of the summed weight rows."""
    sums = table.take(rows[:, 0], 0)
    for k in range(1, rows.shape[1]):
        sums += table.take(rows[:, k], 0)
    sums -= sums.max(1, keepdims=True)
    np.exp(sums, out=sums)
    sums /= sums.sum(1, keepdims=True)
    return sums


def token_scores(weights: Weights, contexts: np.ndarray, borders: np.ndarray, end: int) -> np.ndarray:
    """log10 probability of each token's vocabulary number."""
    out, numbers = np.zeros(len(contexts)), np.minimum(contexts, OTHER)
    classes, words = features(weights, contexts, borders, end)
    for at in range(0, len(numbers), BATCH):
        part = slice(at, at + BATCH)
        own = numbers[part]
        out[part] = np.log10(_shares(weights.classes, classes[part])[np.arange(len(own)), own // WIDTH])
        inner = np.flatnonzero(own != OTHER)
        out[at + inner] += np.log10(_shares(weights.words, words[part][inner])[np.arange(len(inner)), own[inner] % WIDTH])
    return out


def _descend(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, target: np.ndarray) -> None:
    """One gradient step for the given tokens, with a step per row that shrinks as its gradients add up."""
    slope = _shares(table, rows)
    slope[np.arange(len(target)), target] -= 1
    used = rows[:, :-1].T.ravel()
    order = np.argsort(used)
    used = used[order]
    starts = np.flatnonzero(np.r_[True, used[1:] != used[:-1]])
    touched = used[starts]
    change = np.add.reduceat(slope.take(order % len(rows), 0), starts, axis=0)
    squares[touched] += (change**2).mean(1)
    table[touched] -= STEP * change / np.sqrt(squares[touched] + 1e-2)[:, None]


def _number(table):
    """Each run of texts as the contexts of its tokens, with the borders of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, tokens, borders in tokens_of(batch.column("text")):
                contexts = table.value.contexts(tokens, table.value.find(tokens)[0]).astype(np.uint16)
                yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in (contexts, borders.astype(np.int64))], ["contexts", "borders"])

    return run


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for contexts, borders in zip(batch.column("contexts"), batch.column("borders")):
            yield np.frombuffer(contexts.as_py(), np.uint16).astype(np.int64), np.frombuffer(borders.as_py(), np.int64)


def count_pairs(numbered: DataFrame, end: int) -> int:
    """About how many different pairs of a last and a skipped word there are."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts, borders in _numbered(batches):
            pairs = _pair(*words_before(contexts, borders, end))
            yield pa.record_batch([pa.array(np.unique(pairs[pairs >> np.uint64(32) & np.uint64(PAIR_SHARE - 1) == 0]).view(np.int64))], ["pair"])

    return PAIR_SHARE * numbered.mapInArrow(pick, "pair long").agg(F.approx_count_distinct("pair")).first()[0]


def _improve(weights, end: int):
    """Go through one part by gradient steps from the shared weights; return the changes of the rows used, in half precision."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Weights(*(w.copy() for w in weights.value))
        squares = [np.zeros(len(w), np.float32) for w in own]
        for contexts, borders in _numbered(batches):
            numbers = np.minimum(contexts, OTHER)
            classes, words = features(own, contexts, borders, end)
            for part in np.array_split(np.random.default_rng(0).permutation(len(numbers)), len(numbers) // BATCH + 1):
                _descend(own.classes, squares[0], classes[part], numbers[part] // WIDTH)
                inner = part[numbers[part] != OTHER]
                if len(inner):
                    _descend(own.words, squares[1], words[inner], numbers[inner] % WIDTH)
        for k, (new, old, seen) in enumerate(zip(own, weights.value, squares)):
            for first in range(0, len(new), SLICE_ROWS):
                used = np.flatnonzero(seen[first : first + SLICE_ROWS])
                if len(used):
                    change = (new[first + used] - old[first + used]).astype(np.float16)
                    packed = [pa.array([x.tobytes()], pa.binary()) for x in (used.astype(np.int16), change)]
                    yield pa.record_batch([pa.array([k], pa.int32()), pa.array([first], pa.int32()), *packed], ["kind", "first", "used", "change"])

    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of each row in one slice of a weight table, over the parts that used it."""
    sums, parts, place = np.zeros((SLICE_ROWS, WIDTH), np.float32), np.zeros((SLICE_ROWS, 1), np.float32), []
    for batch in batches:
        place = place or [batch.column(c)[:1] for c in ("kind", "first")]
        for used, change in zip(batch.column("used"), batch.column("change")):
            rows = np.frombuffer(used.as_py(), np.int16)
            sums[rows] += np.frombuffer(change.as_py(), np.float16).reshape(-1, WIDTH)
            parts[rows] += 1
    yield pa.record_batch([*place, pa.array([(sums / np.maximum(parts, 1)).tobytes()], pa.binary())], ["kind", "first", "change"])


def train(parts: DataFrame, weights: Weights, end: int) -> Weights:
    """Fit the weights to a stored table of (contexts, borders), each partition a part, in rounds of local steps and averaging.

    This changes ``weights``.
    """
    for _ in range(ROUNDS):
        shared = parts.sparkSession.sparkContext.broadcast(weights)
        changes = parts.mapInArrow(_improve(shared, end), "kind int, first int, used binary, change binary")
        means = changes.groupBy("kind", "first").applyInArrow(_average, "kind int, first int, change binary")
        for row in means.checkpoint().toLocalIterator():
            own = weights[row.kind][row.first : row.first + SLICE_ROWS]
            own += np.frombuffer(row.change, np.float32).reshape(-1, WIDTH)[: len(own)]
        shared.destroy()
    return weights


def _score(table, weights, end: int, slices: int):
    """Score what the table knows of each text; send the other words to their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, stop, tokens, borders in tokens_of(batch.column("text")):
                numbers, logs, found = table.value.find(tokens)
                starts, keys = borders[:-1], key + np.arange(stop - first)
                own = np.where(numbers == OTHER, logs, 0.0) + token_scores(weights.value, table.value.contexts(tokens, numbers), borders, end)
                sums = [np.add.reduceat(x, starts) for x in (found.astype(np.int64), (numbers == OTHER).astype(np.int64), logs, own)]
                rows = batch.slice(first, stop - first)
                columns = [pa.array(keys), rows.column("id"), rows.column("held_out"), pa.array(np.diff(borders)), *map(pa.array, sums)]
                nothing = [pa.nulls(len(keys), t) for t in (pa.int64(), pa.binary(), pa.binary(), pa.bool_())]
                names = ["key", "id", "held_out", "n_tokens", "n_known", "n_other", "base", "own", "slice", "hashes", "numbers", "is_count"]
                yield pa.record_batch([*columns, *nothing], names)
                rare = np.flatnonzero(~found)
                if len(rare):
                    sent = _packed(slices, tokens[rare], keys[np.searchsorted(borders, rare, side="right") - 1], False)
                    yield pa.record_batch([*(pa.nulls(sent.num_rows, c.type) for c in columns), *sent.columns], names)
                key += stop - first

    return run


def _look_up(group: pa.Table) -> pa.Table:
    """Sum the log counts of rare words by text."""
    is_count = group.column("is_count")
    hashes, counts = _unpacked(group.filter(is_count))
    tokens, keys = _unpacked(group.filter(pc.invert(is_count)))
    known, values = np.zeros(len(tokens), np.int64), np.full(len(tokens), np.log10(0.5))
    if len(hashes) and len(tokens):
        at = np.minimum(np.searchsorted(hashes, tokens), len(hashes) - 1)
        known = (hashes[at] == tokens).astype(np.int64)
        values = np.log10(np.where(known, counts[at], 0) + 0.5)
    texts, place = np.unique(keys, return_inverse=True)
    return pa.table({"key": texts, "more_known": np.bincount(place, known, len(texts)).astype(np.int64), "more": np.bincount(place, values, len(texts)).astype(float)})


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each text: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` rates each token by its smoothed share of the training
    tokens; ``score`` is the model's log10 probability.  Rows whose id has a
    checksum of 1 modulo ``FOLDS`` are held out from all learning.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), held_out(id_column, FOLDS).alias("held_out"))
    learned = rows.where("not held_out")
    slices = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = count_words(learned.select("text"), slices).checkpoint()
    words, total = (x or 0 for x in counts.agg(F.sum("words"), F.sum("tokens")).first())
    hashes, numbers = frequent_words(counts)
    table = WordTable(hashes, numbers, table_rows(words - VOCABULARY))
    end = int(table.contexts(np.array([END]), table.find(np.array([END]))[0])[0])
    table = spark.sparkContext.broadcast(table)
    numbered = learned.select("text").mapInArrow(_number(table), "contexts binary, borders binary")
    parts = numbered.repartition(max(TRAIN_TASKS, -(-total // PART_TOKENS))).checkpoint()
    start = start_weights(numbers, total, table.value.rare_rows, table_rows(count_pairs(parts, end)))
    weights = spark.sparkContext.broadcast(train(parts, start, end))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"key long, id {kind}, held_out boolean, n_tokens long, n_known long, n_other long, base double, own double, {PACKED}"
    scored = rows.mapInArrow(_score(table, weights, end, slices), schema).checkpoint()
    packed = ["slice", "hashes", "numbers", "is_count"]
    asked = scored.where("slice is not null").select(*packed).unionByName(counts.select(*packed))
    rare = asked.groupBy("slice").applyInArrow(_look_up, "key long, more_known long, more double")
    rare = rare.groupBy("key").agg(F.sum("more_known").alias("more_known"), F.sum("more").alias("more"))
    everything = total + 0.5 * (words + 1)
    in_vocabulary = float((numbers[:VOCABULARY] + 0.5).sum())
    more = F.coalesce("more", F.lit(0.0))
    return scored.where("slice is null").join(rare, "key", "left").select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(everything))).alias("base_score"),
        (F.col("own") + more - F.col("n_other") * float(np.log10(max(everything - in_vocabulary, 0.5)))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    return score_texts(read_table(spark, data_dir, "documents"))
