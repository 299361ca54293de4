"""Score texts with a hashed maximum-entropy language model, beside an add-one unigram score.

A word's probability is factored into that of its class and that of the word
within its class.  Both are softmax models over features of the words before
it: the last word, the one before that (a skip), and, for the class, the pair
of both; features are hashed into tables of fixed size.  The most frequent
words fill the classes by rank; all other words share one more class, within
which their corpus counts decide.  The model starts from the words' counts and
is trained by gradient steps that every task makes over its own texts; the
tasks' weights are averaged in a tree.

Words are told apart by 64-bit hashes.  Counts of all words are exact and
never gathered in one place: texts are dealt into chunks, each chunk lists its
distinct words, the lists are summed by hash range and returned to the chunks.
Null and empty texts have one token, their end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import groups, read_table, split_words
from starmart.session import new_run_dir

#: Classes of frequent words, and words in each.
N_CLASSES, CLASS_SIZE = 32, 32
N_FREQUENT = N_CLASSES * CLASS_SIZE
_CONTEXTS, _WORD_CONTEXTS = 2 * N_FREQUENT, 512
_CHUNK_TEXT = 4 << 20
# Tokens scored at once, and those of one gradient step.
_BATCH, _STEP = 4096, 16384
_FAN_IN = 32
_END = np.uint64(0x243F6A8885A308D3)


@dataclass
class Tokens:
    """Hashes of the words of several texts, each text closed by an end; ``first`` has where texts begin."""

    hashes: np.ndarray
    first: np.ndarray


def tokens(texts: list[str]) -> Tokens:
    words = split_words([t.encode("utf-8", "replace") for t in texts])
    first = words.first + np.arange(len(words.first))
    return Tokens(np.insert(words.hashes, words.first[1:], _END), first)


class Model:
    """Weights of the class and word softmaxes; ``frequent`` has the frequent words' hashes by rank."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        self.order = np.argsort(frequent)
        self.sorted = frequent[self.order]
        padded = np.zeros(N_FREQUENT)
        padded[: len(counts)] = counts
        by_class = padded.reshape(N_CLASSES, CLASS_SIZE)
        #: What the words outside the classes weigh together, one unseen word included.
        self.rest = float(total - counts.sum() + distinct - len(counts) + 1)
        self.class_bias = np.log(np.append(by_class.sum(axis=1) + 1e-9, self.rest)).astype(np.float32)
        self.word_bias = np.log(by_class + 1e-9).astype(np.float32)
        shapes = [(_CONTEXTS, N_CLASSES + 1)] * 3 + [(_WORD_CONTEXTS, N_CLASSES, CLASS_SIZE)] * 2
        self.tables = [np.zeros(shape, np.float32) for shape in shapes]

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each frequent word; the number of frequent words' places for all others."""
        if not len(self.sorted):
            return np.full(len(hashes), N_FREQUENT)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], N_FREQUENT)

    def contexts(self, hashes: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
        """Feature slots of each token: last word, skip, pair.  A text's first word follows an end."""
        spread = (hashes >> np.uint64(20)).astype(np.int64) % (_CONTEXTS - N_FREQUENT) + N_FREQUENT
        slot = np.where(ranks < N_FREQUENT, ranks, spread)
        end = int(self.ranks(np.array([_END]))[0])
        end = end if end < N_FREQUENT else int(_END >> np.uint64(20)) % (_CONTEXTS - N_FREQUENT) + N_FREQUENT
        last = np.concatenate([[end], slot[:-1]])
        opens = np.concatenate([[True], hashes[:-1] == _END])
        skip = np.where(opens, end, np.concatenate([[end], last[:-1]]))
        return [last, skip, (last * 7919 + skip * 104729) % _CONTEXTS]

    def scores(self, ranks: np.ndarray, at: list[np.ndarray]):
        """Scores of all classes for each token, and of the words of its class for frequent ones."""
        classes = self.class_bias + self.tables[0].take(at[0], axis=0)
        for table, a in zip(self.tables[1:3], at[1:]):
            classes += table.take(a, axis=0)
        known = np.flatnonzero(ranks < N_FREQUENT)
        own = ranks[known] // CLASS_SIZE
        rows = [a[known] % _WORD_CONTEXTS * N_CLASSES + own for a in at[:2]]
        words = self.word_bias.take(own, axis=0)
        for table, row in zip(self.tables[3:], rows):
            words += table.reshape(-1, CLASS_SIZE).take(row, axis=0)
        return classes, known, rows, words

    def score(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token, given its count in the training texts."""
        ranks, out = self.ranks(hashes), np.zeros(len(hashes))
        at = self.contexts(hashes, ranks)
        for i in range(0, len(hashes), _BATCH):
            part = slice(i, i + _BATCH)
            own_ranks = ranks[part]
            classes, known, _, words = self.scores(own_ranks, [a[part] for a in at])
            classes, words = _log_softmax(classes), _log_softmax(words)
            chosen = np.minimum(own_ranks // CLASS_SIZE, N_CLASSES)
            score = classes[np.arange(len(chosen)), chosen].astype(np.float64)
            score += np.where(own_ranks == N_FREQUENT, np.log((counts[part] + 1) / self.rest), 0)
            score[known] += words[np.arange(len(known)), own_ranks[known] % CLASS_SIZE]
            out[part] = score
        return out

    def train(self, hashes: np.ndarray, squares: list[np.ndarray], rate: float = 0.15) -> None:
        """One gradient step for each batch of tokens, scaled by the past gradients of each weight."""
        ranks = self.ranks(hashes)
        at = self.contexts(hashes, ranks)
        for i in range(0, len(hashes), _STEP):
            part = slice(i, i + _STEP)
            own_ranks, own_at = ranks[part], [a[part] for a in at]
            classes, known, rows, words = self.scores(own_ranks, own_at)
            gradient = _minus_softmax(classes)
            gradient[np.arange(len(gradient)), np.minimum(own_ranks // CLASS_SIZE, N_CLASSES)] += 1
            for table, square, a in zip(self.tables[:3], squares[:3], own_at):
                _step(table, square, a, gradient, rate)
            gradient = _minus_softmax(words)
            gradient[np.arange(len(known)), own_ranks[known] % CLASS_SIZE] += 1
            for table, square, row in zip(self.tables[3:], squares[3:], rows):
                _step(table.reshape(-1, CLASS_SIZE), square.reshape(-1, CLASS_SIZE), row, gradient, rate)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _minus_softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities with a minus sign, in place of their scores."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= -x.sum(axis=1, keepdims=True)
    return x


def _step(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """Add each row's summed gradient to the table."""
    if not len(rows):
        return
    order = np.argsort(rows.astype(np.int16), kind="stable")
    ordered = rows[order]
    begin = np.flatnonzero(np.diff(ordered, prepend=-1))
    total, row = np.add.reduceat(gradient[order], begin, axis=0), ordered[begin]
    past = squares.take(row, axis=0)
    past += total * total
    squares[row] = past
    past += 1
    total *= rate / np.sqrt(past, out=past)
    table[row] += total


# --- counts of all words -----------------------------------------------------


def _packed(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def _lister(n_ranges: int):
    """Of a chunk of texts, the distinct words and their counts in training texts, cut into hash ranges."""

    def list_words(chunk: pa.Table) -> pa.Table:
        hashes, trained = [], []
        is_training = iter(chunk["training"].to_pylist())
        for group in groups(chunk["text"].combine_chunks()):
            made = tokens(group)
            hashes.append(made.hashes)
            trained.append(np.repeat([next(is_training) for _ in group], np.diff(made.first)))
        words, trained = np.concatenate(hashes), np.concatenate(trained).astype(np.int64)
        order = np.argsort(words)
        words, trained = words[order], trained[order]
        begin = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        counts, words = np.add.reduceat(trained, begin), words[begin]
        ranges = ((words >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)
        edges = [*np.flatnonzero(np.diff(ranges, prepend=-1)).tolist(), len(words)]
        name = chunk["chunk"][0].as_py()
        return pa.table(
            {
                "chunk": pa.array([name] * (len(edges) - 1), pa.int64()),
                "range": pa.array(ranges[edges[:-1]]),
                "words": pa.array([_packed(words[a:b], "<u8") for a, b in zip(edges, edges[1:])], pa.binary()),
                "counts": pa.array([_packed(counts[a:b], "<u4") for a, b in zip(edges, edges[1:])], pa.binary()),
            }
        )

    return list_words


def _sum_range(lists: pa.Table) -> pa.Table:
    """Give each chunk's words their counts over all chunks; one more row sums the range up."""
    words = [np.frombuffer(w, "<u8") for w in lists["words"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, "<u4") for c in lists["counts"].to_pylist()]).astype(np.int64)
    flat = np.concatenate(words)
    order = np.argsort(flat)
    ordered = flat[order]
    begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    total, distinct = np.add.reduceat(counts[order], begin), ordered[begin]
    top = np.lexsort((distinct, -total))[:N_FREQUENT]
    top = top[total[top] > 0]
    return pa.table(
        {
            "chunk": pa.array([*lists["chunk"].to_pylist(), None], pa.int64()),
            "words": pa.array([*(_packed(w, "<u8") for w in words), _packed(distinct[top], "<u8")], pa.binary()),
            "counts": pa.array([*(_packed(total[np.searchsorted(distinct, w)], "<u8") for w in words), _packed(total[top], "<u8")], pa.binary()),
            "n_tokens": pa.array([*[0] * len(words), int(total.sum())], pa.int64()),
            "n_distinct": pa.array([*[0] * len(words), int((total > 0).sum())], pa.int64()),
        }
    )


def _gather_top(ranges: pa.Table) -> pa.Table:
    """The most frequent words of several ranges, which share no word."""
    words = np.concatenate([np.frombuffer(w, "<u8") for w in ranges["words"].to_pylist()])
    counts = np.concatenate([np.frombuffer(c, "<u8") for c in ranges["counts"].to_pylist()]).astype(np.int64)
    top = np.lexsort((words, -counts))[:N_FREQUENT]
    sums = {name: pa.array([sum(ranges[name].to_pylist())], pa.int64()) for name in ("n_tokens", "n_distinct")}
    group = ranges["group"][0].as_py() // _FAN_IN
    return pa.table({"group": pa.array([group], pa.int64()), "words": [_packed(words[top], "<u8")], "counts": [_packed(counts[top], "<u8")], **sums})


# --- training and scoring ----------------------------------------------------


def _trainer(start):
    """Train a copy of the model on a task's texts; return its weights, table by table."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = start.value, 0
        tables, model.tables = model.tables, [t.copy() for t in model.tables]
        squares = [np.zeros_like(t) for t in tables]
        for batch in batches:
            for group in groups(batch.column(0)):
                made = tokens(group)
                model.train(made.hashes, squares)
                n += len(made.hashes)
        weights, model.tables = model.tables, tables
        if n:
            task = TaskContext.get().partitionId()
            for i, table in enumerate(weights):
                yield pa.RecordBatch.from_pydict({"group": pa.array([task], pa.int64()), "part": pa.array([i], pa.int32()), "weights": [_packed(table * n, "<f4")], "n": [float(n)]})

    return train


def _add_weights(lists: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(w.as_py(), "<f4").astype(np.float64) for w in lists["weights"])
    return pa.table(
        {
            "group": pa.array([lists["group"][0].as_py() // _FAN_IN], pa.int64()),
            "part": pa.array([lists["part"][0].as_py()], pa.int32()),
            "weights": [_packed(total, "<f4")],
            "n": [float(sum(lists["n"].to_pylist()))],
        }
    )


def _scorer(model, total: int, distinct: int):
    def score(texts: pa.Table, lists: pa.Table) -> pa.Table:
        words = np.concatenate([np.frombuffer(w, "<u8") for w in lists["words"].to_pylist()] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([np.frombuffer(c, "<u8") for c in lists["counts"].to_pylist()] or [np.zeros(0, np.uint64)])
        order = np.argsort(words)
        words, counts = words[order], counts[order].astype(np.int64)
        made: list[list[np.ndarray]] = [[], [], [], []]
        for group in groups(texts["text"].combine_chunks()) if texts.num_rows else ():
            own = tokens(group)
            seen = counts[np.searchsorted(words, own.hashes)]
            base = np.log10((seen + 1) / (total + distinct + 1))
            full = model.value.score(own.hashes, seen) / np.log(10)
            for values, out in zip((np.ones(len(seen), np.int64), (seen > 0).astype(np.int64), base, full), made):
                out.append(np.add.reduceat(values, own.first[:-1]))
        columns = [np.concatenate(x) if x else np.zeros(0) for x in made]
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        named = {n: pa.array(c, k) for n, c, k in zip(("n_tokens", "n_known", "base_score", "score"), columns, kinds)}
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"], **named})

    return score


def _in_tree(df: DataFrame, keys: list[str], merge, schema: str) -> DataFrame:
    """Merge rows of consecutive ``group`` numbers, a few at a time, until one is left for each key."""
    highest = df.agg(F.max("group")).first()[0] or 0
    while True:
        df = df.groupBy(*keys, F.floor(F.col("group") / _FAN_IN)).applyInArrow(merge, schema)
        if highest < _FAN_IN:
            return df
        highest //= _FAN_IN


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of every whole text; rows that ``held_out`` selects aren't learned from.

    Columns: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram) and score (the model).
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    n_chunks = size // _CHUNK_TEXT + 1
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_chunks)))

    lists = dealt.withColumn("training", ~F.col("held_out")).groupBy("chunk").applyInArrow(
        _lister(n_chunks // 4 + 1), "chunk long, range long, words binary, counts binary"
    )
    summed = lists.groupBy("range").applyInArrow(_sum_range, "chunk long, words binary, counts binary, n_tokens long, n_distinct long")
    summed.write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    ranges = counted.where("chunk IS NULL").withColumn("group", F.spark_partition_id().cast("long"))
    top = _in_tree(ranges, [], _gather_top, "group long, words binary, counts binary, n_tokens long, n_distinct long").first()
    total, distinct = (top["n_tokens"], top["n_distinct"]) if top else (0, 0)
    frequent, counts = (np.frombuffer(top[c], "<u8") if top else np.zeros(0, np.uint64) for c in ("words", "counts"))
    model = Model(frequent, counts.astype(np.float64), total, distinct)

    weights = "group long, part int, weights binary, n double"
    learned = rows.where(~F.col("held_out")).select("text").mapInArrow(_trainer(spark.sparkContext.broadcast(model)), weights)
    learned.write.parquet(f"{folder}/weights")
    for row in _in_tree(spark.read.parquet(f"{folder}/weights"), ["part"], _add_weights, weights).collect():
        shape = model.tables[row["part"]].shape
        model.tables[row["part"]] = (np.frombuffer(row["weights"], "<f4") / row["n"]).astype(np.float32).reshape(shape)

    scored = "doc_id {}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    by_chunk = counted.where("chunk IS NOT NULL").select("chunk", "words", "counts").groupBy("chunk")
    made = dealt.groupBy("chunk").cogroup(by_chunk).applyInArrow(
        _scorer(spark.sparkContext.broadcast(model), total, distinct), scored.format(rows.schema["doc_id"].dataType.simpleString())
    )
    return made.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with models learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
