"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary decisions.  Every decision has a tree of contexts:
the bytes before it, up to ``DEPTH`` of them.  A context estimates its decision
with the Krichevsky-Trofimov rule, (ones + 1/2) / (all + 1), and the tree mixes
the estimates of all depths by how well each explains the training text.  Where
a decision was never seen after a context, the longest context that has seen it
takes the weight of all longer ones.

The model is the count of every stretch of ``DEPTH`` + 1 bytes in the training
text.  It grows with that text and stays distributed, in buckets that hold all
stretches of a context of ``SPLIT`` bytes together, at most 256 ** 3 however
large the text is.  A bucket weighs its contexts by itself; only contexts
shorter than ``SPLIT`` bytes, at most 256 ** 2 of the longest kind, go to every
task.  So do the answers for the most frequent stretches and words, at most
``COMMON_STRETCHES`` and ``COMMON_WORDS`` of them: blocks of texts ask the
buckets only for the others, for each different one once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import documents, keep, slices

DEPTH = 5
SPLIT = 3  # contexts of this many bytes lie in one bucket with all longer ones
COMMON_STRETCHES = 1 << 20  # a stretch that holds 1 / this share of all is answered in every task
COMMON_WORDS = 1 << 18
BLOCK = 3 << 20  # bytes of text that ask for rarer stretches and words together
BUCKET = 400_000  # different stretches or words in a bucket
MOST_HELD = 2_000_000  # counts a task holds before it passes them on
END = b"\n"  # closes a text; never part of a word

Level = tuple[np.ndarray, np.ndarray, np.ndarray]  # sorted decisions after contexts of one size, weight and estimate of each


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.encode().lower().split()


def stretches(texts: list[bytes]) -> np.ndarray:
    """For each byte of each text and its end mark, the ``DEPTH`` bytes before
    it and the byte itself as one integer.  End marks stand before a text."""
    run = np.frombuffer(b"".join(END * DEPTH + text + END for text in texts) + END * DEPTH, np.uint8)
    gram = np.zeros(len(run) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        gram = (gram << 8) | run[k:k + len(gram)]
    # The last DEPTH stretches of each text reach into the marks before the next.
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    inside = np.ones(len(gram), bool)
    inside[(np.cumsum(sizes + DEPTH)[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    return gram[inside]


def count_stretches(training: DataFrame) -> DataFrame:
    """Every stretch (``gram``) of all training texts and its count ``n``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            grams, place = np.unique(np.concatenate([np.empty(0, np.int64), *(g for g, _ in held)]), return_inverse=True)
            n = np.bincount(place, np.concatenate([np.empty(0), *(n for _, n in held)]), len(grams))
            return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n.astype(np.int64))], ["gram", "n"])

        for texts in slices(batches):
            held.append(np.unique(stretches([b" ".join(words_of(t)) for t in texts.column("text").to_pylist()]), return_counts=True))
            size += len(held[-1][0])
            if size > MOST_HELD:
                yield counted()
                held, size = [], 0
        yield counted()

    return documents(training).mapInArrow(tally, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def count_words(training: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all training texts, ends of texts included."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 * BLOCK):
            texts = [words_of(t) for t in batch.column("text").to_pylist()]
            found = pa.array([*chain(*texts), *[END] * len(texts)], pa.binary()).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return documents(training).mapInArrow(tally, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _log_half_gamma(n: np.ndarray) -> np.ndarray:
    """log(gamma(n + 1/2) / gamma(1/2)) for whole numbers ``n``."""
    small = np.append(0.0, np.cumsum(np.log(np.arange(256) + 0.5)))
    x = np.maximum(n, 256) + 0.5
    large = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2) + 1 / (12 * x)
    return np.where(n <= 256, small[np.minimum(n, 256).astype(int)], large)


def _log_factorial(n: np.ndarray) -> np.ndarray:
    small = np.append(0.0, np.cumsum(np.log(np.arange(1, 257))))
    x = np.maximum(n, 256) + 1.0
    large = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x)
    return np.where(n <= 256, small[np.minimum(n, 256).astype(int)], large)


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of the decisions under the Krichevsky-Trofimov rule."""
    return _log_half_gamma(zeros) + _log_half_gamma(ones) - _log_factorial(zeros + ones)


def decisions(grams: np.ndarray, size: int, bit: int) -> np.ndarray:
    """The last ``size`` bytes before the byte of each stretch, and its first ``bit`` bits."""
    return (grams & ((1 << 8 * (size + 1)) - 1)) >> (8 - bit)


def weigh(
    found: np.ndarray, ones: np.ndarray, total: np.ndarray, below: np.ndarray | None, sizes: range, bit: int
) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """The levels of one bit's tree for the context ``sizes``, longest first, and
    the sums that the next shorter contexts continue from.

    ``found`` are decisions after contexts of the longest size, in any order and
    repeated; ``below`` is the evidence of the contexts longer than that."""
    levels = []
    for size in [*sizes, None]:
        found, place = np.unique(found, return_inverse=True)
        ones, total = np.bincount(place, ones, len(found)), np.bincount(place, total, len(found))
        below = None if below is None else np.bincount(place, below, len(found))
        if size is None:
            break
        evidence = _evidence(total - ones, ones)
        weight = np.ones(len(found))
        if below is not None:
            both = np.logaddexp(evidence, below) - np.log(2)
            weight, evidence = np.exp(evidence - np.log(2) - both), both
        levels.append((found, weight, (ones + 0.5) / (total + 1)))
        found, below = found & ((1 << 8 * max(size - 1, 0) + bit) - 1), evidence
    return levels, (found, ones, total, below)


def weigh_long(grams: np.ndarray, n: np.ndarray) -> tuple[list[list[Level]], list[tuple[np.ndarray, ...]]]:
    """For each bit, the levels of contexts of ``SPLIT`` bytes and more, and the sums for shorter ones."""
    trees = [weigh(decisions(grams, DEPTH, bit), n * (grams >> (7 - bit) & 1), n, None, range(DEPTH, SPLIT - 1, -1), bit)
             for bit in range(8)]
    return [levels for levels, _ in trees], [rest for _, rest in trees]


def probabilities(wanted: np.ndarray, short: list[list[Level]], long: list[list[Level]]) -> np.ndarray:
    """log10 probability of the last byte of each ``wanted`` stretch after the bytes before it."""
    logs = np.zeros(len(wanted))
    for bit in range(8):
        mixed, left, last = np.zeros(len(wanted)), np.ones(len(wanted)), np.full(len(wanted), 0.5)
        for size, (known, weight, estimate) in enumerate([*short[bit][::-1], *long[bit][::-1]]):
            if not len(known):
                break
            key = decisions(wanted, size, bit)
            at = np.minimum(np.searchsorted(known, key), len(known) - 1)
            share = np.where(known[at] == key, left * weight[at], 0)
            last = np.where(known[at] == key, estimate[at], last)
            mixed, left = mixed + share * last, left - share
        one = mixed + left * last
        logs += np.log10(np.where(wanted >> (7 - bit) & 1, one, 1 - one))
    return logs


def weigh_short(grams: DataFrame) -> list[list[Level]]:
    """For each bit, the levels of contexts shorter than ``SPLIT`` bytes, from
    the counted stretches (``bucket``, ``gram``, ``n``)."""

    def sums(counts: pa.Table) -> pa.Table:
        _, rest = weigh_long(counts.column("gram").to_numpy(), counts.column("n").to_numpy())
        return pa.concat_tables([pa.table({
            "bit": pa.array(np.full(len(found), bit, np.int32)), "found": pa.array(found), "ones": pa.array(ones),
            "total": pa.array(total), "below": pa.array(below)}) for bit, (found, ones, total, below) in enumerate(rest)])

    rest = grams.groupBy("bucket").applyInArrow(sums, "bit int, found bigint, ones double, total double, below double").groupBy(
        "bit", "found").agg(*[F.sum(c).alias(c) for c in ("ones", "total", "below")]).toPandas()
    return [weigh(*(rest.loc[rest["bit"] == bit, c].to_numpy() for c in ("found", "ones", "total", "below")),
                  range(SPLIT - 1, -1, -1), bit)[0] for bit in range(8)]


def buckets_of(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Where the counts of each stretch lie: with all of the same last ``SPLIT`` bytes before the byte."""
    return ((grams >> 8 & ((1 << 8 * SPLIT) - 1)) * 2654435761 >> 16) % buckets


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes, after their number of bytes."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return values.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def sum_known(
    logs: np.ndarray, place: np.ndarray, sizes: np.ndarray, bucket: np.ndarray
) -> tuple[np.ndarray, pa.ListArray, np.ndarray]:
    """Sums per text of what is known here, and what each text has to ask for.

    ``logs`` has a value per different item, nan where a bucket must be asked;
    ``place`` is the item at each position, and texts have ``sizes`` positions.
    Returns the sums, for each text the numbers of its questions, and the items
    asked for in the order of these numbers, which is that of their buckets."""
    asked = np.flatnonzero(np.isnan(logs))
    asked = asked[np.argsort(bucket[asked], kind="stable")]
    number = np.full(len(logs), -1, np.int32)
    number[asked] = np.arange(len(asked))
    ends = np.append(0, np.cumsum(sizes))
    total = np.append(0.0, np.cumsum(np.nan_to_num(logs)[place]))
    questions = number[place]
    open_at = np.flatnonzero(questions >= 0)
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(open_at, ends).astype(np.int32)), pa.array(questions[open_at]))
    return np.diff(total[ends]), lists, asked


def different(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different values, and which of them is at each position."""
    found = values.dictionary_encode()
    return found.dictionary, found.indices.to_numpy()


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` by what ``training`` teaches.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those in
    the training texts), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word frequencies), ``score`` (log10 probability under all
    contexts) and ``bits_per_byte`` (its code length).  Null texts count
    as empty; repeated rows are scored each; no documents give no rows; with no
    training texts every byte is equally likely.
    """
    spark = docs.sparkSession
    words = keep(count_words(training), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = words.where(F.col("word") == F.lit(END)).select("n").first()
    frequent = words.where(F.col("n") >= total / COMMON_WORDS).toPandas()
    word_buckets = 8 + distinct // BUCKET
    grams = keep(count_stretches(training), "byte-stretches")
    kinds, positions = grams.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    buckets = 8 + kinds // BUCKET

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("bucket", pa.array(buckets_of(batch.column("gram").to_numpy(), buckets)))

    grams = grams.mapInArrow(place, "gram bigint, n bigint, bucket bigint")
    short = spark.sparkContext.broadcast(weigh_short(grams))

    def common(counts: pa.Table) -> pa.Table:
        gram, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy()
        wanted = gram[n >= positions / COMMON_STRETCHES]
        return pa.table({"gram": wanted, "log": probabilities(wanted, short.value, weigh_long(gram, n)[0])})

    answered = grams.groupBy("bucket").applyInArrow(common, "gram bigint, log double").toPandas().sort_values("gram")
    known = spark.sparkContext.broadcast((
        answered["gram"].to_numpy(), answered["log"].to_numpy(),
        {bytes(w): float(x) for w, x in zip(frequent["word"], np.log10(frequent["n"].to_numpy(float) + 0.1))}))
    end_log = float(np.log10((end[0] if end else 0) + 0.1))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text, and one for all that its block asks of a bucket (of words: -1 and less)."""
        grams_here, logs_here, words_here = known.value
        block = TaskContext.get().partitionId() << 33
        for batch in slices(batches, BLOCK):
            texts = [words_of(t) for t in batch.column("text").to_pylist()]
            whole = [b" ".join(t) for t in texts]
            wanted, at = different(pa.array(stretches(whole)))
            wanted = wanted.to_numpy()
            near = np.minimum(np.searchsorted(grams_here, wanted), max(len(grams_here) - 1, 0))
            logs = np.where(grams_here[near] == wanted, logs_here[near], np.nan) if len(grams_here) else np.full(len(wanted), np.nan)
            bucket = buckets_of(wanted, buckets)
            score, stretch_lists, asked = sum_known(logs, at, np.array([len(t) + 1 for t in whole]), bucket)
            names, first = np.unique(bucket[asked], return_index=True)
            data = [pack(g) for g in np.split(wanted[asked], first[1:])] if len(asked) else []

            found, at = different(pa.array(list(chain(*texts)), pa.binary()))
            vocabulary = found.to_pylist()
            logs = np.array([words_here.get(w, np.nan) for w in vocabulary], float)
            bucket = np.array([crc32(w) % word_buckets for w in vocabulary], np.int64)
            sizes = np.array([len(t) for t in texts])
            base, word_lists, asked = sum_known(logs, at, sizes, bucket)
            word_names, first = np.unique(bucket[asked], return_index=True)
            for part in np.split(asked, first[1:]) if len(asked) else []:
                joined = b"\n".join([vocabulary[i] for i in part])
                data.append(len(joined).to_bytes(8, "little") + pa.compress(joined, "zstd", asbytes=True))

            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(texts), block)), "doc_id": batch.column("doc_id"), "n_words": sizes,
                "n_bytes": pa.array([len(t) + 1 for t in whole], pa.int64()), "base": base, "score": score, "words": word_lists,
                "stretches": stretch_lists, "bucket": pa.nulls(len(texts), pa.int64()), "data": pa.nulls(len(texts), pa.binary())})
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(data), block)),
                **{c: pa.nulls(len(data), pa.int64()) for c in ("doc_id", "n_words", "n_bytes")},
                **{c: pa.nulls(len(data), pa.float64()) for c in ("base", "score")},
                **{c: pa.nulls(len(data), pa.list_(pa.int32())) for c in ("words", "stretches")},
                "bucket": pa.array(np.append(names, -1 - word_names).astype(np.int64)), "data": pa.array(data, pa.binary())})
            block += 1

    def answer_stretches(counts: pa.Table, asked: pa.Table) -> pa.Table:
        lists = [unpack(d, np.int64) for d in asked.column("data").to_pylist()]
        wanted, at = np.unique(np.concatenate([np.empty(0, np.int64), *lists]), return_inverse=True)
        long, _ = weigh_long(counts.column("gram").to_numpy(), counts.column("n").to_numpy()) if lists else ([], [])
        logs = probabilities(wanted, short.value, long)[at].astype(np.float32) if lists else []
        parts = np.split(logs, np.cumsum([len(x) for x in lists])[:-1]) if lists else []
        return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"), "data": pa.array(map(pack, parts), pa.binary())})

    def answer_words(counts: pa.Table, asked: pa.Table) -> pa.Table:
        n = dict(zip(counts.column("word").to_pylist(), counts.column("n").to_pylist()))
        parts = []
        for data in asked.column("data").to_pylist():
            wanted = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True).split(b"\n")
            parts.append(pack(np.array([n.get(w, 0) for w in wanted], np.int64)))
        return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"), "data": pa.array(parts, pa.binary())})

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = dict(zip(answers.column("bucket").to_pylist(), answers.column("data").to_pylist()))
        logs = np.concatenate([np.empty(0, np.float32), *(unpack(found[b], np.float32) for b in sorted(found) if b >= 0)])
        n = np.concatenate([np.empty(0, np.int64), *(unpack(found[b], np.int64) for b in sorted(found, reverse=True) if b < 0)])

        def per_text(column: str, values: np.ndarray) -> np.ndarray:
            lists = texts.column(column).combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            return np.bincount(np.repeat(np.arange(len(lists)), sizes), values[lists.flatten().to_numpy()], len(lists))

        sizes = texts.column("n_words").to_numpy()
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_tokens": sizes + 1,
            "n_known": sizes + int(end is not None) - per_text("words", n == 0).astype(np.int64),
            "base": texts.column("base").to_numpy() + per_text("words", np.log10(n + 0.1)) + end_log,
            "score": texts.column("score").to_numpy() + per_text("stretches", logs), "n_bytes": texts.column("n_bytes")})

    parts = keep(documents(docs).mapInArrow(
        ask, "block bigint, doc_id bigint, n_words bigint, n_bytes bigint, base double, score double, words array<int>, "
             "stretches array<int>, bucket bigint, data binary"), "text-blocks")
    asked, answer = parts.where("bucket IS NOT NULL").select("block", "bucket", "data"), "block bigint, bucket bigint, data binary"
    by_bucket = words.withColumn("bucket", -1 - F.crc32("word") % word_buckets).groupBy("bucket")
    answers = grams.groupBy("bucket").cogroup(asked.where("bucket >= 0").groupBy("bucket")).applyInArrow(answer_stretches, answer).union(
        by_bucket.cogroup(asked.where("bucket < 0").groupBy("bucket")).applyInArrow(answer_words, answer))
    texts = parts.where("bucket IS NULL").drop("bucket", "data")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, n_bytes bigint")
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + 0.1 * (distinct + 1)))).alias("base_score"),
        "score", (-F.col("score") / F.col("n_bytes") * float(np.log2(10))).alias("bits_per_byte"))
