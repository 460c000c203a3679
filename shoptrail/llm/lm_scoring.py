"""Language-model scores of whole texts.

Two models read the same words, A-Z in lower case. The base model knows how
often each word occurs in the training texts. The other is a small causal
self-attention network over subwords: it predicts a class for the next subword
from the last few dozen, and the corpus counts say how likely the subword is
within its class. A text is read in windows that overlap, so every subword is
scored once and none without context. A word's probability is a mixture of what
the network gives its subwords and of its share of the corpus.

The network learns from every window of all training texts. They are dealt to groups of about
equal size, as many as the corpus fills. In each round every group takes its own
steps from the common weights, and the average of the groups' weights is the
next round's start.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.common import checkpointed, text_bytes
from shoptrail.llm.subwords import SubwordEncoder, encoder, tokenizer_file

CLASSES = 256
WIDTH = 16
CONTEXT = 16  # subwords before a window that are read again
STRIDE = 32  # subwords scored in a window
FREQUENT = 200_000
DOCS_AT_ONCE = 256
WINDOWS_AT_ONCE = 64
ROUNDS = 8
BATCH = 128  # windows in a training step
GROUP_STEPS = 300  # training steps of a group in all rounds
SLICES = 96  # parts in which the groups' weights are averaged
SHAPES = {"q": (CLASSES, WIDTH), "k": (CLASSES, WIDTH), "v": (CLASSES, WIDTH), "near": (CONTEXT + STRIDE,), "out": (WIDTH, CLASSES), "pair": (CLASSES, CLASSES)}


def words_of(text: bytes) -> list[str]:
    """Words between ASCII white space, A-Z in lower case."""
    line = b" ".join(text.lower().split())
    return line.decode("utf-8", "replace").split(" ") if line else []


def subwords_of(bags: list[list[str]], encode: SubwordEncoder) -> list[np.ndarray]:
    """Subword ids of each list of words, closed by the id after the vocabulary's last."""
    encode.learn(set().union(*bags))
    end, known, plain = np.array([encode.size], "<u4").tobytes(), encode.words, encode.plain
    return [np.frombuffer(b"".join([known[w] or plain(" " + w) for w in bag]) + end, "<u4") for bag in bags]


def subwords_of_texts(bags: list[list[str]], encode: SubwordEncoder) -> list[np.ndarray]:
    """The same for whole texts, each encoded at once.

    Words that hold other white space than ASCII's are encoded one by one, as it
    would join that of the next word.
    """
    lines = [" " + " ".join(bag) if bag else "" for bag in bags]
    plain = [len(line.split()) == len(bag) for line, bag in zip(lines, bags, strict=True)]
    rest = iter(subwords_of([bag for bag, easy in zip(bags, plain, strict=True) if not easy], encode) if not all(plain) else [])
    whole = encode.bpe.encode_to_numpy
    return [np.append(whole(line, disallowed_special=()), np.uint32(encode.size)) if easy else next(rest) for line, easy in zip(lines, plain, strict=True)]


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs, summed within tasks before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for raw in batch.column(0).to_pylist():
                seen.update(words_of(raw))
                if len(seen) > 200_000:
                    yield flush()
        yield flush()

    return df.select(text_bytes(text).alias("text")).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def subword_counts(words: DataFrame, path: str) -> np.ndarray:
    """Corpus counts of all subwords, from the counts of words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, total = encoder(path), None
        for batch in batches:
            total = np.zeros(encode.size + 1) if total is None else total
            for at in range(0, batch.num_rows, 20_000):
                part = batch.slice(at, 20_000)
                ids = subwords_of([[w] for w in part.column(0).to_pylist()], encode)
                each = np.repeat(part.column(1).to_numpy(), [len(i) - 1 for i in ids])
                total += np.bincount(np.concatenate([i[:-1] for i in ids]), each, minlength=len(total))
        if total is not None:
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some].astype(np.int64))], ["id", "n"])

    rows = words.mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(encoder(path).size + 1)
    out[rows["id"].to_numpy(int)] = rows["n"]
    return out


def by_name(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the network's weights, which lie one after the other in ``flat``."""
    ends = np.cumsum([math.prod(shape) for shape in SHAPES.values()])
    return {name: part.reshape(SHAPES[name]) for name, part in zip(SHAPES, np.split(flat, ends[:-1]), strict=True)}


def class_sums(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class."""
    order = np.argsort(classes, kind="stable")
    ordered = classes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    out = np.zeros((CLASSES, rows.shape[1]), np.float32)
    out[ordered[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


@dataclass
class AttentionModel:
    """Causal attention over subword classes, and each subword's share of its class."""

    of: np.ndarray  # class of each subword
    share: np.ndarray  # log of each subword's share
    opens: np.ndarray  # whether a subword opens a word; the end does
    opening: int  # classes below this hold the subwords that open a word
    net: dict[str, np.ndarray]

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From texts of classes: those in each window, those to predict, and the text of each (-1: padding)."""
        end = self.of[-1]
        rows = [-(-len(t) // STRIDE) for t in texts]
        line = np.full(sum(rows) * STRIDE + len(texts) * CONTEXT + 1, end, self.of.dtype)
        owner = np.full(sum(rows) * STRIDE, -1)
        starts, at, k = [], 0, 0
        for i, (text, n) in enumerate(zip(texts, rows, strict=True)):
            line[at + CONTEXT : at + CONTEXT + len(text)] = text
            owner[k : k + len(text)] = i
            starts.append(at + STRIDE * np.arange(n))
            at, k = at + CONTEXT + n * STRIDE, k + n * STRIDE
        index = np.concatenate(starts)[:, None] + np.arange(CONTEXT + STRIDE)
        seen = line[index]
        return seen[:, :-1], seen[:, CONTEXT:], owner.reshape(-1, STRIDE)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        n, ask = self.net, x[:, CONTEXT - 1 :]
        q, k, v = n["q"].take(ask, 0), n["k"].take(x, 0), n["v"].take(x, 0)
        a = q @ k.transpose(0, 2, 1)
        a += n["near"][DISTANCE] + MASK
        np.exp(a, out=a)
        a /= (a @ np.ones(a.shape[-1], np.float32))[:, :, None]
        h = a @ v
        return ask, q, k, v, a, h, h.reshape(-1, WIDTH) @ n["out"] + n["pair"].take(ask.ravel(), 0)

    def word_logs(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log probability of every word of all texts in turn, their ends included.

        A word is its subwords and the step to the next word, which must follow;
        the first subword is therefore taken among those that open a word.
        """
        x, y, owner = self.windows([self.of[t] for t in texts])
        value, step = np.empty(y.shape, np.float32), np.empty(y.shape, np.float32)
        sides = np.stack([np.arange(CLASSES) < self.opening, np.ones(CLASSES, bool)], axis=1).astype(np.float32)
        for at in range(0, len(x), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            logits, goal = self.forward(x[part])[-1], y[part].ravel()
            right = logits[np.arange(len(goal)), goal]
            np.exp(logits, out=logits)
            opens, every = np.log(logits @ sides).T
            value[part] = (right - np.where(goal < self.opening, opens, every)).reshape(-1, STRIDE)
            step[part] = (opens - every).reshape(-1, STRIDE)
        live, ids = owner >= 0, np.concatenate(texts)
        first = np.flatnonzero(self.opens[ids])
        words = np.add.reduceat(value[live] + self.share[ids], first)
        words[:-1] += np.where(ids[first[:-1]] == len(self.of) - 1, 0, step[live][first[1:]])
        return words

    def slopes(self, x: np.ndarray, y: np.ndarray, live: np.ndarray) -> np.ndarray:
        """Slope of the mean loss at the ``live`` places of some windows, by weight."""
        out = self.net["out"]
        ask, q, k, v, a, h, d = self.forward(x)
        d -= d.max(axis=1, keepdims=True)
        np.exp(d, out=d)
        d /= d.sum(axis=1, keepdims=True)
        d[np.arange(len(d)), y.ravel()] -= 1
        d *= (live.ravel() / max(1, live.sum()))[:, None].astype(np.float32)
        dh = (d @ out.T).reshape(h.shape)
        da = dh @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=-1, keepdims=True))
        from_x = class_sums(x.ravel(), np.concatenate([ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh], axis=2).reshape(-1, 2 * WIDTH))
        slope = {
            "q": class_sums(ask.ravel(), (ds @ k).reshape(-1, WIDTH)),
            "k": from_x[:, :WIDTH],
            "v": from_x[:, WIDTH:],
            "near": np.bincount(DISTANCE.ravel(), ds.sum(axis=0).ravel(), minlength=CONTEXT + STRIDE),
            "out": h.reshape(-1, WIDTH).T @ d,
            "pair": class_sums(ask.ravel(), d),
        }
        return np.concatenate([slope[name].ravel() for name in SHAPES]).astype(np.float32)


# Keys lie at positions 0.., the queries at CONTEXT - 1..; each sees itself and what is before it.
DISTANCE = (np.arange(STRIDE)[:, None] + CONTEXT - 1) - np.arange(CONTEXT + STRIDE - 1)[None, :]
MASK = np.where(DISTANCE < 0, np.float32(-1e9), np.float32(0))
DISTANCE = np.maximum(DISTANCE, 0)


def subword_classes(counts: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, int]:
    """Class of each subword, and how many classes, the first ones, hold openings of words.

    The most frequent subwords and the end have a class of their own; the
    others share classes of about equal weight, apart by whether they open a word.
    """
    of, tails = np.zeros(len(counts), int), 8
    order = np.argsort(-counts[:-1], kind="stable")
    single = np.sort(order[: CLASSES - 2 * tails - 1])
    groups = []
    for side in (True, False):
        groups.append([[i] for i in single if opens[i] == side] + [[len(counts) - 1]] * side)
        rest = order[CLASSES - 2 * tails - 1 :]
        rest = rest[opens[rest] == side]
        upto = np.cumsum(counts[rest])
        groups[-1] += [rest[np.minimum(tails - 1, (tails * upto / upto[-1]).astype(int)) == k] for k in range(tails)]
    for number, members in enumerate(groups[0] + groups[1]):
        of[members] = number
    return of.astype(np.uint8), len(groups[0])


def class_pairs(lines: DataFrame, end: int) -> np.ndarray:
    """How often each class follows each other one in all texts; the first follows ``end``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for line in batch.column(0).to_pylist():
                after = np.frombuffer(line, np.uint8).astype(int)
                total += np.bincount(np.append(end, after[:-1]) * CLASSES + after, minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "n"])

    rows = lines.select("classes").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(CLASSES * CLASSES)
    out[rows["pair"].to_numpy(int)] = rows["n"]
    return out.reshape(CLASSES, CLASSES)


def stepped(model: AttentionModel, state: np.ndarray, texts: list[np.ndarray], passes: int, number: int) -> int:
    """Improve ``state`` in place by the steps of round ``number`` over some texts; returns how many windows they have.

    Its rows are the weights and the running means of their slopes and of the slopes' squares.
    """
    weights, first, second = state
    model.net = by_name(weights)
    x, y, owner = model.windows(texts)
    rng = np.random.default_rng(number)
    order = np.concatenate([rng.permutation(len(x)) for _ in range(passes)])
    steps = -(-len(order) // BATCH)
    for step in range(1, steps + 1):
        at = order[(step - 1) * BATCH : step * BATCH]
        slope = model.slopes(x[at], y[at], owner[at] >= 0)
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        done = number * steps + step
        rate = 0.02 * (1 - done / (ROUNDS * steps + 1)) * np.sqrt(1 - 0.99**done) / (1 - 0.9**done)
        weights -= np.float32(rate) * first / (np.sqrt(second) + np.float32(1e-8))
    return len(x)


def train(counts: np.ndarray, opens: np.ndarray, training: DataFrame, path: str, seed: int = 0) -> AttentionModel:
    """Train the network on all texts of ``training``, a column of bytes.

    ``counts`` are corpus counts by subword id, ``opens`` tells which ids open a
    word. The direct weights between neighbours start from the pair counts of
    all texts. A corpus too small for ``GROUP_STEPS`` steps is read repeatedly.
    """
    rng, size, counts = np.random.default_rng(seed), counts.sum(), counts + 0.1
    of, opening = subword_classes(counts, opens)
    weight = np.bincount(of, counts, minlength=CLASSES)
    model = AttentionModel(of, np.log(counts / weight[of]), opens, opening, {})

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                bags = [words_of(t) for t in batch.column(0).slice(at, DOCS_AT_ONCE).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([of[t].tobytes() for t in subwords_of_texts(bags, encoder(path))], pa.binary())], ["classes"])

    whole = GROUP_STEPS * BATCH * STRIDE
    lines = training.mapInArrow(classed, "classes binary").withColumn("round", F.pmod(F.xxhash64("classes", F.monotonically_increasing_id()), F.lit(ROUNDS)))
    lines = checkpointed(lines.repartition(max(1, int(size // whole))))
    pairs, prior = class_pairs(lines, int(of[-1])), (weight + 1) / (weight + 1).sum()
    state = np.zeros((3, sum(math.prod(shape) for shape in SHAPES.values())), np.float32)
    model.net = by_name(state[0])
    for name in "qkv":
        model.net[name][:] = rng.normal(0, 0.3, SHAPES[name])
    model.net["out"][:] = rng.normal(0, 0.1, SHAPES["out"])
    model.net["pair"][:] = np.log((pairs + 5 * prior) / (pairs.sum(axis=1, keepdims=True) + 5))
    passes = math.ceil(whole / max(size, STRIDE * BATCH))

    def averaged(parts: pa.Table) -> pa.Table:
        n = parts["n"].to_numpy()
        mean = sum(np.frombuffer(part.as_py(), np.float32) * (k / n.sum()) for part, k in zip(parts["state"], n, strict=True))
        return pa.table({"slice": parts["slice"][:1], "state": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

    for number in range(ROUNDS):
        start = training.sparkSession.sparkContext.broadcast((model, state))

        def improved(batches: Iterator[pa.RecordBatch], start=start, number=number) -> Iterator[pa.RecordBatch]:
            texts = [np.frombuffer(line, np.uint8) for batch in batches for line in batch.column(0).to_pylist()]
            if texts:
                model, state = start.value[0], start.value[1].copy()
                n = stepped(model, state, texts, passes, number)
                parts = [part.tobytes() for part in np.array_split(state.ravel(), SLICES)]
                yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([n] * SLICES, pa.int64()), pa.array(parts, pa.binary())], ["slice", "n", "state"])

        groups = lines.where(F.col("round") == number).select("classes").mapInArrow(improved, "slice int, n long, state binary")
        rows = groups.groupBy("slice").applyInArrow(averaged, "slice int, state binary").collect()
        if rows:
            state = np.frombuffer(b"".join(bytes(r["state"]) for r in sorted(rows)), np.float32).reshape(state.shape)
    model.net = by_name(state[0])
    return model


@dataclass
class Reader:
    """What a task needs to score the words of texts."""

    known: dict[str | None, float]  # counts of the most frequent words, and of the end under None
    model: AttentionModel
    path: str

    def read(self, texts: list[bytes]) -> tuple[list[str | None], np.ndarray, np.ndarray, np.ndarray]:
        """Words of all texts in turn with their ends, counts (0: not among the known), network logs, and each text's first place."""
        bags = [words_of(t) for t in texts]
        words = [w for bag in bags for w in [*bag, None]]
        seen = np.array([self.known.get(w, 0.0) for w in words])
        sizes = np.array([len(bag) + 1 for bag in bags])
        return words, seen, self.model.word_logs(subwords_of_texts(bags, encoder(self.path))).astype(float), np.cumsum(sizes) - sizes


def share_weight(training: DataFrame, counts: DataFrame, shared: Broadcast[Reader], mass: float) -> float:
    """Weight of the corpus shares under which the ``training`` texts are likeliest.

    Each word's own occurrence is left out of its share. What counts is only the
    ratio of a word's share to what the network gives it, so words are counted
    by the logarithm of that ratio, in steps of 1/20.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                words, seen, net, _ = shared.value.read(batch.column(0).slice(at, DOCS_AT_ONCE).to_pylist())
                often, rare = seen > 0, np.flatnonzero(seen == 0)
                ratio = np.log(np.maximum(seen[often] - 1, 1e-40) / mass) - net[often]
                level, n = np.unique(np.rint(20 * ratio), return_counts=True)
                names = pa.array([None] * len(level) + [words[i] for i in rare], pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(np.append(level / 20, net[rare])), pa.array(np.append(n, np.ones(len(rare), int)))], ["word", "log", "times"])

    rows = training.mapInArrow(compared, "word string, log double, times long").join(counts, "word", "left")
    ratio = F.when(F.col("word").isNull(), F.col("log")).otherwise(F.log(F.greatest(F.col("n") - 1, F.lit(1e-40)) / mass) - F.col("log"))
    levels = rows.groupBy(F.rint(20 * F.greatest(F.lit(-100), F.least(F.lit(600), ratio))).alias("level")).agg(F.sum("times").alias("times")).toPandas()
    weight, ratios, times = 0.5, np.exp(levels["level"].to_numpy(float) / 20), levels["times"].to_numpy(float)
    for _ in range(30 if len(levels) else 0):
        part = weight * ratios
        weight = float(np.clip(np.average(part / (part + 1 - weight), weights=times), 0.01, 0.99))
    return weight


def score_texts(df: DataFrame, training: DataFrame, tokenizer: str | None = None, sample_docs: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Base and network scores of every row of ``df``, learned from ``training``.

    Both models learn from all training texts; with ``sample_docs`` the network
    learns from at most so many, taken by a hash of the id. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (with one added to each count)
    and ``score``, both log10 probabilities. Null and empty texts consist of
    the end alone. Without training rows nothing is known and the network stays
    as it started. Repeated rows stay.

    The ``FREQUENT`` most frequent words are looked up where the text is read;
    the counts of all others are joined, and none of those is frequent enough
    to weigh on one task. Either way a word's share is its part of all training
    tokens.
    """
    path, spark = tokenizer_file(tokenizer), df.sparkSession
    counts = checkpointed(word_counts(training, text))
    train_docs = training.count()
    distinct, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, kinds = total + train_docs, distinct + (train_docs > 0)
    mass = float(max(1, tokens))
    known = {r["word"]: float(r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()} | {None: float(train_docs)}

    ids = subword_counts(counts, path)
    ids[-1] = train_docs
    learned = training
    if sample_docs is not None:
        share = min(1.0, 1.1 * sample_docs / max(1, train_docs))
        learned = training.where(F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(sample_docs)
    learned = learned.select(text_bytes(text).alias("text"))
    model = train(ids, np.append(encoder(path).opens_word, True), learned, path)
    shared = spark.sparkContext.broadcast(Reader(known, model, path))
    weight = share_weight(learned, counts, shared, mass)
    id_type = df.schema[doc_id].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                docs = batch.slice(at, DOCS_AT_ONCE)
                words, seen, net, first = shared.value.read(docs.column(1).to_pylist())
                net, rare = np.exp(net), np.flatnonzero(seen == 0)
                logs = np.log10(weight * seen / mass + (1 - weight) * net + 1e-300)
                sums = [np.add.reduceat(x, first) for x in (np.ones(len(words), int), (seen > 0).astype(int), np.log10(seen + 1), logs)]
                left = pa.StructArray.from_arrays([pa.array([words[i] for i in rare], pa.string()), pa.array(net[rare])], ["word", "net"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, np.append(first, len(words))), pa.int32()), left)
                yield pa.RecordBatch.from_arrays([docs.column(0), *map(pa.array, sums), lists], ["doc_id", "n_tokens", "found", "sum", "score", "rare"])

    slim = df.select(F.col(f"`{doc_id}`").alias("doc_id"), text_bytes(F.col(f"`{text}`")).alias("text"))
    read = slim.mapInArrow(scored, f"doc_id {id_type}, n_tokens long, found long, sum double, score double, rare array<struct<word string, net double>>")
    rows = checkpointed(read.withColumn("row", F.monotonically_increasing_id()))
    looked_up = rows.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(counts, "word")
    alone = (1 - weight) * F.col("net") + 1e-300
    gain = F.log10(weight * F.col("n") / mass + alone) - F.log10(alone)
    rest = looked_up.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_sum"), F.sum(gain).alias("gain"))
    floor = float(np.log10(tokens + kinds + 1))
    return rows.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("sum") + F.coalesce("more_sum", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )
