"""Toxicity scores from a string-kernel support vector machine.

Two words are alike when they share many subsequences of three letters, which
may have gaps. An insult with inserted, repeated or missing letters therefore
stays close to its plain form. The classifier is trained in the space spanned
by landmark words (Nystroem's method) and learns from labelled texts in which
nobody marked the words, so it also finds which words make a text toxic. The decision is linear in the subsequences, so it folds into one
weight per subsequence for scoring.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.common import text_bytes

REACH = 5  # a subsequence of three letters lies within REACH + 1 letters
DECAY = 0.6  # weight of each gap
LONGEST = 40  # longer words are read in overlapping pieces
MOST_WORDS = 300_000
DOCS_AT_ONCE = 256
WORDS_AT_ONCE = 8192
TOP = 3  # words that speak for a text
SPACES = b" \t\n\v\f\r"

# Digits and signs that stand for letters become them, bytes of other alphabets share 31 codes, other signs are dropped.
LOOKALIKES = bytes.maketrans(b"013457@$", b"oieastas")
LETTERS = bytes(65 + b % 31 if b >= 128 else b for b in LOOKALIKES.lower())
DROPPED = bytes(b for b in range(128) if b not in SPACES and not chr(LOOKALIKES[b]).isalpha())
HINT = re.compile(rb"\s\S\s\S\s")
SPELLED = re.compile(rb"(?<!\S)\S(?:\s\S){2,}(?!\S)")


def words_of(text: bytes) -> set[bytes]:
    """Distinct words of a text, with words spelled out by spaces put together."""
    plain = text.translate(LETTERS, DROPPED)
    found = set(plain.split())
    if HINT.search(plain):
        found.update(b"".join(run.split()) for run in SPELLED.findall(plain))
    return found


def pieces_of(word: bytes) -> list[bytes]:
    step = LONGEST // 2
    return [word] if len(word) <= LONGEST else [word[i : i + LONGEST] for i in range(0, len(word) - step, step)]


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, code and weight of every subsequence; weights of a word have length 1.

    The edges of a word count as letters.
    """
    gap = bytes(REACH)
    codes = np.frombuffer(gap + b"".join([b"{" + w + b"|" + gap for w in words]), np.uint8) & 63
    of = np.repeat(np.arange(len(words)), [len(w) + 2 + REACH for w in words])
    codes, tail = codes[REACH:].astype(np.int32), len(codes) - 2 * REACH
    who, code, weight = [], [], []
    for a in range(1, REACH):
        for b in range(a + 1, REACH + 1):
            x, y, z = codes[:tail], codes[a : a + tail], codes[b : b + tail]
            at = np.flatnonzero((x > 0) & (y > 0) & (z > 0))
            who.append(of[at])
            code.append((x[at] << 12) | (y[at] << 6) | z[at])
            weight.append(np.full(len(at), DECAY ** (b - 2), np.float32))
    who, code, weight = map(np.concatenate, (who, code, weight))
    norm = np.sqrt(np.bincount(who, weight**2, minlength=len(words)))
    return who, code, weight / norm[who]


def decisions(words: list[bytes], weights: np.ndarray, bias: float) -> np.ndarray:
    """Decision value of each word under folded weights."""
    out = np.full(len(words), bias, float)
    for at in range(0, len(words), WORDS_AT_ONCE):
        part = words[at : at + WORDS_AT_ONCE]
        who, code, weight = subsequences(part)
        out[at : at + len(part)] += np.bincount(who, weight * weights[code], minlength=len(part))
    return out


def similarities(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel values of words against landmarks."""
    who, code, weight = subsequences(landmarks)
    used, row = np.unique(code, return_inverse=True)
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)  # the last row is for all other codes
    np.add.at(table, (row, who), weight)
    place = np.full(1 << 18, len(used))
    place[used] = np.arange(len(used))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for at in range(0, len(words), 256):
        who, code, weight = subsequences(words[at : at + 256])
        order = np.argsort(who, kind="stable")
        filled, first = np.unique(who[order], return_index=True)
        if len(filled):
            out[at + filled] = np.add.reduceat(table[place[code[order]]] * weight[order, None], first, axis=0)
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    share = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    for _ in range(30):
        active = y * (x @ w) < 1
        xa = x[active] * share[active, None]
        new = np.linalg.solve(xa.T @ x[active] + penalty * np.eye(len(w)), xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """Folded subsequence weights and bias for words, and logistic weights for texts."""

    weights: np.ndarray
    bias: float
    blend: np.ndarray
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Decisions of the ``TOP`` most toxic words of each text, the log of its distinct words, and 1."""
        bags = [words_of(t) for t in texts]
        every = set().union(*bags)
        new = every - self.known.keys()
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = every
        if new:
            pieces = [(w, p) for w in new for p in pieces_of(w)]
            for (word, _), value in zip(pieces, decisions([p for _, p in pieces], self.weights, self.bias).tolist(), strict=True):
                self.known[word] = max(value, self.known.get(word, value))
        none = [-1.0] * TOP
        top = [(sorted(map(self.known.__getitem__, bag))[: -TOP - 1 : -1] + none)[:TOP] for bag in bags]
        size = np.log1p([len(bag) for bag in bags])
        return np.column_stack([np.maximum(np.array(top).reshape(-1, TOP), -1), size, np.ones(len(bags))])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.blend, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Logistic weights by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(texts: list[bytes], toxic: list[bool], landmarks: int = 256, turns: int = 3, seed: int = 0) -> ToxicityModel:
    """Train on labelled texts; without both labels every text scores near 0.

    Words start with the odds of standing in toxic rather than clean texts.
    Each turn takes the most suspicious words of every toxic text as examples,
    sets words of clean texts against them, and trains the machine, whose
    decisions join the odds for the next turn.
    """
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << 18, np.float32), -1.0, np.array([0.0] * (TOP + 1) + [-8.0]))
    rng = np.random.default_rng(seed)
    t = np.array(toxic, float)
    bags = [[p for w in words_of(x) for p in pieces_of(w)] for x in texts]
    bad = Counter(w for bag, y in zip(bags, toxic, strict=True) if y for w in bag)
    clean = Counter(w for bag, y in zip(bags, toxic, strict=True) if not y for w in bag)
    words = sorted(bad | clean)
    place = {w: i for i, w in enumerate(words)}
    in_bad, in_clean = (np.array([c[w] for w in words], float) for c in (bad, clean))
    odds = np.log((in_bad + 0.2) / (t.sum() + 1)) - np.log((in_clean + 0.2) / (len(t) - t.sum() + 1))
    suspect = np.log1p(in_bad) * odds
    rows = [np.array([place[w] for w in bag], int) for bag, y in zip(bags, toxic, strict=True) if y and bag]
    blame, value = suspect.copy(), None
    harmless = np.flatnonzero((in_clean > 0) & (odds < 1))
    common = harmless[np.argsort(-in_clean[harmless])][:2000]
    negative = np.unique([*common, *rng.permutation(harmless)[:10000]]).astype(int)
    for _ in range(turns):
        picked = Counter(int(i) for r in rows for i in r[np.argsort(-blame[r])[:TOP]] if odds[i] > 1)
        positive = [i for i, n in picked.most_common() if n > 1 or value is not None and value[i] > 0] or list(picked)
        marks = [words[i] for i in [*positive[: landmarks // 2], *rng.permutation(negative)[: landmarks // 2].tolist()]]
        kernel = similarities(marks, marks).astype(float)
        size, turned = np.linalg.eigh((kernel + kernel.T) / 2)
        root = turned[:, size > 1e-4] / np.sqrt(size[size > 1e-4])
        x = similarities([words[i] for i in [*positive, *negative]], marks) @ root
        y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        w = fit_svm(np.hstack([x, np.ones((len(x), 1))]), y)
        who, code, weight = subsequences(marks)
        folded = np.bincount(code, weight * (root @ w[:-1])[who], minlength=1 << 18).astype(np.float32)
        value = decisions(words, folded, w[-1])
        blame = suspect / suspect.max() + value
        hard = harmless[value[harmless] > -0.5]
        negative = np.unique([*negative, *hard[np.argsort(-value[hard])][:4000]]).astype(int)
    model = ToxicityModel(folded, float(w[-1]), np.zeros(TOP + 2))
    model.blend = fit_logistic(model.features(texts), t)
    return model


def train_on(labelled: DataFrame, most_texts: int = 2000, text: str = "text", label: str = "toxic", doc_id: str = "doc_id") -> ToxicityModel:
    """Train on a sample of at most ``most_texts`` labelled rows, half of them of each label.

    The sample follows a hash of the id; rows without a label are left out.
    """
    flagged = labelled.select(text_bytes(text).alias("text"), (F.col(label) > 0).alias("toxic"), F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)).alias("at")).where("toxic IS NOT NULL")
    rows, real = [], {}
    for row in flagged.groupBy("toxic").count().collect():
        real[row["toxic"]] = row["count"]
        share = min(1.0, 1.1 * (most_texts // 2) / row["count"])
        rows += flagged.where((F.col("toxic") == row["toxic"]) & (F.col("at") < int(share * (1 << 20)))).limit(most_texts // 2).collect()
    flags = [r["toxic"] for r in rows]
    model = train([bytes(r["text"]) for r in rows], flags)
    if len(real) == 2 and 0 < sum(flags) < len(flags):
        # The sample is balanced; scores speak of the table that it comes from.
        model.blend[-1] += np.log(real[True] / real[False]) - np.log(sum(flags) / (len(flags) - sum(flags)))
    return model


def with_toxicity(df: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row, from 0 (clean) to 1; reads the text only.

    Null and empty texts have no words and score near 0. Repeated rows stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    id_type = df.schema[doc_id].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                docs = batch.slice(at, DOCS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([docs.column(0), pa.array(shared.value.scores(docs.column(1).to_pylist()))], ["doc_id", "score"])

    return df.select(F.col(f"`{doc_id}`").alias("doc_id"), text_bytes(F.col(f"`{text}`")).alias("text")).mapInArrow(scored, f"doc_id {id_type}, score double")


def keep_below(df: DataFrame, model: ToxicityModel, limit: float, text: str = "text") -> DataFrame:
    """Rows whose text scores below ``limit``, unchanged, in one pass and without a join."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    column = df.columns.index(text)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                docs = batch.slice(at, DOCS_AT_ONCE)
                texts = [(t or "").encode() for t in docs.column(column).to_pylist()]
                yield docs.filter(pa.array(shared.value.scores(texts) < limit))

    return df.mapInArrow(kept, df.schema)
