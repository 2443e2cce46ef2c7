"""Toxic span tagging with a linear-chain conditional random field over words.

Documents are labelled as a whole, so token labels are inferred first: a word
of a toxic document is labelled toxic if it, or its beginning, occurs almost
only in toxic documents.  A two-state chain is trained on these tokens.  Its
forward-backward marginals give offending spans and, summed up, the score of a
document.  Features are beginnings of words, so unseen inflections count too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.llm.common import free_worker_memory, read_table

WORD = re.compile(r"\w+")
PREFIXES = (3, 4, 5, 6)
REJECT_AT = 0.7
KNOWN_WORDS = 250_000
TABLE_CELLS = 1_000_000  # words of texts that step through the chain together, padding included
SPAN = "array<struct<start:int,end:int>>"


def features(word: str) -> list[str]:
    """The whole word and its beginnings; beginnings end in ``*``."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


@dataclass
class ToxicityModel:
    """Weights of the chain: per feature, bias, transitions, and the document-level calibration."""

    weights: dict[str, float]
    bias: float
    transition: np.ndarray
    calibration: np.ndarray

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def lean(self, word: str) -> float:
        """Log-odds of the toxic state by the word alone."""
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            get = self.weights.get
            value = self.known[word] = self.bias + sum(get(f, 0.0) for f in features(word))
        return value

    def marginals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Per text, the probability of the toxic state at every word."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        out: list[np.ndarray] = [np.empty(0)] * len(texts)
        # Texts of similar length step through the chain together; a very long one goes alone.
        start = 0
        while start < len(order):
            group = order[start:start + max(1, min(256, TABLE_CELLS // max(1, lengths[order[start]])))]
            start += len(group)
            rows = [np.fromiter(map(self.lean, texts[i]), float, len(texts[i])) for i in group]
            for i, p in zip(group, chain_marginals(rows, self.transition)):
                out[i] = p
        return out

    def score(self, marginals: np.ndarray) -> float:
        """Document score from 0 to 1, rising with the strongest and the summed word marginals."""
        z = self.calibration @ document_features(marginals)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def document_features(marginals: np.ndarray) -> np.ndarray:
    if not len(marginals):
        return np.array([1.0, 0.0, 0.0])
    return np.array([1.0, marginals.max(), np.log1p(marginals.sum())])


def chain_marginals(leans: list[np.ndarray], transition: np.ndarray) -> list[np.ndarray]:
    """Forward-backward over two states, for sequences sorted from longest to shortest.

    Only the odds of the toxic state are carried, so nothing under- or overflows.
    """
    if not leans or not len(leans[0]):
        return [np.empty(0) for _ in leans]
    (t00, t01), (t10, t11) = np.exp(transition)
    lengths = np.array([len(x) for x in leans])
    steps = lengths[0]
    e = np.zeros((steps, len(leans)))
    for j, x in enumerate(leans):
        e[:len(x), j] = np.exp(np.clip(x, -30, 30))
    active = [int(np.searchsorted(-lengths, -t)) for t in range(steps)]  # sequences longer than t
    forward = np.empty_like(e)
    odds = np.ones(len(leans))
    forward[0] = e[0]
    for t in range(1, steps):
        n = active[t]
        odds = forward[t - 1, :n]
        forward[t, :n] = e[t, :n] * (t01 + odds * t11) / (t00 + odds * t10)
    back = np.ones(len(leans))
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        ahead = e[t + 1, :n] * back[:n]
        back[:n] = (t10 + t11 * ahead) / (t00 + t01 * ahead)
        forward[t, :n] *= back[:n]
    p = forward / (1 + forward)
    return [p[:n, j].copy() for j, n in enumerate(lengths)]


def infer_token_labels(texts: list[list[str]], toxic: np.ndarray, least: float = 0.01) -> set[str]:
    """Features that mark toxic words.

    A mark is seen in at least a share ``least`` of toxic documents (3 at
    least) and 30 times as often there as in clean ones.  Occurrences after
    the same word count once, so copies of a text do not add up.
    """
    outside, inside = Counter(), Counter()
    for counts, wanted in ((outside, 0), (inside, 1)):
        seen: set[int] = set()
        for words, label in zip(texts, toxic):
            if label == wanted:
                fresh = {hash(pair): pair[1] for pair in zip(["", *words], words)}
                for pair in fresh.keys() - seen:
                    counts.update(features(fresh[pair]))
                seen.update(fresh)
    n_in, n_out = max(1, int(toxic.sum())), max(1, int((toxic == 0).sum()))
    return {f for f, n in inside.items()
            if n >= max(3, least * n_in) and n / n_in >= 30 * (outside[f] + 0.2) / n_out}


def train(texts: list[list[str]], toxic: np.ndarray, window: int = 24, rounds: int = 60,
          seed: int = 7) -> ToxicityModel:
    """Fit the chain by gradient ascent on windows of labelled tokens, then the document scores."""
    marks = infer_token_labels(texts, toxic)
    sequences, labels = [], []
    rng = np.random.default_rng(seed)
    for words, label in zip(texts, toxic):
        y = [int(bool(label) and any(f in marks for f in features(w))) for w in words]
        hits = [i for i, v in enumerate(y) if v][:4] or ([int(rng.integers(len(words)))] if words else [])
        for at in hits:
            start = max(0, at - window // 2)
            sequences.append(words[start:start + window])
            labels.append(y[start:start + window])
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    sequences, labels = [sequences[i] for i in order], [np.array(labels[i], float) for i in order]
    counts = Counter(f for s in sequences for w in s for f in features(w))
    index = {f: i for i, f in enumerate(f for f, n in counts.items() if n >= 2)}
    token, feature, n = [], [], 0
    for s in sequences:
        for w in s:
            ids = [index[f] for f in features(w) if f in index]
            feature += ids
            token += [n] * len(ids)
            n += 1
    token, feature = np.array(token, int), np.array(feature, int)
    cuts = np.cumsum([len(s) for s in sequences])[:-1]
    y = np.concatenate(labels) if labels else np.empty(0)
    within = np.ones(n, bool)
    within[np.concatenate([[0], cuts]).astype(int)[:max(1, len(sequences))] if n else []] = False
    weights, bias, transition = np.zeros(len(index)), -2.0, np.zeros((2, 2))
    first, second = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    # How often a toxic word follows each state; the chain's transitions are these log frequencies.
    before = np.concatenate([[0.0], y[:-1]]) if n else y
    for a in (0, 1):
        seen = within & (before == a)
        share = (y[seen].sum() + 1) / (seen.sum() + 2)
        transition[a] = np.log([1 - share, share])
    transition -= transition[0]  # what a clean neighbourhood says is part of the bias
    for step in range(1, rounds + 1):
        lean = np.bincount(token, weights[feature], n) + bias
        p = np.concatenate(chain_marginals(np.split(lean, cuts), transition)) if n else y
        gap = y - p
        slope = np.append(np.bincount(feature, gap[token], len(index)) - 0.05 * weights, gap.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    kept = {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-3}
    model = ToxicityModel(kept, float(bias), transition, np.zeros(3))
    x = np.array([document_features(m) for m in model.marginals(texts)]).reshape(-1, 3)
    for _ in range(30):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ model.calibration, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        model.calibration = model.calibration + np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * model.calibration)
    model.known.clear()
    return model


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = 2500) -> ToxicityModel:
    """Fit on a bounded sample: at most ``max_per_class`` toxic and as many clean labelled documents.

    The sample is taken in the order of a hash of the key, so it is the same on
    every run.  Rows with a null key, text or label are not used.  With no
    usable rows the model gives every text a score of one half.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        for label in (0, 1)
    ]
    sample = docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy("doc_id", "text")
    rows = sample.select("text", "toxic").limit(8 * max_per_class).toPandas()
    once: dict[str, str] = {}  # one string object for all uses of a word
    texts = [[once.setdefault(w, w) for w in words_of(t)] for t in rows["text"]]
    return train(texts, rows["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (score from 0 to 1) and ``toxic_spans`` (character offsets) to every row.

    Whole texts are scored; null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chain = shared.value
        for batch in batches:
            rows = []
            for i in range(0, len(batch), 1024):
                texts = batch[i:i + 1024].tolist()
                for body, p in zip(texts, chain.marginals([words_of(t) for t in texts])):
                    rows.append((chain.score(p), spans(body, p)))
            yield pd.DataFrame(rows, columns=["score", "spans"])
        chain.known.clear()  # the worker lives on
        batch = rows = texts = None
        free_worker_memory()

    scorer = F.pandas_udf(score, f"score double, spans {SPAN}")
    return docs.withColumn("scored_", scorer(F.col(text))).withColumns({
        "toxicity": F.col("scored_.score"), "toxic_spans": F.col("scored_.spans")}).drop("scored_")


def spans(text: str | None, marginals: np.ndarray) -> list[dict[str, int]]:
    """Offsets of runs of words that are more likely toxic than not."""
    if not len(marginals) or marginals.max() < 0.5:
        return []
    out: list[dict[str, int]] = []
    last = -2
    for i, match in enumerate(WORD.finditer(lowered(text))):
        if marginals[i] >= 0.5:
            if last == i - 1:
                out[-1]["end"] = match.end()
            else:
                out.append({"start": match.start(), "end": match.end()})
            last = i
    return out


def lowered(text: str) -> str:
    """Lower case; a character that would become several keeps its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def training_part(doc_id: str = "doc_id"):
    """Rows whose labels may be learned; the others are held out for measuring."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 != 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; labels of a third of the rows are never learned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(training_part()))
    return score_toxicity(docs, model).select(
        "doc_id", (~training_part()).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_AT).cast("int").alias("predicted"), "toxic_spans",
    )
