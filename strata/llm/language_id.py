"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are cut into stretches of bytes, and every stretch is read in both
directions at once with all others of its batch.  The network labels every byte;
a document's probabilities are the mean over its bytes.  Gates use the softsign
function, which costs a division where the logistic function costs an exponential.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

UNKNOWN = "und"
HIDDEN = 8
STRETCH = 64  # bytes read in a row
BATCH = 4096  # stretches read side by side
SAMPLES_A_LANGUAGE = 1000  # labelled documents that training takes per language
SAMPLE_CHARS = 1000
TRAINING_STEPS = 300
TRAINING_BATCH = 256
LEARNING_RATE = 0.02


def _softsign(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    scale = np.abs(x)
    scale += 1
    return np.divide(x, scale, out=out)


class Direction:
    """One gated recurrent layer; ``inputs`` holds the gates' response to each byte value."""

    def __init__(self, rng: np.random.Generator, labels: int):
        self.inputs = rng.normal(0, 0.5, (3 * HIDDEN, 256)).astype(np.float32)
        self.state = rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)
        self.output = rng.normal(0, 0.3, (labels, HIDDEN)).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.output]

    def run(self, steps: np.ndarray, logits: np.ndarray, order: range, trace: list | None = None) -> None:
        """Read ``steps`` (stretch bytes by stretches) in ``order`` and add each byte's logits."""
        h = np.zeros((HIDDEN, steps.shape[1]), dtype=np.float32)
        places = steps.astype(np.intp)
        for t in order:
            x = np.empty((3 * HIDDEN, steps.shape[1]), dtype=np.float32)
            self.inputs.take(places[t], axis=1, out=x, mode="clip")  # bytes are always in range
            u = self.state @ h
            gates = x[: 2 * HIDDEN]
            gates += u[: 2 * HIDDEN]
            _softsign(gates, gates)
            gates *= 0.5
            gates += 0.5
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = x[2 * HIDDEN :]
            new += reset * u[2 * HIDDEN :]
            _softsign(new, new)
            before = h
            h = before + keep * (new - before)
            logits[t] += self.output @ h
            if trace is not None:
                trace.append((t, before, u[2 * HIDDEN :], keep, reset, new, h))

    def gradients(self, steps: np.ndarray, errors: np.ndarray, trace: list) -> list[np.ndarray]:
        """Backpropagation through time of ``errors``, the loss gradient of every byte's logits."""
        count, width = steps.shape
        gates = np.empty((3 * HIDDEN, count, width), dtype=np.float32)
        state, output = np.zeros_like(self.state), np.zeros_like(self.output)
        dh = np.zeros((HIDDEN, width), dtype=np.float32)
        for t, before, u_new, keep, reset, new, h in reversed(trace):
            output += errors[t] @ h.T
            dh += self.output.T @ errors[t]
            d_new = dh * keep * (1 - np.abs(new)) ** 2
            d_keep = dh * (new - before) * 0.5 * (1 - np.abs(2 * keep - 1)) ** 2
            d_reset = d_new * u_new * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
            gates[:, t] = np.concatenate((d_keep, d_reset, d_new))
            d_state = np.concatenate((d_keep, d_reset, d_new * reset))
            state += d_state @ before.T
            dh = dh * (1 - keep) + self.state.T @ d_state
        flat = steps.ravel()
        inputs = np.stack([np.bincount(flat, weights=g.ravel(), minlength=256) for g in gates])
        return [inputs.astype(np.float32), state, output]


class ByteLanguageModel:
    """Bidirectional network with a softmax over languages at every byte."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(rng, len(languages)), Direction(rng, len(languages))
        self.bias = np.zeros((len(languages), 1), dtype=np.float32)

    def _probabilities(self, steps: np.ndarray, traces: tuple[list, list] | None = None) -> np.ndarray:
        logits = np.empty((len(steps), len(self.languages), steps.shape[1]), dtype=np.float32)
        logits[:] = self.bias
        ahead, back = traces or (None, None)
        self.forward.run(steps, logits, range(len(steps)), ahead)
        self.backward.run(steps, logits, range(len(steps) - 1, -1, -1), back)
        np.exp(np.clip(logits, -30, 30, out=logits), out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def fit(self, texts: list[str], labels: list[int], seed: int = 7) -> ByteLanguageModel:
        """Adam on random stretches of the labelled texts; cross-entropy at every byte."""
        stretches, owners = _stretches(texts)
        if not len(owners):
            return self
        truth = np.array(labels)[owners]
        rng = np.random.default_rng(seed)
        rows_of = [np.flatnonzero(truth == k) for k in np.unique(truth)]
        parameters = [*self.forward.parameters(), *self.backward.parameters(), self.bias]
        first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        for step in range(1, TRAINING_STEPS + 1):
            chosen = np.concatenate([rng.choice(rows, TRAINING_BATCH // len(rows_of) + 1) for rows in rows_of])
            steps = np.ascontiguousarray(stretches[chosen].T)
            traces: tuple[list, list] = ([], [])
            errors = self._probabilities(steps, traces)
            errors[:, truth[chosen], np.arange(len(chosen))] -= 1
            errors *= (steps != 0)[:, None] / steps.size
            found = [
                *self.forward.gradients(steps, errors, traces[0]), *self.backward.gradients(steps, errors, traces[1]),
                errors.sum(axis=(0, 2))[:, None]]
            rate = LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1))
            for p, g, a, b in zip(parameters, found, first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
        return self

    def predict(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities over all bytes, one row per text; a text without bytes has zeros."""
        stretches, owners = _stretches(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        lengths = np.zeros(len(texts))
        for k in range(0, len(owners), BATCH):
            steps = np.ascontiguousarray(stretches[k : k + BATCH].T)
            real = steps != 0
            chances = self._probabilities(steps)
            if not real.all():
                chances *= real[:, None]
            whose = owners[k : k + BATCH]
            np.add.at(sums, whose, chances.sum(axis=0).T)
            np.add.at(lengths, whose, real.sum(axis=0))
        return sums / np.maximum(lengths, 1)[:, None]


def _stretches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of ``STRETCH``, ended with zeros, and the text each row belongs to."""
    data = [t.encode("utf-8", "replace") for t in texts]
    rows = np.array([-(-len(d) // STRETCH) for d in data], dtype=np.int64)
    whole = b"".join(d.ljust(n * STRETCH, b"\0") for d, n in zip(data, rows.tolist()))
    return np.frombuffer(whole, dtype=np.uint8).reshape(-1, STRETCH), np.repeat(np.arange(len(texts)), rows)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteLanguageModel:
    """Train on a bounded sample of ``labelled``: about ``SAMPLES_A_LANGUAGE`` texts per language.

    The sample depends on the texts alone, so reruns train the same network.  One
    piece of at most ``SAMPLE_CHARS`` characters is taken from each, at a place set
    by the text's hash.  Rows without a text or language are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text <> '' and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return ByteLanguageModel([UNKNOWN])
    share = F.lit(1.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, SAMPLES_A_LANGUAGE / counts[lang]).otherwise(share)
    place = F.xxhash64("text")
    start = F.pmod(place, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    chosen = rows.where(F.pmod(F.xxhash64(place), F.lit(1_000_003)) < share * 1_000_003)
    pieces = chosen.select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS))).distinct()  # copies count once
    sample = sorted(map(tuple, pieces.collect()))
    return ByteLanguageModel(languages).fit([t for _, t in sample], [languages.index(lang) for lang, _ in sample])


def predict_languages(
    documents: DataFrame, model: ByteLanguageModel, text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every row of ``documents``.

    A text that is null or has no letter is ``und`` with score 0.  Only the text is
    read; all columns stay, and existing ones of the added names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        lettered = [t is not None and any(map(str.isalpha, t)) for t in texts]
        chances = model.predict([t if ok else "" for t, ok in zip(texts, lettered)])
        best = chances.argmax(axis=1)
        return pd.DataFrame({
            "lang_pred": [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)],
            "score": np.where(lettered, np.minimum(chances.max(axis=1), 1.0), 0.0)})

    found = documents.drop("lang_pred", "score").withColumn("found_language", label(text_col))
    return found.withColumns({
        "lang_pred": F.col("found_language.lang_pred"), "score": F.col("found_language.score")}).drop("found_language")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, by the checksum of its id; rows without an id are not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learnt from the two thirds that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~held_out()))
    rows = documents.select("doc_id", held_out().alias("held_out"), "text")
    return predict_languages(rows, model).drop("text")
