"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every byte
position a probability for each language; a document's probabilities are the
means over all positions of its words. Words are stretches of letters, with A-Z
in lower case. Since the network starts afresh at each word, a task keeps the
scores of the words it has read and reads only new ones.

Training is plain numpy: backpropagation through time on words of a bounded
sample of each language's distinct texts, with a fixed seed. Null texts and texts without
letters are ``und`` with score 0. Repeated rows get equal labels. Without any
labelled document every text is ``und``. Extra columns are ignored.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm.words import Words, slices, split_words, texts_of

UNKNOWN = "und"
LETTERS = np.isin(np.arange(256), [*range(0x61, 0x7B), *range(0x80, 0x100)])

#: Distinct texts for training: at most so many of each language, and of each at most so many characters.
SAMPLE_DOCUMENTS = 300
SAMPLE_CHARACTERS = 20_000

HIDDEN = 16
STEPS = 900
BATCH_WORDS = 256
KEPT_WORDS = 500_000  # words whose scores a task keeps; beyond it, it starts afresh
LONGEST = 32  # bytes read in one go; longer words are read in parts

Network = dict[str, np.ndarray]


def new_network(languages: int, hidden: int = HIDDEN, seed: int = 7) -> Network:
    rng = np.random.default_rng(seed)
    shapes = {"Wf": (256, 3 * hidden), "Uf": (hidden, 3 * hidden), "Wb": (256, 3 * hidden), "Ub": (hidden, 3 * hidden),
              "V": (2 * hidden, languages), "c": (1, languages)}
    return {k: (rng.standard_normal(s) * (0.3 if k[0] != "c" else 0)).astype(np.float32) for k, s in shapes.items()}


def _read(W: np.ndarray, U: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each byte of ``x`` (words by positions), and what the way back needs."""
    n = U.shape[0]
    h = np.zeros((len(x), n), dtype=np.float32)
    states, steps = np.empty((x.shape[1], len(x), n), dtype=np.float32), []
    for t in range(x.shape[1]):
        a, g = W[x[:, t]], h @ U
        gates = 0.5 * np.tanh(0.5 * (a[:, :2 * n] + g[:, :2 * n])) + 0.5
        keep, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(a[:, 2 * n:] + reset * g[:, 2 * n:])
        steps.append((h, keep, reset, fresh, g[:, 2 * n:]))
        h = fresh + keep * (h - fresh)
        states[t] = h
    return states, steps


def _unread(U: np.ndarray, x: np.ndarray, steps: list[tuple], grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and of the recurrent weights, back through time."""
    dW, dU = np.zeros((256, U.shape[1]), dtype=np.float32), np.zeros_like(U)
    dh = np.zeros_like(grads[0])
    for t in reversed(range(len(steps))):
        h, keep, reset, fresh, inner = steps[t]
        dh = dh + grads[t]
        d_fresh = dh * (1 - keep) * (1 - fresh * fresh)
        d_gates = np.concatenate([dh * (h - fresh) * keep * (1 - keep), d_fresh * inner * reset * (1 - reset)], 1)
        d_in = np.concatenate([d_gates, d_fresh], 1)
        d_state = np.concatenate([d_gates, d_fresh * reset], 1)
        dW += (np.arange(256)[:, None] == x[:, t]).astype(np.float32) @ d_in
        dU += h.T @ d_state
        dh = dh * keep + d_state @ U.T
    return dW, dU


def position_probabilities(net: Network, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Language probabilities by position, word and language."""
    forward, one = _read(net["Wf"], net["Uf"], x)
    backward, two = _read(net["Wb"], net["Ub"], x[:, ::-1])
    states = np.concatenate([forward, backward[::-1]], 2)
    scores = states @ net["V"] + net["c"]
    scores = np.exp(scores - scores.max(2, keepdims=True))
    return scores / scores.sum(2, keepdims=True), (states, one, two)


def gradients(net: Network, x: np.ndarray, label: np.ndarray) -> Network:
    """Gradients of the mean negative log-probability of each position's language."""
    p, (states, one, two) = position_probabilities(net, x)
    p[:, np.arange(len(label)), label] -= 1
    p /= x.size
    back = p @ net["V"].T
    n = back.shape[2] // 2
    out = {"V": np.einsum("tnh,tnl->hl", states, p), "c": p.sum((0, 1))[None]}
    out["Wf"], out["Uf"] = _unread(net["Uf"], x, one, back[:, :, :n])
    out["Wb"], out["Ub"] = _unread(net["Ub"], x[:, ::-1], two, back[::-1, :, n:])
    return out


def parts_of(words: Words, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of the words ``which`` in matrices of one length each, with the places in ``which``."""
    length = words.end[which] - words.start[which]
    pieces = -(-length // LONGEST)
    of = np.repeat(np.arange(len(which)), pieces)
    start = words.start[which][of] + LONGEST * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    size = np.minimum(words.end[which][of] - start, LONGEST)
    for n in np.unique(size).tolist():
        at = np.flatnonzero(size == n)
        for some in np.array_split(at, -(-len(at) // 4096)):
            yield words.data[start[some][:, None] + np.arange(n)], of[some]


def train(texts: list[str], labels: list[int], languages: int, steps: int = STEPS, seed: int = 7) -> Network:
    """A network trained with Adam on random words of one length a step."""
    words = split_words(*texts_of(pa.array(texts)), separators=~LETTERS, lower=True)
    label = np.repeat(np.array(labels), words.counts)
    groups = [(x, label[of]) for x, of in parts_of(words, np.arange(len(words.names)))]
    weight = np.array([x.size for x, _ in groups], dtype=float)
    rng, net = np.random.default_rng(seed), new_network(languages, seed=seed)
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    for step in range(1, steps + 1):
        x, y = groups[rng.choice(len(groups), p=weight / weight.sum())]
        some = rng.integers(len(x), size=BATCH_WORDS)
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in gradients(net, x[some], y[some]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return net


class WordScores:
    """Each word's probabilities summed over its positions, then the number of positions, kept for words seen again."""

    def __init__(self, net: Network):
        self.net = net
        self.names = np.zeros(0, dtype=np.uint64)
        self.scores = np.zeros((0, net["V"].shape[1] + 1))

    def _read(self, words: Words, which: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(which), self.scores.shape[1]))
        for x, of in parts_of(words, which):
            p, _ = position_probabilities(self.net, x)
            for k in range(p.shape[2]):
                scores[:, k] += np.bincount(of, p[:, :, k].sum(0), len(which))
            scores[:, -1] += np.bincount(of, minlength=len(which)) * x.shape[1]
        return scores

    def of(self, words: Words) -> np.ndarray:
        """The scores of ``words``, one row for each."""
        names, at, which = np.unique(words.names, return_index=True, return_inverse=True)
        new = ~np.isin(names, self.names, assume_unique=True)
        if len(self.names) + new.sum() > KEPT_WORDS:
            self.names, self.scores, new = self.names[:0], self.scores[:0], np.ones(len(names), dtype=bool)
        if new.any():
            joined = np.append(self.names, names[new])
            order = np.argsort(joined)
            self.names, self.scores = joined[order], np.append(self.scores, self._read(words, at[new]), axis=0)[order]
        return self.scores[np.searchsorted(self.names, names)[which]]


def document_probabilities(known: WordScores, texts: pa.Array) -> np.ndarray:
    """Mean probabilities over all byte positions of each text; zeros for a text without words."""
    words = split_words(*texts_of(texts), separators=~LETTERS, lower=True)
    scores = known.of(words)
    doc = np.repeat(np.arange(len(texts)), words.counts)
    total = np.stack([np.bincount(doc, s, len(texts)) for s in scores.T], axis=1)
    return total[:, :-1] / np.maximum(total[:, -1:], 1)


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """At most ``per_language`` distinct texts of each language, chosen by a hash, from their first letter on.

    A language with fewer texts keeps them all. Only hashes are shuffled before the choice, and long texts are cut.
    """
    named = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", F.xxhash64("text").alias("name"), "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("name"))
    chosen = named.select("lang", "name").distinct().withColumn("place", place).where(F.col("place") <= per_language).drop("place")
    cut = F.substring(F.regexp_replace("text", r"^\P{L}++", ""), 1, SAMPLE_CHARACTERS)
    # The chosen names are few: so many hashes for each language.
    texts = named.join(F.broadcast(chosen), ["lang", "name"], "left_semi").select("lang", "name", cut.alias("text"))
    return texts.groupBy("lang", "name").agg(F.min("text").alias("text")).select("text", "lang")


def trained_network(labelled: DataFrame) -> tuple[list[str], Network | None]:
    """The languages of a bounded sample of ``labelled`` and a network that tells them apart, trained in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(pair for b in batches for pair in zip(b.column("text").to_pylist(), b.column("lang").to_pylist(), strict=True))
        names = sorted({lang for _, lang in rows})
        if rows:
            weights = io.BytesIO()
            np.savez(weights, **train([t for t, _ in rows], [names.index(lang) for _, lang in rows], len(names)))
            yield pa.RecordBatch.from_arrays([pa.array([names]), pa.array([weights.getvalue()])], ["names", "weights"])

    found = labelled_sample(labelled).repartition(1).mapInArrow(run, "names array<string>, weights binary").first()
    return (list(found["names"]), dict(np.load(io.BytesIO(found["weights"])))) if found else ([], None)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from ``labelled`` (``text, lang``)."""
    names, net = trained_network(labelled)
    fields = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    kept = [f for f in fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "lang_pred string, score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(net) if net is not None else None
        for batch in slices(batches, "text"):
            known = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool) & (net is not None)
            best, score = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            if known.any():
                p = document_probabilities(scores, batch.column("text").filter(pa.array(known)))
                best[known], score[known] = np.array(names, dtype=object)[p.argmax(1)], np.minimum(p.max(1), 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(best, pa.string()), pa.array(score)],
                                             [*(f.name for f in kept), "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*[F.col(f"`{f.name}`") for f in fields], letters.alias("_letters")).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of the training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    asked = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(asked, docs.where(~held_out()).select("text", "lang"))
