"""Scoring texts with a log-bilinear neural language model trained on the corpus itself.

The most frequent words are classes of their own; all others share a class with
the words that end alike. The model predicts a token's class from the two tokens
before it: their vectors, each multiplied by a matrix for its distance, add up
to a vector whose product with every class's vector gives its score. The same
vector then predicts the word inside a shared class, where every word that is
not rare has a vector of its own; the larger the corpus, the more words do.
Tasks train it side by side with noise-contrastive estimation on all their
tokens, and their parameters are averaged. Normalisers come from batched matrix
products: those of classes beforehand for every context, those of words for all
tokens of a class at once. Rare words are one entry of their class, which they
share by their counts in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeforge.llm.store import stored

END = b""
ENDINGS = 256
OWN_CLASSES = 512
CLASSES = OWN_CLASSES + ENDINGS
WIDTH = 24
BATCH = 4096
NOISE = 48
WORD_NOISE = 2
WORD_STEP = 16  # minibatches between two steps of the words' vectors
COUNTED_BYTES = 1 << 25  # of texts whose words are counted together
TRAINED_BYTES = 1 << 21  # of texts that are read together for training
SCORED_BYTES = 1 << 22  # of texts that are scored together
GATHERED = 32  # a matrix product is this much faster a number than products of chosen rows


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts in order, and where each text's begin, with the end of the last.

    Tokens are words between ASCII white space with A-Z lower-cased, and one end token after each text.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # What follows a text's last space is empty: its end token. An empty text is one by itself.
    spaced = pc.binary_join_element_wise(trimmed, pc.if_else(pc.equal(trimmed, ""), "", " "), "")
    words = pc.ascii_split_whitespace(spaced)
    return words.values.cast(pa.binary()), words.offsets.to_numpy()


def tokens(text: str | None) -> list[bytes]:
    """The tokens of one text."""
    return split_tokens(pa.array([text], pa.string()))[0].to_pylist()


def endings(words: pa.Array) -> np.ndarray:
    """Which shared class each word falls into, by its last two bytes."""
    found = np.zeros(len(words), np.int64)
    sizes = pc.binary_length(words).to_numpy()
    filled = np.flatnonzero(sizes)
    if len(filled):
        _, offsets, data = words.buffers()
        last = np.frombuffer(offsets, np.int32)[words.offset + 1 + filled] - 1
        data = np.frombuffer(data, np.uint8)
        found[filled] = (31 * data[last].astype(np.int64) + data[last - (sizes[filled] > 1)]) % ENDINGS
    return found


def _slices(batches: Iterator[pa.RecordBatch], size: int, column: int | str = 0) -> Iterator[pa.RecordBatch]:
    """Rows in order, in parts whose texts have about ``size`` bytes or are a single one."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        edges = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def head_share(total: int) -> int:
    """Words that make up at least one in so many tokens have vectors, and every task holds their counts.

    There are never more such words than this number, and far fewer in natural
    text. It grows with the fourth root of the corpus, so that tasks can hold
    them at any size. The counts of all other words are joined.
    """
    return int(5_000 * total ** 0.25)


@dataclass(frozen=True)
class Vocabulary:
    """Corpus counts: of all tokens, of the head's words, and of the rare words in each shared class.

    ``classes`` and ``entries`` have a row for each word of the head and then one
    for the rare words of each shared class: its class and its count.
    """

    total: int
    distinct: int
    head: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    entries: np.ndarray
    rare_total: np.ndarray
    rare_distinct: np.ndarray
    class_total: np.ndarray

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Places of words in the head; of any other word, the head's size plus its ending."""
        numbers = pc.fill_null(pc.index_in(words, self.head), -1).to_numpy().astype(np.int64)
        rare = np.flatnonzero(numbers < 0)
        numbers[rare] = len(self.head) + endings(words.take(pa.array(rare)))
        return numbers


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)`` over all rows of a single text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, COUNTED_BYTES):
            words, n = pc.value_counts(split_tokens(part.column(0))[0]).flatten()
            yield pa.RecordBatch.from_arrays([words, pa.array(endings(words), pa.int32()), n], ["word", "ending", "n"])

    partial = texts.mapInArrow(count, "word binary, ending int, n long")
    return partial.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Summarises :func:`count_tokens` in parts of fixed size."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.where(F.col("n") * head_share(total) >= total).collect()
    top.sort(key=lambda r: (bytes(r["word"]) != END, -r["n"], bytes(r["word"])))  # the end token is class 0
    words = [bytes(r["word"]) for r in top]
    n = np.array([r["n"] for r in top], np.int64)
    rare_total, rare_distinct = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        rare_total[r["ending"]], rare_distinct[r["ending"]] = r["n"], r["v"]
    distinct = int(rare_distinct.sum())
    head = pa.array(words, pa.binary())
    shared = endings(head)
    np.subtract.at(rare_total, shared, n)
    np.subtract.at(rare_distinct, shared, 1)
    place = np.arange(len(words))
    classes = np.concatenate([np.where(place < OWN_CLASSES, place, OWN_CLASSES + shared), OWN_CLASSES + np.arange(ENDINGS)])
    entries = np.concatenate([n, rare_total])
    by_class = np.zeros(CLASSES, np.int64)
    np.add.at(by_class, classes, entries)
    return Vocabulary(total, distinct, head, n, classes, entries, rare_total, rare_distinct, by_class)


def _logistic(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)) for any x, written over ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _sums(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of all rows with each key below ``size``."""
    columns = np.ascontiguousarray(rows.T, np.float64)
    return np.stack([np.bincount(keys, c, size) for c in columns], axis=1).astype(np.float32)


class LogBilinear:
    """The model's parameters as one matrix of ``WIDTH`` columns.

    Its rows are class vectors, two context matrices, class biases, and then the
    vectors and biases of ``words`` entries of the vocabulary.
    """

    def __init__(self, parameters: np.ndarray, words: int):
        self.parameters = parameters
        bias, word, word_bias = np.cumsum([CLASSES + 2 * WIDTH, -(-CLASSES // WIDTH), words])
        self.vectors = parameters[:CLASSES]
        self.context = parameters[CLASSES:bias].reshape(2, WIDTH, WIDTH)
        self.bias = parameters[bias:word].reshape(-1)[:CLASSES]
        self.class_rows = parameters[:word]
        self.word_vectors = parameters[word:word_bias]
        self.word_bias = parameters[word_bias:].reshape(-1)[:words]

    @classmethod
    def start(cls, vocab: Vocabulary, seed: int = 1) -> LogBilinear:
        """Small random vectors, and biases that give classes and words their share of the corpus."""
        words = len(vocab.entries)
        rows = CLASSES + 2 * WIDTH + -(-CLASSES // WIDTH) + words + -(-words // WIDTH)
        model = cls(np.random.default_rng(seed).normal(0, 0.1, (rows, WIDTH)).astype(np.float32), words)
        share = (vocab.class_total + 0.5) / (vocab.class_total + 0.5).sum()
        model.context[:] = np.eye(WIDTH) * 0.5
        model.bias[:] = np.log(share)
        model.word_bias[:] = WordNoise(vocab).log_share
        return model

    def train(self, batches: Iterator[np.ndarray], vocab: Vocabulary, seed: int, rate: float = 0.1) -> int:
        """Noise-contrastive estimation over ``(class, one before, two before, word)`` columns; the number of tokens seen."""
        rng = np.random.default_rng(seed)
        noise_share = (vocab.class_total + 1) ** 0.75
        noise_share /= noise_share.sum()
        expected = np.log(NOISE * noise_share).astype(np.float32)
        edges = np.cumsum(noise_share)
        squares = np.full_like(self.class_rows, 1e-3)
        step = np.zeros_like(self.class_rows)
        view = LogBilinear(step, 0)
        inside = WordTrainer(self, vocab, rng, rate)
        seen = 0
        for token, before, earlier, word in batches:
            n = len(token)
            seen += n
            noise = np.minimum(np.searchsorted(edges, rng.random(NOISE)), CLASSES - 1)
            guess = (self.vectors @ self.context[0])[before] + (self.vectors @ self.context[1])[earlier]
            target, other = self.vectors[token], self.vectors[noise]
            hit = np.einsum("nw,nw->n", guess, target) + (self.bias - expected)[token]
            miss = guess @ other.T + (self.bias[noise] - expected[noise])
            up = 1 - _logistic(hit)
            down = -_logistic(miss)
            change = up[:, None] * target + down @ other
            shared = np.flatnonzero(token >= OWN_CLASSES)
            change[shared] += inside.learn(guess[shared], word[shared], token[shared])
            # What all tokens after a class change together is multiplied by the matrices once.
            after, later = _sums(before, change, CLASSES), _sums(earlier, change, CLASSES)
            step[:] = 0
            view.vectors[:] = _sums(token, up[:, None] * guess, CLASSES) + after @ self.context[0].T + later @ self.context[1].T
            np.add.at(view.vectors, noise, down.T @ guess)
            view.context[0], view.context[1] = self.vectors.T @ after, self.vectors.T @ later
            view.bias[:] = np.bincount(token, up, CLASSES) + np.bincount(noise, down.sum(0), CLASSES)
            step /= n
            squares += step ** 2
            self.class_rows += rate * step / np.sqrt(squares)
        inside.step()
        return seen

    def word_logs(self, before: np.ndarray, earlier: np.ndarray, words: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Log probability of each word among ``members``, the sorted entries of its class, after each two classes."""
        vectors, place = self.word_vectors[members].T, np.searchsorted(members, words)
        own, weights = np.zeros(len(words)), []
        for context, classes, bias in ((self.context[0], before, self.word_bias[members]), (self.context[1], earlier, 0)):
            present = np.bincount(classes, minlength=CLASSES) > 0
            distinct, at = np.flatnonzero(present), (np.cumsum(present) - 1)[classes]
            scores = self.vectors[distinct] @ context @ vectors + bias
            top = scores.max(axis=1, keepdims=True)
            own += scores[at, place] - top[at, 0]
            weights.append((np.exp(scores - top), at))
        # The sum over all members of exp(near) * exp(far): for all pairs of contexts, or for some tokens at a time.
        (near, n), (far, f) = weights
        if len(near) * len(far) < GATHERED * len(words):
            total = (near @ far.T)[n, f]
        else:
            total = np.concatenate([np.einsum("tm,tm->t", near[n[i:i + 256]], far[f[i:i + 256]]) for i in range(0, len(words), 256)])
        return own - np.log(np.maximum(total, 1e-37))

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of every class after each class one and two before, and every context's log normaliser."""
        near = self.vectors @ self.context[0] @ self.vectors.T + self.bias
        far = self.vectors @ self.context[1] @ self.vectors.T
        normaliser = np.empty((CLASSES, CLASSES), np.float32)
        top = far.max(axis=1)
        weight = np.exp(far - top[:, None])
        for c in range(CLASSES):
            # sum over t of exp(near[c, t]) * exp(far[e, t]), for all e at once
            high = near[c].max()
            normaliser[c] = np.log(np.maximum(weight @ np.exp(near[c] - high), 1e-37)) + high + top
        return near, far, normaliser


class WordNoise:
    """Each entry's share of its class, and entries drawn by it."""

    def __init__(self, vocab: Vocabulary):
        weight = vocab.entries + 1.0
        self.log_share = np.log(weight / np.bincount(vocab.classes, weight, CLASSES)[vocab.classes]).astype(np.float32)
        self.order = np.argsort(vocab.classes, kind="stable")
        self.edges = np.cumsum(weight[self.order])
        mass = np.bincount(vocab.classes, weight, CLASSES)
        self.start, self.mass = np.cumsum(mass) - mass, mass

    def draw(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        at = self.start[classes][:, None] + rng.random((len(classes), WORD_NOISE)) * self.mass[classes][:, None]
        return self.order[np.minimum(np.searchsorted(self.edges, at, side="right"), len(self.order) - 1)]


class WordTrainer:
    """Trains the vectors of words inside shared classes against other words of their class."""

    def __init__(self, model: LogBilinear, vocab: Vocabulary, rng: np.random.Generator, rate: float):
        self.model, self.rng, self.rate = model, rng, rate
        self.noise = WordNoise(vocab)
        self.expected = self.noise.log_share + np.float32(np.log(WORD_NOISE))
        # One column for each of a word's components and one for its bias.
        self.squares = np.ones((len(vocab.entries), WIDTH + 1), np.float32)
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def learn(self, guess: np.ndarray, words: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Notes what the words should change and returns what their contexts should."""
        chosen = np.column_stack([words, self.noise.draw(classes, self.rng)])
        vectors = self.model.word_vectors[chosen]
        score = np.einsum("nw,nkw->nk", guess, vectors) + self.model.word_bias[chosen] - self.expected[chosen]
        error = -_logistic(score)
        error[:, 0] += 1
        self.waiting.append((chosen, error, guess))
        if len(self.waiting) == WORD_STEP:
            self.step()
        return np.einsum("nk,nkw->nw", error, vectors)

    def step(self) -> None:
        if not self.waiting:
            return
        chosen, error, guess = (np.concatenate(x) for x in zip(*self.waiting))
        self.waiting = []
        # Only the words that were met change, however many there are.
        present = np.bincount(chosen.ravel(), minlength=len(self.squares)) > 0
        words, at = np.flatnonzero(present), (np.cumsum(present) - 1)[chosen.T].ravel()
        error, columns = np.ascontiguousarray(error.T, np.float64), np.ascontiguousarray(guess.T, np.float64)
        sums = [np.bincount(at, (error * c).ravel(), len(words)) for c in columns] + [np.bincount(at, error.ravel(), len(words))]
        step = np.stack(sums, axis=1).astype(np.float32)
        squares = self.squares[words] + step ** 2
        self.squares[words] = squares
        step *= self.rate / np.sqrt(squares)
        self.model.word_vectors[words] += step[:, :WIDTH]
        self.model.word_bias[words] += step[:, WIDTH]


def _contexts(vocab: Vocabulary, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token's class with the two before it, and its word; the start of a text looks like two ends."""
    classes = vocab.classes[numbers]
    contexts = np.stack([classes, np.roll(classes, 1), np.roll(classes, 2), numbers])
    contexts[1:3, starts] = 0
    contexts[2, np.minimum(starts + 1, len(numbers) - 1)] = 0
    return contexts


def token_logs(model: LogBilinear, vocab: Vocabulary, contexts: np.ndarray, near: np.ndarray, far: np.ndarray,
               normaliser: np.ndarray) -> np.ndarray:
    """Log probability of every token's class, and of its entry within a shared class."""
    classes, before, earlier, words = contexts
    logs = (near[before, classes] + far[earlier, classes] - normaliser[before, earlier]).astype(np.float64)
    members = np.argsort(vocab.classes, kind="stable")
    starts = np.searchsorted(vocab.classes[members], np.arange(CLASSES + 1))
    order = np.argsort(classes.astype(np.int16), kind="stable")  # a radix sort, as numbers are short
    tokens_at = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    for c in range(OWN_CLASSES, CLASSES):
        chosen = order[tokens_at[c]:tokens_at[c + 1]]
        if len(chosen):
            logs[chosen] += model.word_logs(before[chosen], earlier[chosen], words[chosen], members[starts[c]:starts[c + 1]])
    return logs


def train(texts: DataFrame, words: Vocabulary, model: LogBilinear) -> LogBilinear:
    """One round over all rows of a single text column: tasks train from ``model``, then parameters are averaged."""
    shared = texts.sparkSession.sparkContext.broadcast((words, model.parameters))
    names = [f"v{i}" for i in range(WIDTH)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, start = shared.value
        own = LogBilinear(start.copy(), len(vocab.entries))
        seen = own.train(_minibatches(batches, vocab), vocab, seed=1)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(start))), pa.array(np.full(len(start), seen)), *map(pa.array, own.parameters.T.astype(float) * seen)],
                ["row", "seen", *names])

    parts = texts.mapInArrow(learn, "row long, seen long, " + ", ".join(f"{n} double" for n in names))
    rows = parts.groupBy("row").agg(*[(F.sum(n) / F.sum("seen")).cast("float").alias(n) for n in names]).orderBy("row").toArrow()
    return LogBilinear(np.column_stack([rows[n].to_numpy() for n in names]), len(words.entries)) if rows.num_rows else model


def _minibatches(batches: Iterator[pa.RecordBatch], vocab: Vocabulary) -> Iterator[np.ndarray]:
    """Whole texts are taken together until they have a minibatch's tokens; what they have beyond is one of its own."""
    waiting = np.zeros((4, 0), np.int64)
    for part in _slices(batches, TRAINED_BYTES):
        words, edges = split_tokens(part.column(0))
        ends, at = edges[1:] + waiting.shape[1], 0
        waiting = np.concatenate([waiting, _contexts(vocab, vocab.numbers(words), edges[:-1])], axis=1)
        while (full := np.searchsorted(ends, at + BATCH)) < len(ends):
            yield from (waiting[:, i:min(i + BATCH, ends[full])] for i in range(at, ends[full], BATCH))
            at = ends[full]
        waiting = waiting[:, at:]
    if waiting.shape[1]:
        yield waiting


def score_texts(docs: DataFrame, trains: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the model and under add-one word counts.

    Learns from the rows where ``trains`` holds and returns, for every row,
    ``(id, trains, n_tokens, n_known, train_tokens, base_score, score)``; a token is
    known if training texts hold it. Null and empty texts consist of the end
    token. Repeated rows give repeated results. Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(trains, F.lit(False)).alias("trains"))
    texts = docs.where(F.coalesce(trains, F.lit(False))).select(F.col(text_col).alias("text"))
    counts = stored(count_tokens(texts))
    words = vocabulary(counts)
    model = LogBilinear.start(words)
    # A first round over one text in sixteen gives all tasks a common start for the round over everything.
    for part in (texts.where(F.pmod(F.xxhash64("text"), F.lit(16)) == 0), texts):
        model = train(part, words, model)
    shared = docs.sparkSession.sparkContext.broadcast((words, model.parameters, *model.tables()))

    names = ["id", "trains", "row", "word", "times", "n_tokens", "n_known", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, parameters, near, far, normaliser = shared.value
        trained = LogBilinear(parameters, len(vocab.entries))
        size = len(vocab.head)
        logs = np.concatenate([np.log10(vocab.counts + 1.0), np.zeros(ENDINGS)])
        rare_logs = np.concatenate([np.zeros(size), np.log10(vocab.rare_total + vocab.rare_distinct + 1.0)])
        every = np.log10(vocab.total + vocab.distinct + 1.0)

        for part in _slices(batches, SCORED_BYTES, "text"):
            found, edges = split_tokens(part.column("text"))
            starts, n_tokens = edges[:-1], np.diff(edges).astype(np.int64)
            numbers = vocab.numbers(found)
            lbl = token_logs(trained, vocab, _contexts(vocab, numbers, starts), near, far, normaliser) / np.log(10) - rare_logs[numbers]
            rare = np.flatnonzero(numbers >= size)
            text_of = np.repeat(np.arange(len(starts)), n_tokens)[rare]
            # Words and a text's own row share one table; a word never holds a space.
            row = part.column("row")
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("trains"), row, pc.binary_join_element_wise("", row.cast(pa.string()), " ").cast(pa.binary()),
                 *map(pa.array, (np.zeros_like(n_tokens), n_tokens, n_tokens - np.bincount(text_of, minlength=len(starts)),
                                 np.add.reduceat(logs[numbers], starts) - every * n_tokens, np.add.reduceat(lbl, starts)))], names)
            words = found.take(pa.array(rare)).dictionary_encode()
            pairs, times = np.unique(text_of * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
            if len(pairs):
                text_of, word = np.divmod(pairs, len(words.dictionary))
                none = [pa.nulls(len(pairs), t) for t in (part.schema.field("id").type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [*none[:2], row.take(pa.array(text_of)), words.dictionary.take(pa.array(word)), pa.array(times), *none[2:]], names)

    parts = rows.mapInArrow(
        score, f"id {rows.schema['id'].dataType.simpleString()}, trains boolean, row long, word binary, times long, "
        "n_tokens long, n_known long, base_score double, score double")
    rest = F.coalesce(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)), F.lit(0.0))
    return parts.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.max("id").alias("id"), F.max("trains").alias("trains"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.sum("base_score") + rest).alias("base_score"), (F.sum("score") + rest).alias("score")).drop("row")
