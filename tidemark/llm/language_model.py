"""Scoring texts with a log-bilinear language model trained on the corpus itself.

Words are counted over all training documents. Every word that is frequent
enough to learn from is a prediction unit of its own, so the vocabulary grows
with the corpus, up to COMMON_WORDS units; a rarer word belongs to the unit of its ending, where its
probability is its share of the counts. The model predicts the next unit from the
units before it: their embeddings, weighted by place, add up to a query. The
query is multiplied with the output vectors of all classes, and then with those
of the units in the class. The most frequent words are classes of their own, the
others share one with words of like endings.

Training uses noise-contrastive estimation in numpy. Runs of text share their
embeddings, and words of one class their noise. Every core trains a copy
on its own documents and the copies are averaged, weighted by words; each
training document is used once. Scores are normalised over all units.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.common import map_columns, stage
from tidemark.llm.words import hashed_words

#: Ending and hash of the token that follows the last word of every text; white space is never part of a word.
END, END_HASH = ord("\n"), np.uint64(xxh3_64_intdigest(b"\n"))
SMOOTHING = 0.1
#: Words seen so often in training have a unit of their own. Endings (last two bytes) with a unit; one more has the others.
LEAST_SEEN, ENDING_UNITS = 20, 64
#: Words that are a class of their own, and the least number of other classes.
HEADS, LEAST_CLASSES = 127, 64
#: Words whose counts are sent to all tasks, and so most words with a unit of their own. The counts of all others are joined.
COMMON_WORDS = 400_000
PLACES, WIDTH = 4, 16
ROUNDS, NOISE, WORD_NOISE, BATCH, RATE = 2, 32, 32, 2048, 0.1
#: Units that are learned in a run, words of a class that share their noise, and units that are scored at once.
PIECE, GROUP, AT_ONCE = 32, 16, 256
#: Characters whose words are looked up at once.
AT_ONCE_CHARS = 1 << 20


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of the words of all texts, each text followed by its end, and the number of tokens of each text."""
    hashes, endings, counts = hashed_words(texts)
    until = np.cumsum(counts)
    return np.insert(hashes, until, END_HASH).view(np.int64), np.insert(endings, until, END), counts + 1


def portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, some AT_ONCE_CHARS characters at a time."""
    begin, held = 0, 0
    for end, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= AT_ONCE_CHARS or end == len(texts):
            yield texts[begin:end]
            begin, held = end, 0


def count_words(training: DataFrame) -> DataFrame:
    """(word, ending, n): hash, ending and count of every word, ends of texts included."""

    def start():
        def compute(batch):
            read = [tokens(texts)[:2] for texts in portions(batch["text"])]
            words, endings = map(np.concatenate, zip(*read))
            order = np.argsort(words)
            words = words[order]
            begins = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            return {"word": words[begins], "ending": endings[order[begins]].astype(np.int32),
                    "n": np.diff(begins, append=len(words))}
        return compute

    counted = map_columns(training.select("text"), start, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


class Layout:
    """The classes of the units: the first ``heads`` units are one each, the others follow in blocks of ``size``."""

    def __init__(self, heads: int, shares: np.ndarray):
        self.units, self.heads, self.shares = len(shares), heads, shares
        blocks = max(LEAST_CLASSES, ceil(self.units ** 0.5))
        self.size = ceil((self.units - heads) / blocks)
        self.classes = heads + ceil((self.units - heads) / self.size)
        self.class_shares = np.bincount(self.of(np.arange(self.units)), shares, self.classes)
        self.class_shares /= self.class_shares.sum()
        self.until = np.cumsum(shares)

    def of(self, units: np.ndarray) -> np.ndarray:
        return np.where(units < self.heads, units, self.heads + (units - self.heads) // self.size)

    def block(self, number: int) -> slice:
        begin = self.heads + (number - self.heads) * self.size
        return slice(begin, min(begin + self.size, self.units))


@dataclass
class Vocabulary:
    """Counts of the common words, the unit of every word, and what each unit's counts add up to."""

    n_tokens: int
    n_words: int
    words: np.ndarray
    counts: np.ndarray
    own_units: np.ndarray
    endings: dict[int, int]
    other: int
    grouped: np.ndarray
    unit_logs: np.ndarray
    layout: Layout

    @classmethod
    def of(cls, counted: DataFrame) -> Vocabulary:
        # Counts in steps of a sixteenth of a doubling: the words above some step are few enough.
        step = F.floor(16 * F.log2("n")).alias("step")
        least, held = 0, 0
        for row in sorted(counted.groupBy(step).agg(F.count("*").alias("words")).collect(), reverse=True):
            held += row["words"]
            if held > COMMON_WORDS:
                least = row["step"] + 1
                break
        common = counted.where(step >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
        by_ending = counted.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
        words, counts = common["word"].to_numpy(), common["n"].to_numpy()
        left = {e: [n, w] for e, n, w in zip(*(by_ending[c].to_pylist() for c in ("ending", "n", "words")))}
        n_tokens, n_words = sum(n for n, _ in left.values()), sum(w for _, w in left.values())
        own = int((counts >= LEAST_SEEN).sum())
        own_endings = common["ending"].to_pylist()[:own]
        for e, n in zip(own_endings, counts.tolist()):
            left[e][0] -= n
            left[e][1] -= 1
        ranked = sorted(left, key=lambda e: (-left[e][0], e))[:ENDING_UNITS]
        # Own words come first, then the endings and the unit of all others; behind the heads they are put in order of ending.
        heads, place = min(HEADS, own), {e: own + k for k, e in enumerate(ranked)}
        held = np.zeros((own + len(ranked) + 1, 2))
        held[:own, 0] = counts[:own]
        for e, (n, w) in left.items():
            held[place.get(e, len(held) - 1)] += n, w
        order = np.argsort(np.array([*[-1] * heads, *own_endings[heads:], *ranked, 1 << 16]), kind="stable")
        units = np.argsort(order)
        # A word with a unit of its own has that unit's whole probability.
        logs = np.log10(held[:, 0] + SMOOTHING * (held[:, 1] + 1))
        logs[:own] = 0
        shares = (held[:, 0] + 1) / (held[:, 0] + 1).sum()
        return cls(n_tokens, n_words, words, counts, units[:own], {e: int(units[k]) for e, k in place.items()},
                   int(units[-1]), order >= own, logs[order], Layout(heads, shares[order]))


class Lexicon:
    """Finds the rank of words among the common ones, -1 for others, and the unit of every word."""

    def __init__(self, vocabulary: Vocabulary):
        self.order = np.argsort(vocabulary.words)
        self.words = np.append(vocabulary.words[self.order], np.iinfo(np.int64).max)
        self.order = np.append(self.order, -1)
        self.own_units = np.append(vocabulary.own_units, -1)
        self.ending_units = np.full(1 << 16, vocabulary.other)
        self.ending_units[list(vocabulary.endings)] = list(vocabulary.endings.values())

    def find(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.words, words)
        ranks = np.where(self.words[at] == words, self.order[at], -1)
        units = self.own_units[np.minimum(ranks, len(self.own_units) - 1)]
        return ranks, np.where(units >= 0, units, self.ending_units[endings])


class Model:
    """Parameters: embeddings of context units, weights by place, output vectors of classes and units, biases last."""

    def __init__(self, layout: Layout, flat: np.ndarray | None = None):
        shapes = ((layout.units + 1, WIDTH), (PLACES, WIDTH), (layout.classes, WIDTH + 1), (layout.units, WIDTH + 1))
        ends = np.cumsum([a * b for a, b in shapes])
        self.layout, self.flat = layout, np.zeros(ends[-1], np.float32) if flat is None else flat
        self.context, self.place, self.top, self.word = (
            part.reshape(shape) for part, shape in zip(np.split(self.flat, ends[:-1]), shapes))

    @classmethod
    def initial(cls, layout: Layout) -> Model:
        """Predicts the units' shares in the corpus, whatever comes before."""
        model, random = cls(layout), np.random.default_rng(11)
        model.context[:] = random.normal(0, 0.3, model.context.shape)
        model.place[:] = 1 / PLACES
        for output, shares in ((model.top, layout.class_shares), (model.word, layout.shares)):
            output[:] = random.normal(0, 0.01, output.shape)
            output[:, WIDTH] = np.log(shares)
        return model

    def queries(self, seen: np.ndarray) -> np.ndarray:
        """What the PLACES embeddings before each place add up to, for runs of embeddings; a one for the biases comes last."""
        length = seen.shape[1] - PLACES
        query = np.ones((len(seen), length, WIDTH + 1), np.float32)
        query[..., :WIDTH] = sum(seen[:, PLACES - 1 - k:][:, :length] * self.place[k] for k in range(PLACES))
        return query

    def log10_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Normalised log10 probability of each unit of the texts."""
        run = joined(texts, self.layout.units)
        goals = run[PLACES:]
        real = np.flatnonzero(goals < self.layout.units)
        query, units = self.queries(self.context.take(run, axis=0)[None])[0].take(real, axis=0), goals[real]
        query *= np.float32(np.log2(np.e))  # powers of two are the fastest
        classes, found = self.layout.of(units), np.empty(len(units), np.float32)
        for begin in range(0, len(units), AT_ONCE):
            part = slice(begin, begin + AT_ONCE)
            found[part] = _log2_share(query[part], self.top, classes[part])
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(self.layout.heads, self.layout.classes + 1))
        for number, (begin, end) in enumerate(zip(ends, ends[1:]), self.layout.heads):
            block = self.layout.block(number)
            for first in range(begin, end, AT_ONCE):
                rows = order[first:min(first + AT_ONCE, end)]
                found[rows] += _log2_share(query.take(rows, axis=0), self.word[block], units[rows] - block.start)
        return found * np.float32(np.log10(2))


def _log2_share(query: np.ndarray, outputs: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log of the share that two to the power of each row's own score has in the row."""
    scores = query @ outputs.T
    if np.abs(query).max(axis=0) @ np.abs(outputs).max(axis=0) > 100:  # powers could leave the range of 32-bit numbers
        scores -= scores.max(axis=1)[:, None]
    chosen = scores[np.arange(len(own)), own]
    return chosen - np.log2(np.exp2(scores, out=scores) @ np.ones(len(outputs), np.float32))


class Trainer:
    """Noise-contrastive steps on one copy of the model, with rates that fall by parameter.

    Texts are learned in runs of PIECE units, which share the embeddings before
    them, and words within their class in groups, which share their noise.
    """

    def __init__(self, layout: Layout, start: np.ndarray, seed: int):
        self.layout, self.model = layout, Model(layout, start.copy())
        self.squares = Model(layout, np.full(len(start), 1e-6, np.float32))
        self.log_noise = np.log(NOISE * layout.class_shares).astype(np.float32)
        self.begins = np.arange(layout.heads, layout.units, layout.size)
        self.ends = np.minimum(self.begins + layout.size, layout.units)
        self.low = layout.until[self.begins] - layout.shares[self.begins]
        self.mass = layout.until[self.ends - 1] - self.low
        self.log_word_noise = np.zeros(layout.units, np.float32)
        self.log_word_noise[layout.heads:] = np.log(
            WORD_NOISE * layout.shares[layout.heads:] / np.repeat(self.mass, self.ends - self.begins))
        self.random = np.random.default_rng(seed)

    def learn(self, texts: list[np.ndarray]) -> None:
        """Go over the texts once, in random order."""
        run = joined(texts, self.layout.units)
        run = np.append(run, np.full(-(len(run) - PLACES) % PIECE, self.layout.units))
        pieces = np.lib.stride_tricks.sliding_window_view(run, PIECE + PLACES)[::PIECE]
        pieces = pieces[self.random.permutation(len(pieces))]
        query = self.model.queries(self.model.context.take(pieces, axis=0))
        to_query = self.within(query.reshape(-1, WIDTH + 1), pieces[:, PLACES:].ravel()).reshape(query.shape)
        for begin in range(0, len(pieces), BATCH // PIECE):
            part = slice(begin, begin + BATCH // PIECE)
            self.step(pieces[part], to_query[part])

    def step(self, pieces: np.ndarray, to_query: np.ndarray) -> None:
        """Learn the classes and what comes before them; ``to_query`` is how far the words would move each query."""
        m, units = self.model, pieces[:, PLACES:].ravel()
        seen, real = m.context.take(pieces, axis=0), units < self.layout.units
        query = m.queries(seen).reshape(-1, WIDTH + 1) * real[:, None]
        classes, n = self.layout.of(np.where(real, units, 0)), np.count_nonzero(real)
        noise = self.random.choice(self.layout.classes, NOISE, p=self.layout.class_shares)
        own, others = m.top.take(classes, axis=0), m.top.take(noise, axis=0)
        up = _sigmoid(self.log_noise[classes] - np.einsum("nw,nw->n", query, own))[:, None]
        down = -_sigmoid(query @ others.T - self.log_noise[noise])
        self.change("top", np.append(classes, noise), np.concatenate([up * query, down.T @ query]), n)
        moves = (((up * own + down @ others) * real[:, None]).reshape(to_query.shape) + to_query)[..., :WIDTH]
        to_seen, to_place = np.zeros_like(seen), np.empty_like(m.place)
        for k in range(PLACES):
            before = slice(PLACES - 1 - k, PLACES - 1 - k + PIECE)
            to_seen[:, before] += moves * m.place[k]
            to_place[k] = np.einsum("ptw,ptw->w", moves, seen[:, before])
        self.change("context", pieces.ravel(), to_seen.reshape(-1, WIDTH), n)
        self.change("place", np.arange(PLACES), to_place, n)

    def within(self, query: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Learn the words within their classes and return how far each query is to move."""
        tail = np.flatnonzero((units >= self.layout.heads) & (units < self.layout.units))
        blocks = (units[tail] - self.layout.heads) // self.layout.size
        order = np.argsort(blocks, kind="stable")
        counts = np.bincount(blocks, minlength=len(self.begins))
        groups = -(-counts // GROUP)
        place = np.arange(len(tail)) - np.repeat(np.cumsum(counts) - counts, counts)
        # A group that is not full is filled up with an empty query, which moves nothing.
        members = np.full((groups.sum(), GROUP), len(query))
        members[np.repeat(np.cumsum(groups) - groups, counts) + place // GROUP, place % GROUP] = tail[order]
        blocks = np.repeat(np.arange(len(groups)), groups)
        drawn = np.searchsorted(self.layout.until, self.low[blocks, None]
                                + self.mass[blocks, None] * self.random.random((len(blocks), WORD_NOISE)))
        drawn = np.clip(drawn, self.begins[blocks, None], self.ends[blocks, None] - 1)
        mixed = self.random.permutation(len(members))
        members, drawn = members[mixed], drawn[mixed]
        query, units = np.append(query, np.zeros((1, WIDTH + 1), np.float32), axis=0), np.append(units, self.layout.units - 1)
        to_query, word = np.zeros_like(query), self.model.word
        for begin in range(0, len(members), BATCH // 4 // GROUP):
            rows, noise = members[begin:begin + BATCH // 4 // GROUP], drawn[begin:begin + BATCH // 4 // GROUP]
            goals, asked = units[rows], query.take(rows, axis=0)
            own, others = word.take(goals, axis=0), word.take(noise, axis=0)
            up = _sigmoid(self.log_word_noise[goals] - np.einsum("gnw,gnw->gn", asked, own))[..., None]
            down = -_sigmoid(asked @ others.transpose(0, 2, 1) - self.log_word_noise[noise][:, None])
            to_query[rows] = up * own + down @ others
            self.change("word", np.append(goals, noise), np.concatenate(
                [(up * asked).reshape(-1, WIDTH + 1), (down.transpose(0, 2, 1) @ asked).reshape(-1, WIDTH + 1)]), BATCH // 4)
        return to_query[:-1]

    def change(self, name: str, rows: np.ndarray, steps: np.ndarray, n: int) -> None:
        """Move the rows of a parameter by the sums of their steps; only these rows are touched."""
        order = np.argsort(rows)
        rows = rows[order]
        begins = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        counts = np.diff(begins, append=len(rows))
        used, sums = rows[begins], steps.take(order[begins], axis=0)
        if len(several := np.flatnonzero(counts > 1)):  # most rows have one step, which needs no adding up
            held = counts[several]
            sums[several] = np.add.reduceat(steps.take(order[np.repeat(counts > 1, counts)], axis=0), np.cumsum(held) - held, axis=0)
        sums /= n
        squares, parameter = getattr(self.squares, name), getattr(self.model, name)
        total = squares.take(used, axis=0) + sums * sums
        squares[used] = total
        parameter[used] = parameter.take(used, axis=0) + RATE * sums / np.sqrt(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def joined(texts: list[np.ndarray], units: int) -> np.ndarray:
    """The units of all texts in one array; PLACES times ``units``, which is no unit, stands before each."""
    pad = np.full(PLACES, units, np.int64)
    return np.concatenate([part for text in texts for part in (pad, text)])


PARTS = ("context", "place", "top", "word")
VALUES = [f"v{k}" for k in range(WIDTH + 1)]


def changed_rows(model: Model, given: Model, seen: int) -> Iterator[pa.RecordBatch]:
    """(part, row, seen, v0 ...): every embedding that training has changed, one row each."""
    for number, part in enumerate(PARTS):
        new = getattr(model, part)
        rows = np.flatnonzero((new != getattr(given, part)).any(axis=1))
        columns = [*new[rows].T, *np.zeros((len(VALUES) - new.shape[1], len(rows)), np.float32)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(rows), number, np.int32)), pa.array(rows.astype(np.int32)),
             pa.array(np.full(len(rows), float(seen))), *(pa.array(np.ascontiguousarray(c)) for c in columns)],
            ["part", "row", "seen", *VALUES])


def train(training: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Average each embedding over the copies that changed it; each round goes over another part of the documents.

    There is one copy for each core, however many splits the documents have, so what is averaged does not grow with them.
    """
    context, layout = training.sparkSession.sparkContext, vocabulary.layout
    # Pickled with its class: plain broadcasts name the class, which executors may not have installed.
    shared, flat = context.broadcast(cloudpickle.dumps(vocabulary)), Model.initial(layout).flat
    for number in range(ROUNDS):
        given = context.broadcast(flat)

        def run(batches, given=given, number=number):
            vocabulary = cloudpickle.loads(shared.value)
            lexicon, seen, waiting, held = Lexicon(vocabulary), 0, 0, []
            trainer = Trainer(vocabulary.layout, given.value, number)

            for batch in batches:
                for texts in portions(batch.column("text").to_pylist()):
                    words, endings, counts = tokens(texts)
                    seen += len(words)
                    for units in np.split(lexicon.find(words, endings)[1], np.cumsum(counts)[:-1]):
                        held.append(units)
                        waiting += len(units)
                        if waiting >= 8 * BATCH:
                            trainer.learn(held)
                            held, waiting = [], 0
            if held:
                trainer.learn(held)
            yield from changed_rows(trainer.model, Model(vocabulary.layout, given.value), seen)

        part = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).select("text")
        means = (part.coalesce(context.defaultParallelism).mapInArrow(run, "part int, row int, seen double, " + ", ".join(f"{v} float" for v in VALUES))
                 .groupBy("part", "row").agg(*[(F.sum(F.col(v) * F.col("seen")) / F.sum("seen")).cast("float").alias(v) for v in VALUES])
                 .toArrow())
        model = Model(layout, flat.copy())
        parts, rows = means["part"].to_numpy(), means["row"].to_numpy()
        values = np.column_stack([means[v].to_numpy() for v in VALUES])
        for place, name in enumerate(PARTS):
            own, parameter = parts == place, getattr(model, name)
            parameter[rows[own]] = values[own, :parameter.shape[1]]
        flat = model.flat
    return flat


def score_common(docs: DataFrame, vocabulary: Vocabulary, flat: np.ndarray) -> DataFrame:
    """What a task can tell of each text by itself, and ``rare``, the words whose counts it lacks."""
    context = docs.sparkSession.sparkContext
    shared, given = context.broadcast(cloudpickle.dumps(vocabulary)), context.broadcast(flat)

    def start():
        vocabulary = cloudpickle.loads(shared.value)
        lexicon, model = Lexicon(vocabulary), Model(vocabulary.layout, given.value)
        logs = np.append(np.log10(vocabulary.counts + SMOOTHING), 0.0)  # the last is for rank -1

        def compute(batch):
            out = {name: [] for name in ("n_tokens", "n_common", "base_log", "model_log", "rare")}
            for texts in portions(batch["text"]):
                words, endings, counts = tokens(texts)
                ranks, units = lexicon.find(words, endings)
                ends = np.cumsum(counts)
                begins, is_rare = ends - counts, ranks < 0
                within = np.where(vocabulary.grouped[units], logs[ranks], 0) - vocabulary.unit_logs[units]
                found = model.log10_probabilities(np.split(units, ends[:-1])) + within
                out["n_tokens"] += counts.tolist()
                out["n_common"] += np.add.reduceat(~is_rare, begins, dtype=np.int64).tolist()
                out["base_log"] += np.add.reduceat(logs[ranks], begins).tolist()
                out["model_log"] += np.add.reduceat(found, begins).tolist()
                out["rare"] += np.split(words[is_rare], np.cumsum(np.add.reduceat(is_rare, begins, dtype=np.int64))[:-1])
            return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], **out}
        return compute

    return map_columns(docs.select("doc_id", "held_out", "text"), start,
                       "doc_id long, held_out boolean, n_tokens long, n_common long, base_log double, "
                       "model_log double, rare array<long>")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text under the model and under word counts.

    A tenth of the documents, by a checksum of their id, is held out: the model
    and the counts learn from the others only; documents without an id are
    learned from. A text is its lower-cased words and one end, so a null or
    empty text has one token. Returns doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (smoothed word counts)
    and score (the model) for every row.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    training = docs.where(~F.col("held_out"))
    counted = stage(count_words(training), "word-counts")
    vocabulary = Vocabulary.of(counted)
    scored = stage(score_common(docs, vocabulary, train(training, vocabulary))
                   .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(counted.select("word", "n").hint("shuffle_hash"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log")))
    all_log = float(np.log10(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_log") + rare_log - F.col("n_tokens") * all_log).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"))
