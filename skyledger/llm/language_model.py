"""Score documents with a gated recurrent language model.

The network reads a document word by word. It predicts the next word in two steps, first
its class, then the word within the class, so that a prediction costs two small softmaxes
instead of one over all words. It is trained by truncated backpropagation: gradients stop
at the edge of a window, while the state is carried on. Scoring carries the state through
all windows of a document, whatever its length.

The network reads every training document once an epoch. Each block of documents trains a copy
on its own texts, and the copies' weights are averaged by their numbers of words before the next
epoch. The network knows the most frequent words of all training documents. The others share one
output, whose probability is divided among them by their counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.blocks import answers_for, ask, blocked, packed, unpacked
from skyledger.llm.packed import pieces, word_hashes
from skyledger.llm.staging import staged

WORDS = 2_046  # words that the network knows
UNITS = 16
WINDOW = 16  # words between truncations in training
STREAMS = 512  # texts read side by side in training, at most
STREAM_WINDOWS = 300  # windows that a stream has at least, beyond the first 64 streams
EPOCHS = 3
RATE = 0.01
LOG_2 = np.float32(np.log(2))
ROWS = 512  # rows of weights changed at once, for the same reason as TILES
TILE = 64  # predictions of one class that are worked on together
TILES = 32  # tiles worked on at once, so that they stay in the processor's cache


def _lowered(weights: np.ndarray) -> bool:
    """Lower the biases, last in each row, so that no state within -1 to 1 gives odds above 0.

    True if for every state one of the odds also stays above -40, so that none has to be shifted.
    """
    reach = np.abs(weights[..., :-1]).sum(axis=-1)
    top = (weights[..., -1] + reach).max(axis=-1, keepdims=True)
    least = (weights[..., -1] - reach).max(axis=-1, keepdims=True)
    weights[..., -1] -= top
    return bool((top - least).max() < 40)


class RecurrentModel:
    """Gated recurrent units with a class-factored softmax.

    Outputs are the known words by falling frequency, then `rare` and `end`; the input before
    a text's first word is `end`, with a state of zeros.
    """

    def __init__(self, counts: np.ndarray, units: int = UNITS, seed: int = 3):
        n = len(counts)
        self.end, self.rare = n - 1, n - 2
        self.order = np.argsort(-counts, kind="stable")
        self.members = max(1, int(np.ceil(np.sqrt(n))))
        self.classes = -(-n // self.members)
        place = np.empty(n, np.int64)
        place[self.order] = np.arange(n)
        self.class_of, self.member_of = place // self.members, place % self.members
        share = np.full(self.classes * self.members, 1e-30)
        share[:n] = (counts[self.order] + 0.5) / (counts.sum() + 0.5 * n)
        share = share.reshape(self.classes, self.members)
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "inputs": small(n, 3 * units), "state": small(units, 3 * units),
            "class": small(units, self.classes), "class_bias": np.log(share.sum(axis=1)).astype(np.float32),
            "member": small(self.classes, units, self.members),
            "member_bias": np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32),
        }
        self.units = units

    def step(self, h: np.ndarray, words: np.ndarray):
        """The states after reading one more word, and the values that their gradient needs.

        States are (units, texts), so that every operation runs along the texts.
        """
        u, s = self.units, self.weights["state"].T @ h
        x = np.ascontiguousarray(self.weights["inputs"].take(words, axis=0).T)
        gates, new = x[:2 * u], x[2 * u:]  # worked on in place, as this takes most of a step's time
        gates += s[:2 * u]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        z, r = gates[:u], gates[u:]
        new += r * s[2 * u:]
        np.tanh(new, out=new)
        after = h - new
        after *= z
        after += new
        return after, (h, z, r, new, s[2 * u:])

    def predict(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None):
        """Natural log probability of each target; with `gradients`, also the states' gradient.

        States are (targets, units) here. They are dealt into tiles of one class each, and many
        tiles are worked on at once. Places that a class leaves free hold zeros.
        """
        w, u, n = self.weights, self.units, len(targets)
        classes = self.class_of[targets].astype(np.int16)
        order = np.argsort(classes, kind="stable")
        sizes = np.bincount(classes, minlength=self.classes)
        tiles = -(-sizes // TILE)
        tile_class = np.repeat(np.arange(self.classes), tiles)
        shift = (np.cumsum(tiles) - tiles) * TILE - (np.cumsum(sizes) - sizes)
        place = np.empty(n, np.int64)
        place[order] = np.arange(n) + np.repeat(shift, sizes)
        source = np.full(len(tile_class) * TILE, n)
        source[place] = np.arange(n)
        with_bias = np.zeros((n + 1, u + 1), states.dtype)
        with_bias[:n, :u], with_bias[:n, u] = states, 1
        # Odds of the classes and, below them, of the words in the tile's class, so that both softmaxes share each operation.
        split = self.classes
        members = np.append(self.member_of[targets], 0).take(source).reshape(-1, TILE)
        chosen = np.stack(np.broadcast_arrays(tile_class[:, None], split + members))
        by_class = np.vstack([w["class"], w["class_bias"]]).T
        by_member = np.concatenate([w["member"], w["member_bias"][:, None]], axis=1).transpose(0, 2, 1)
        steady = _lowered(by_class) & _lowered(by_member)
        weights = np.empty((split, split + self.members, u + 1), states.dtype)
        weights[:, :split], weights[:, split:] = by_class, by_member
        weights /= LOG_2  # powers of 2 take half the time of those of e
        halves = np.zeros((2, split + self.members), states.dtype)
        halves[0, :split] = halves[1, split:] = 1
        space = np.empty(TILES * halves.shape[1] * TILE, states.dtype)
        logs = np.empty((len(tile_class), TILE), states.dtype)
        if gradients is not None:
            of_class, of_member = np.zeros_like(by_class), np.empty((len(tile_class), self.members, u + 1), states.dtype)
            back = np.empty((*logs.shape, u), states.dtype)

        for start in range(0, len(tile_class), TILES):
            part = slice(start, start + TILES)
            own = with_bias.take(source[start * TILE:(start + TILES) * TILE], axis=0).reshape(-1, TILE, u + 1)
            own = np.ascontiguousarray(own.transpose(0, 2, 1))
            used = weights.take(tile_class[part], axis=0)
            shape = len(own), halves.shape[1], TILE
            odds = np.matmul(used, own, out=space[:np.prod(shape)].reshape(shape))
            if not steady:
                odds[:, :split] -= odds[:, :split].max(axis=1, keepdims=True)
                odds[:, split:] -= odds[:, split:].max(axis=1, keepdims=True)
            at = (np.arange(len(own))[:, None] * shape[1] + chosen[:, part]) * TILE + np.arange(TILE)
            found = odds.reshape(-1).take(at).sum(axis=0)
            np.exp2(odds, out=odds)
            totals = halves @ odds
            logs[part] = (found - np.log2(totals).sum(axis=1)) * LOG_2
            if gradients is not None:
                odds.reshape(-1)[at] -= totals.transpose(1, 0, 2)
                for_class, for_member = (1 / totals).transpose(1, 0, 2)[:, :, None]
                of_class += (odds[:, :split] @ (own * for_class).transpose(0, 2, 1)).sum(axis=0)
                np.matmul(odds[:, split:], (own * for_member).transpose(0, 2, 1), out=of_member[part])
                turned = used[..., :u].transpose(0, 2, 1) * LOG_2
                both = turned[..., :split] @ odds[:, :split]
                both *= for_class
                both += turned[..., split:] @ odds[:, split:] * for_member
                back[part] = both.transpose(0, 2, 1)
        logs = logs.reshape(-1).take(place)
        if gradients is None:
            return logs, None
        belongs = (np.arange(split)[:, None] == tile_class).astype(states.dtype)
        of_member = (belongs @ of_member.reshape(len(tile_class), -1)).reshape(by_member.shape)
        gradients["class"], gradients["class_bias"] = of_class[:, :u].T, of_class[:, u]
        gradients["member"], gradients["member_bias"] = of_member[..., :u].transpose(0, 2, 1), of_member[..., u]
        return logs, back.reshape(-1, u).take(place, axis=0)

    def window_gradients(self, h: np.ndarray, inputs: np.ndarray, targets: np.ndarray):
        """Loss, gradients and last state of one window; `inputs` and `targets` are (steps, streams)."""
        u, kept, h = self.units, [], np.ascontiguousarray(h.T)
        goes_on = (inputs != self.end).astype(h.dtype)
        states = np.empty((*inputs.shape, u), h.dtype)
        for t, words in enumerate(inputs):
            h, values = self.step(h * goes_on[t], words)
            kept.append(values)
            states[t] = h.T
        gradients: dict[str, np.ndarray] = {}
        logs, back = self.predict(states.reshape(-1, u), targets.reshape(-1), gradients)
        back = back.reshape(states.shape)
        half = -(-3 * u // 2)  # complex numbers hold two gradients each, so that half as many sums by word are needed
        read = np.zeros((half, *inputs.shape), np.result_type(h.dtype, np.complex64))
        d_read, d_state, later = np.empty((3 * u, h.shape[1]), h.dtype), np.empty((3 * u, h.shape[1]), h.dtype), np.zeros_like(h)
        gradients["state"] = np.zeros_like(self.weights["state"])
        for t in reversed(range(len(inputs))):
            before, z, r, new, s = kept[t]
            d = np.ascontiguousarray(back[t].T) + later
            d_mixed = d * (1 - z)
            d_new = d_mixed * (1 - new * new)
            d_state[:u] = d_mixed * (before - new) * z
            d_state[2 * u:] = d_new * r
            d_state[u:2 * u] = d_state[2 * u:] * s * (1 - r)
            d_read[:2 * u], d_read[2 * u:] = d_state[:2 * u], d_new
            read.real[:, t], read.imag[:3 * u - half, t] = d_read[:half], d_read[half:]
            gradients["state"] += before @ d_state.T
            later = (d * z + self.weights["state"] @ d_state) * goes_on[t]
        words, by_word = inputs.reshape(-1), np.zeros((half, len(self.weights["inputs"])), read.dtype)
        for own, x in zip(by_word, read.reshape(half, -1)):
            np.add.at(own, words, x)
        gradients["inputs"] = np.concatenate([by_word.real, by_word.imag[:3 * u - half]]).T.copy()
        return -logs.sum(), gradients, h.T

    def train(self, words: np.ndarray, epoch: int = 0, epochs: int = EPOCHS, streams: int = STREAMS) -> None:
        """Read a sequence of texts that each close with `end` once, as number `epoch` of `epochs` readings.

        More streams take less time a word but leave fewer updates, so their number follows the words.
        """
        streams = max(1, min(streams, len(words) // (4 * WINDOW), max(64, len(words) // (STREAM_WINDOWS * WINDOW))))
        length = -(-len(words) // streams)  # the last stream is filled up with `end`
        words = np.append(words, np.full(streams * length - len(words), self.end))
        targets = words.reshape(streams, length).T
        inputs = np.concatenate([np.full((1, streams), self.end), targets[:-1]])
        steps = -(-length // WINDOW)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        h = np.zeros((streams, self.units), np.float32)
        for step in range(1, steps + 1):
            t = (step - 1) * WINDOW
            _, gradients, h = self.window_gradients(h, inputs[t:t + WINDOW], targets[t:t + WINDOW])
            done = (epoch * steps + step - 1) / (epochs * steps)
            rate = RATE * (1 - done) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, g in gradients.items():
                for part in range(0, len(g), ROWS):
                    part = slice(part, part + ROWS)
                    self.adapt(self.weights[k][part], g[part], first[k][part], second[k][part], rate, streams * WINDOW)

    @staticmethod
    def adapt(weights: np.ndarray, g: np.ndarray, first: np.ndarray, second: np.ndarray, rate: float, n: int) -> None:
        """Change weights in place by Adam's rule, for gradients summed over n words.

        The moments are kept as plain decaying sums; their constant factors are in the two last steps.
        """
        first *= 0.9
        first += g
        second *= 0.999
        change = g * g
        second += change
        np.sqrt(second, out=change)
        change += np.float32(1e-7 * n / np.sqrt(0.001))
        np.divide(first, change, out=change)
        change *= np.float32(rate * 0.1 / np.sqrt(0.001))
        weights -= change

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        """Take over weights given as by `flat`."""
        parts = np.split(flat.astype(np.float32), np.cumsum([w.size for w in self.weights.values()])[:-1])
        self.weights = {k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), parts)}

    def score(self, words: np.ndarray, rows: np.ndarray, most: int = 1 << 16) -> np.ndarray:
        """Natural log probability of each word; text i holds words rows[i] to rows[i + 1].

        All texts are read side by side, the longest first, so the ones still being read
        are always the head of the list. A window ends when `most` states wait for their prediction.
        """
        lengths = np.diff(rows)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = rows[:-1][order], lengths[order]
        logs = np.zeros(len(words))
        h = np.zeros((self.units, len(order)), np.float32)
        reading = np.full(len(order), self.end)
        states, places, waiting = [], [], 0
        active = len(order)
        for t in range(int(lengths[0]) if len(lengths) else 0):
            while lengths[active - 1] <= t:
                active -= 1
            h, _ = self.step(h[:, :active], reading[:active])
            at = starts[:active] + t
            reading = words[at]
            states.append(h.T)
            places.append(at)
            waiting += active
            if waiting >= most or t + 1 == lengths[0]:
                at = np.concatenate(places)
                logs[at] = self.predict(np.concatenate(states), words[at])[0]
                states, places, waiting = [], [], 0
        return logs


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block and each text's number of words."""
    words, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in pieces(table.to_batches()):
        found, rows = word_hashes(data, offsets)
        words.append(found)
        lengths.append(np.diff(rows))
    return np.concatenate(words), np.concatenate(lengths)


def _with_ends(words: np.ndarray, lengths: np.ndarray, end) -> tuple[np.ndarray, np.ndarray]:
    """Words with `end` after each text, and where each text starts, with the end last."""
    return np.insert(words, np.cumsum(lengths), end), np.concatenate(([0], np.cumsum(lengths + 1)))


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Number of each word in the sorted vocabulary, or the number of `rare`."""
    at = pd.Index(vocabulary).get_indexer(hashes)
    at[at < 0] = len(vocabulary)
    return at


def _vocabulary(answered: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words of all training documents, sorted by hash, and their counts."""
    tops = [np.frombuffer(r["top"], np.int64).reshape(2, -1) for r in answered.where("length(top) > 0").select("top").collect()]
    names, counts = np.concatenate([np.zeros((2, 0), np.int64), *tops], axis=1)
    names, counts = names[counts > 0].view(np.uint64), counts[counts > 0]
    most = np.lexsort((names, -counts))[:WORDS]
    most = most[np.argsort(names[most])]
    return names[most], counts[most]


def _train(spark: SparkSession, texts: DataFrame, blocks: int, vocabulary: np.ndarray, model: RecurrentModel) -> None:
    """Train on all training documents of the packed blocks, with the weights averaged after each epoch."""

    def numbered(table: pa.Table) -> pa.Table:
        own = unpacked(table)
        hashes, lengths = _words(own.filter(own.column("training")))
        words, _ = _with_ends(_known(hashes, vocabulary), lengths, model.end)
        return pa.table([table.column("block")[:1], pa.array([words.astype(np.int16).tobytes()], pa.binary())], ["block", "words"])

    words = staged(spark, texts.groupBy("block").applyInArrow(numbered, "block int, words binary"), "training-words")
    groups = int(np.ceil(np.sqrt(blocks)))  # sums are taken in two steps, so the driver gets few of them

    def summed(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        counts = table.column("n").to_pylist()
        total = sum(n * np.frombuffer(w.as_buffer(), np.float32).astype(np.float64) for n, w in zip(counts, table.column("weights")))
        return pa.table([table.column("part")[:1], pa.array([sum(counts)], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["part", "n", "total"])

    for epoch in range(EPOCHS):
        start = model.flat()

        def train(batches):
            for batch in batches:
                for block, own in zip(batch.column("block").to_pylist(), batch.column("words")):
                    own = np.frombuffer(own.as_buffer(), np.int16).astype(np.int64)
                    if len(own):
                        model.load(start)
                        model.train(own, epoch)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([block % groups], pa.int32()), pa.array([block], pa.int32()), pa.array([len(own)], pa.int64()), pa.array([model.flat().tobytes()], pa.binary())],
                            ["part", "block", "n", "weights"])

        trained = words.mapInArrow(train, "part int, block int, n long, weights binary")
        sums = sorted(trained.groupBy("part").applyInArrow(summed, "part int, n long, total binary").collect(), key=lambda r: r["part"])
        if sums:
            model.load(sum(np.frombuffer(r["total"], np.float64) for r in sums) / sum(r["n"] for r in sums))


def score_documents(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Per document of (doc_id, text) its log10 probability, next to that by word counts alone.

    Documents for which `training` is true give the counts and train the network. Words are
    runs of non-space characters in lower case (A-Z), followed by one end, which counts as a
    token. Null and empty texts are just that end. Ids are whole numbers; repeated ids are
    scored row by row; extra columns are ignored; an empty table gives an empty result.
    """
    texts, buckets = blocked(docs, training.alias("training"))
    ends = docs.where(training).count()
    texts = packed(texts)

    def question(table: pa.Table):
        hashes, lengths = _words(table)
        number, names = pd.factorize(hashes, sort=True)
        counted = np.repeat(table.column("training").to_numpy().astype(bool), lengths)
        return names, np.bincount(number[counted], minlength=len(names)).astype(np.int64)

    # Words are dealt evenly by hash: no bucket holds nearly four times its share of the most frequent ones and 64 more.
    answered = staged(spark, ask(texts, buckets, question, np.add, 4 * WORDS // buckets + 64), "word-counts")
    facts = answered.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct")]).first()
    vocabulary, frequent = _vocabulary(answered)
    model = RecurrentModel(np.append(frequent, [facts[0] - frequent.sum(), ends]).astype(float))
    _train(spark, texts, buckets, vocabulary, model)
    tokens, distinct = facts[0] + ends, facts[1] + (ends > 0)
    mass = tokens + 0.5 * (distinct + 1)
    rare_mass = mass - (frequent.sum() + 0.5 * len(vocabulary)) - (ends + 0.5)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = unpacked(table)
        hashes, lengths = _words(table)
        number, names = pd.factorize(hashes, sort=True)
        counts = answers_for(names, answers, buckets)
        known = _known(names, vocabulary)
        base = np.log10((counts + 0.5) / mass)
        rare = np.where(known == len(vocabulary), np.log10((counts + 0.5) / max(rare_mass, 0.5)), 0.0)
        per_text = lambda x: np.add.reduceat(np.append(x, 0.0), rows[:-1])
        words, rows = _with_ends(known[number], lengths, model.end)
        spread = lambda values, end: _with_ends(values[number], lengths, end)[0]
        logs = model.score(words, rows) / np.log(10) + spread(rare, 0.0)
        return pa.table([
            table.column("doc_id"), pa.array(lengths + 1, pa.int64()),
            pa.array(per_text(spread((counts > 0).astype(float), float(ends > 0))).astype(np.int64)),
            pa.array([tokens] * len(lengths), pa.int64()),
            pa.array(per_text(spread(base, np.log10((ends + 0.5) / mass)))), pa.array(per_text(logs)),
        ], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return texts.groupBy("block").cogroup(answered.select("block", "bucket", "answers").groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
