"""Log probabilities of texts under a causal self-attention model of subwords.

A word's probability has two factors.  The first is the chance that it begins with its
first subword, given the subwords before it: one layer of causal self-attention,
trained in numpy by all tasks on their own texts with weights averaged between rounds, on top of corpus counts of which subword begins a word after
which other.  The second is the word's frequency in the corpus among the words whose
first subword is of the same class.  Frequent subwords are classes of their own, the
others share classes of similar frequency.  A word begins with another subword after a
space than at the start of a text or line, so both factors are taken separately for
words with and without a space; either way the probabilities of all words, the end of the text
and, in each class, one word not seen before add up to 1.  Texts are scored in overlapping windows, so each
word is scored once and sees at least ``CONTEXT`` subwords before it where the
text has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.packing import END
from tagwise.llm.subwords import SLICE_BYTES, subwords, unload, vocabulary_file
from tagwise.llm.tables import read_table, saved
from tagwise.llm.words import LOWER_VALUES, WORD_BYTES, hash_runs, mix, runs, texts_of, word_hashes

#: Classes of subwords, and how many of them hold a single one.
CLASSES, SINGLE = 128, 96
#: Subwords scored per window, and subwords before them that they can see.
SCORED, CONTEXT = 32, 32
#: Numbers per subword in the attention layer.
WIDTH = 16
#: Rounds in which the attention weights are trained, each on its share of all texts, and windows per step.
ROUNDS, BATCH = 4, 64
#: Steps that a small corpus is repeated for, and how often at most.
STEPS, REPEATS = 250, 20
#: Most frequent words whose counts every task holds; counts of the others are joined.
FREQUENT = 200_000

#: Bytes of texts whose words are hashed together while texts are scored; hashing takes some 50 times as much memory.
SCORED_BYTES = 1 << 20

#: Stands for the end of a text among the hashes of its words.
_TEXT_END = mix(np.array([3], np.uint64))


def _encoded(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords(vocabulary)
        for batch in batches:
            done = 0
            for rows, data, offsets in texts_of(iter([batch]), most=SLICE_BYTES):
                ids, bounds = encoder.encode(data, offsets)
                ids = ids.astype(np.uint16)
                kept = [np.append(ids[a:b], np.uint16(END)).tobytes() for a, b in zip(bounds, bounds[1:])]
                part = batch.slice(done, len(rows))
                done += len(rows)
                yield pa.record_batch([*part.columns, pa.array(kept, pa.binary())], names=[*part.schema.names, "ids"])
    return run


def _counted_words(vocabulary: str):
    """Count words.

    ``first`` holds the id of each word's first subword without a space before it and, from bit 16 on, with one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords(vocabulary)
        encoder.forget()

        def none():
            return _TEXT_END, np.zeros(1, np.int64), np.array([END | END << 16])
        words, counts, firsts = none()
        for rows, data, offsets in texts_of(batches, most=SLICE_BYTES):
            starts, ends = runs(WORD_BYTES[data], offsets)
            found, at, n = np.unique(hash_runs(LOWER_VALUES[data], starts, ends), return_index=True, return_counts=True)
            place = np.searchsorted(words, found)
            known = words[np.minimum(place, len(words) - 1)] == found
            counts[place[known]] += n[known]
            counts[words == _TEXT_END] += len(rows)
            if not known.all():
                begin, sizes = starts[at[~known]], (ends - starts)[at[~known]]
                upto = np.cumsum(sizes) - sizes
                listed = np.insert(data[np.repeat(begin - upto, sizes) + np.arange(sizes.sum())], upto, 10).tobytes()
                first = encoder.first_ids(listed).astype(np.int64) | encoder.first_ids(listed, b" ").astype(np.int64) << 16
                words, counts, firsts = (np.insert(old, place[~known], new) for old, new in (
                    (words, found[~known]), (counts, n[~known]), (firsts, first)))
            if len(words) > 2_000_000:
                yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(counts), "first": pa.array(firsts)})
                words, counts, firsts = none()
        yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(counts), "first": pa.array(firsts)})
    return run


def _tally(bins: int, of=lambda ids: ids):
    """Count the numbers that ``of`` makes of each text's ids, over a whole partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(bins, np.int64)
        for batch in batches:
            found: list[np.ndarray] = []
            for ids in batch.column("ids"):
                found.append(of(np.frombuffer(ids.as_buffer(), np.uint16)))
                if len(found) == 256:
                    total += np.bincount(np.concatenate(found), minlength=bins)
                    found = []
            if found:
                total += np.bincount(np.concatenate(found), minlength=bins)
        keys = np.flatnonzero(total)
        yield pa.record_batch({"key": pa.array(keys), "n": pa.array(total[keys])})
    return run


def _summed(partial: DataFrame, bins: int) -> np.ndarray:
    out = np.zeros(bins, np.int64)
    for row in partial.groupBy("key").agg(F.sum("n").alias("n")).collect():
        out[row.key] = row.n
    return out


def _classes(counts: np.ndarray) -> np.ndarray:
    """Class of every subword by its count."""
    order = np.argsort(-counts, kind="stable")
    kinds = np.arange(len(order))
    rest = np.cumsum(counts[order][SINGLE:] + 0.5)
    kinds[SINGLE:] = SINGLE + np.minimum(rest / rest[-1] * (CLASSES - SINGLE), CLASSES - SINGLE - 1).astype(int)
    kind = np.zeros(len(order), np.int64)
    kind[order] = kinds
    return kind


def _word_shares(masses: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Log of the share of all words, by frequency, that begin with each class: without a space before them, and with one.

    ``masses`` has twice the smoothed frequency of the words with each first subword.  One word not
    seen before counts in every class.
    """
    sums = np.array([np.bincount(kind, mass, CLASSES) for mass in masses.reshape(2, -1)])
    return np.log((sums + 1) / (masses.sum() / 2 + 1))


def _word_begins(ids: np.ndarray, blank: np.ndarray, spaced: np.ndarray) -> np.ndarray:
    """Which subwords of a text begin a word or end the text."""
    begins = spaced[ids]
    begins[1:] |= blank[ids[:-1]]
    begins &= ~blank[ids]
    begins[[0, -1]] = [len(ids) == 1 or not blank[ids[0]], True]
    return begins


def _fits(kind: np.ndarray, blank: np.ndarray, spaced: np.ndarray) -> np.ndarray:
    """Which classes hold subwords that begin words without a space before them, and with one; texts can end after either."""
    fits = np.zeros((CLASSES, 2), bool)
    ids = np.flatnonzero(~blank)
    fits[kind[ids], spaced[ids].astype(int)] = True
    fits[kind[END]] = True
    return fits


class Attention:
    """One layer of causal self-attention that adds to the log counts of what follows a class."""

    def __init__(self, followers: np.ndarray, fits: np.ndarray):
        """``fits`` has a column each for words without and with a space before them: which classes can begin them."""
        draw = np.random.default_rng(1)
        share = (followers.sum(axis=0) + 0.5) / (followers.sum() + 0.5 * CLASSES)
        self.fits = fits.astype(np.float32)
        self.follow = np.log((followers + 20 * share) / (followers.sum(axis=1, keepdims=True) + 20)).astype(np.float32)
        scale = {"embed": (CLASSES, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH)}
        self.weights = {name: draw.normal(0, WIDTH ** -0.5, shape).astype(np.float32) for name, shape in scale.items()}
        self.weights |= {"out": np.zeros((WIDTH, CLASSES), np.float32), "distance": np.zeros(SCORED + CONTEXT, np.float32)}
        self.rooms: dict[str, np.ndarray] = {}

    def room(self, name: str, *shape: int) -> np.ndarray:
        """Memory for a large intermediate result, used again by the next call; asking the system for it each time is slow."""
        size = int(np.prod(shape))
        if name not in self.rooms or self.rooms[name].size < size:
            self.rooms[name] = np.empty(size, np.float32)
        return self.rooms[name][:size].reshape(shape)

    def rows(self, name: str, table: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of ``table``; -1 is the last."""
        return table.take(at, axis=0, out=self.room(name, *at.shape, table.shape[1]), mode="wrap")

    def across(self, name: str, values: np.ndarray) -> np.ndarray:
        """``values`` with its last two axes exchanged."""
        out = self.room(name, len(values), values.shape[2], values.shape[1])
        out[:] = values.transpose(0, 2, 1)
        return out

    def load(self, values: np.ndarray) -> None:
        """Set all weights from one row of numbers."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        self.weights = {name: part.reshape(w.shape).astype(np.float32)
                        for (name, w), part in zip(self.weights.items(), np.split(values, ends[:-1]))}

    def by_class(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, key and value of every class; the last key and value stand for padding.

        Two more numbers in queries and keys keep every weight at 1 or less and leave padding out;
        one more in values adds up the weights.
        """
        w = self.weights
        query, key, value = (w["embed"] @ w[name] for name in ("query", "key", "value"))
        query *= np.float32(WIDTH ** -0.5)
        most = (query @ key.T).max(axis=1, keepdims=True) + w["distance"].max()
        one = np.ones_like(most)
        padding = np.zeros((1, WIDTH + 2), np.float32)
        padding[0, -1] = -1e9
        return (np.hstack([query, -most, one]), np.vstack([np.hstack([key, one, 0 * one]), padding]),
                np.vstack([np.hstack([value, one]), padding[:, :-1]]))

    def forward(self, kinds: np.ndarray, scored: int, wanted: np.ndarray, tables: tuple) -> tuple:
        """Logits of the class after the ``wanted`` ones of each window's last ``scored`` places; -1 pads the front.

        Results hold until the next call.
        """
        length, last = kinds.shape[1], kinds[:, -scored:]
        query, key, value = (self.rows(*each) for each in zip(("query", "key", "value"), tables, (last, kinds, kinds)))
        distance = np.arange(length - scored, length)[:, None] - np.arange(length)
        attention = np.matmul(query, self.across("keys across", key), out=self.room("attention", *last.shape, length))
        attention += np.where(distance < 0, np.float32(-1e9), self.weights["distance"][np.maximum(distance, 0)])
        np.exp(attention, out=attention)
        mixed = np.matmul(attention, value, out=self.room("mixed", *last.shape, WIDTH + 1))[wanted]
        mixed = mixed[:, :-1] / (mixed[:, -1:] + np.float32(1e-30))
        logits = np.matmul(mixed, self.weights["out"], out=self.room("logits", len(mixed), CLASSES))
        logits += self.rows("by class", self.follow, last[wanted])
        return logits, (query[..., :WIDTH], key[..., :WIDTH], value[..., :WIDTH], distance, attention, mixed)

    def gradients(self, kinds: np.ndarray, begins: np.ndarray, spaced: np.ndarray) -> dict:
        """Gradients of the mean loss of predicting the classes that begin words from those before them; -1 pads the front."""
        w, inputs, wanted = self.weights, kinds[:, :-1], begins[:, 1:]
        targets = kinds[:, 1:][wanted]
        logits, (query, key, value, distance, attention, mixed) = self.forward(inputs, inputs.shape[1], wanted, self.by_class())
        attention /= attention.sum(axis=2, keepdims=True) + np.float32(1e-30)
        error = np.exp(logits, out=logits)
        error *= self.rows("by class", self.fits.T, spaced[:, 1:][wanted].astype(int))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(targets)), targets] -= 1
        error /= max(len(targets), 1)

        back = self.room("back", *inputs.shape, WIDTH)
        back[:] = 0
        back[wanted] = error @ w["out"].T
        weight = np.matmul(back, self.across("values across", value), out=self.room("weight", *attention.shape))
        weight -= np.einsum("bij,bij->bi", weight, attention)[:, :, None]
        weight *= attention
        each, part = self.room("each", *inputs.shape, 3 * WIDTH), self.room("part", *inputs.shape, WIDTH)
        each[..., :WIDTH] = np.matmul(weight, key, out=part)
        each[..., WIDTH:2 * WIDTH] = np.matmul(weight.transpose(0, 2, 1), query, out=part)
        each[..., 2 * WIDTH:] = np.matmul(attention.transpose(0, 2, 1), back, out=part)
        order = np.argsort(inputs, axis=None, kind="stable")
        found, first = np.unique(inputs.ravel()[order], return_index=True)
        sums = np.zeros((CLASSES + 1, 3 * WIDTH), np.float32)  # by class; padding is last
        sums[found] = np.add.reduceat(self.rows("ordered", each.reshape(-1, 3 * WIDTH), order), first)
        sums[:, :WIDTH] *= np.float32(WIDTH ** -0.5)
        parts = dict(zip(("query", "key", "value"), np.split(sums[:-1], 3, axis=1)))
        near = distance >= 0
        return {"out": mixed.T @ error, **{name: w["embed"].T @ part for name, part in parts.items()},
                "embed": sum(part @ w[name].T for name, part in parts.items()),
                "distance": np.bincount(distance[near], weight.sum(axis=0)[near], len(w["distance"])).astype(np.float32)}

    def train(self, batches: Iterator[tuple[np.ndarray, ...]], rate: float) -> int:
        """Adam over batches of windows: classes, which of them begin words, and which have a space before them."""
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        seen = 0
        for step, batch in enumerate(batches, 1):
            seen += len(batch[0])
            for name, gradient in self.gradients(*batch).items():
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.99 * second[name] + 0.01 * gradient ** 2
                self.weights[name] = (self.weights[name] - rate * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return seen

    def score(self, kinds: np.ndarray, begins: np.ndarray, spaced: np.ndarray, tables: tuple) -> float:
        """Natural log probability of the classes that begin words, each given those before it.

        ``begins`` says so for every class but the first, which stands for the end of the text before;
        ``spaced`` says for each that begins a word whether a space is before it; ``tables`` come from :meth:`by_class`.
        """
        total, done = 0.0, 0
        count = -(-len(begins) // SCORED)
        padded = np.full(CONTEXT + count * SCORED, -1)
        padded[CONTEXT:CONTEXT + len(begins)] = kinds[:-1]
        wanted = np.zeros(count * SCORED, bool)
        wanted[:len(begins)] = begins
        for a in range(0, count, 64):
            b = min(a + 64, count)
            windows = padded[np.arange(a, b)[:, None] * SCORED + np.arange(CONTEXT + SCORED)]
            here = wanted[a * SCORED:b * SCORED]
            logits, _ = self.forward(windows, SCORED, here.reshape(-1, SCORED), tables)
            total += float(logits[np.arange(len(logits)), kinds[1 + a * SCORED + np.flatnonzero(here)]].sum(dtype=np.float64))
            form = spaced[done:done + len(logits)].astype(int)
            total -= float(np.log((np.exp(logits, out=logits) @ self.fits)[np.arange(len(form)), form]).sum(dtype=np.float64))
            done += len(form)
        return total


def _after_space(ids: np.ndarray, blank: np.ndarray, spaced: np.ndarray) -> np.ndarray:
    """For each subword that begins a word, and for the end of the text, whether words there have a space before them."""
    out = spaced[ids]
    out[-1] = len(ids) > 1 and not blank[ids[-2]]
    return out


def _windows(ids: np.ndarray, kind: np.ndarray, blank: np.ndarray, spaced: np.ndarray) -> tuple[np.ndarray, ...]:
    """All of a text in windows for :meth:`Attention.train`; each subword is predicted in one of them."""
    length = SCORED + CONTEXT
    count = -(-len(ids) // length)
    at = np.arange(count)[:, None] * length + np.arange(length + 1)
    out = []
    for values, padding in ((np.append(kind[END], kind[ids]), -1), (np.append(False, _word_begins(ids, blank, spaced)), False),
                            (np.append(False, _after_space(ids, blank, spaced)), False)):
        out.append(np.concatenate([np.full(count * length - len(ids), padding, values.dtype), values])[at])
    return tuple(out)


def _trained(model: Attention, kind: np.ndarray, blank: np.ndarray, spaced: np.ndarray, turn: int, repeats: int):
    """Train on the texts of a partition whose turn it is; weights are returned times the number of windows, in 2**-24."""
    def batches(texts: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        draw = np.random.default_rng(turn)
        held, size, passed = [], 0, turn

        def dealt():
            joined = [np.concatenate(parts) for parts in zip(*held)]
            for _ in range(repeats):
                order = draw.permutation(size)
                for a in range(0, size, BATCH):
                    yield tuple(part[order[a:a + BATCH]] for part in joined)
        for batch in texts:
            for ids in batch.column("ids"):
                passed += 1
                if passed % ROUNDS:
                    continue
                held.append(_windows(np.frombuffer(ids.as_buffer(), np.uint16), kind, blank, spaced))
                size += len(held[-1][0])
                if size >= 64 * BATCH:
                    yield from dealt()
                    held, size = [], 0
        if size:
            yield from dealt()

    def run(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unload()
        seen = model.train(batches(texts), 0.01 * (1 - turn / ROUNDS)) // repeats
        values = np.concatenate([w.ravel() for w in model.weights.values()]).astype(np.float64)
        sums = np.append(np.rint(values * 2 ** 24).astype(np.int64) * seen, seen)
        yield pa.record_batch({"key": pa.array(np.arange(len(sums))), "n": pa.array(sums)})
    return run


def _scored(model: Attention, kind: np.ndarray, share: np.ndarray, blank: np.ndarray, spaced: np.ndarray, frequent: np.ndarray, counts: np.ndarray):
    """What frequent words add to a text's score, its other words, and what its first subwords gain over their frequency."""
    tables = model.by_class()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unload()
        for rows, data, offsets in texts_of(batches, most=SCORED_BYTES):
            words, bounds = word_hashes(data, offsets)
            at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
            known = frequent[at] == words
            sums, seen = (np.concatenate([[0], np.cumsum(x)]) for x in (np.where(known, np.log10(counts[at] + 0.5), 0), known))
            gain = []
            for ids in rows.column("ids"):
                own = np.frombuffer(ids.as_buffer(), np.uint16)
                begins, kinds = _word_begins(own, blank, spaced), np.concatenate([[kind[END]], kind[own]])
                form = _after_space(own, blank, spaced)[begins]
                gain.append((model.score(kinds, begins, form, tables) - share[form.astype(int), kinds[1:][begins]].sum()) / np.log(10))
            yield pa.record_batch({
                "row": rows.column("row"), "doc_id": rows.column("doc_id"), "n_tokens": pa.array(np.diff(bounds) + 1),
                "n_frequent": pa.array(np.diff(seen[bounds])), "logs": pa.array(np.diff(sums[bounds])),
                "rare": pa.array([words[a:b][~known[a:b]].view(np.int64) for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64())),
                "gain": pa.array(gain, pa.float64())})
    return run


def score_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every row of ``docs`` (``doc_id``, ``text``, boolean ``train``).

    The model learns from rows where ``train`` is true.  Texts are lower-cased
    (A-Z); null texts are empty and only end.  For comparison, words split at
    ASCII white space, and one end per text, are also scored by their smoothed frequency
    alone.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``.  Counts and attention
    weights are learned from all training rows.
    Null ids and repeated rows are scored like any other row.
    """
    vocabulary = vocabulary or vocabulary_file()
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce("train", F.lit(False)).alias("train"), lowered.alias("text"))
                 .mapInArrow(_encoded(vocabulary), "row long, doc_id long, train boolean, text string, ids binary"), "subwords")
    learned = rows.where("train")
    words = saved(learned.select("text").mapInArrow(_counted_words(vocabulary), "word long, n long, first long").groupBy("word")
                  .agg(F.sum("n").alias("n"), F.max("first").alias("first")).where("n > 0"), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if not total:  # nothing to learn from: every word is new
        words = docs.sparkSession.createDataFrame([(0, 0, 0)], "word long, n long, first long")
    top = words.select("word", "n").orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent, counts = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(frequent)
    frequent, counts = frequent[order], counts[order]
    end_count = words.where(F.col("word") == int(_TEXT_END.view(np.int64)[0])).agg(F.sum("n")).first()[0] or 0

    kind = _classes(_summed(learned.select("ids").mapInArrow(_tally(1 << 16), "key long, n long"), 1 << 16))

    blank, spaced = subwords(vocabulary).spaces()

    def begins_of(ids):
        return _word_begins(ids, blank, spaced)

    def pairs(ids):
        kinds, begins = np.concatenate([[kind[END]], kind[ids]]), begins_of(ids)
        return kinds[:-1][begins] * CLASSES + kinds[1:][begins]
    followers = _summed(learned.select("ids").mapInArrow(_tally(CLASSES ** 2, pairs), "key long, n long"), CLASSES ** 2)
    followers = followers.reshape(CLASSES, CLASSES)
    firsts = F.array(F.col("first").bitwiseAND(0xFFFF), F.shiftright("first", 16) + (1 << 16))
    masses = _summed(words.where("n > 0").select(F.explode(firsts).alias("key"), (2 * F.col("n") + 1).alias("n")), 1 << 17)
    share = _word_shares(masses, kind)
    model = Attention(followers, _fits(kind, blank, spaced))
    n_windows = learned.agg(F.sum(F.ceil(F.octet_length("ids") / (2 * (SCORED + CONTEXT))))).first()[0] or 0
    repeats = min(max(STEPS * BATCH // max(n_windows, 1), 1), REPEATS)
    size = sum(w.size for w in model.weights.values())
    for turn in range(ROUNDS if n_windows else 0):
        sums = _summed(learned.select("ids").mapInArrow(_trained(model, kind, blank, spaced, turn, repeats), "key long, n long"), size + 1)
        if sums[-1]:
            model.load(sums[:-1] / (sums[-1] * 2.0 ** 24))

    scored = saved(rows.select("row", "doc_id", "text", "ids").mapInArrow(
        _scored(model, kind, share, blank, spaced, frequent, counts),
        "row long, doc_id long, n_tokens long, n_frequent long, logs double, rare array<long>, gain double"), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))).alias("more"))
    unseen = F.size("rare") * F.log10(F.lit(0.5))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(end_count > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + unseen + F.coalesce("more", F.lit(0.0)) + float(np.log10(end_count + 0.5))
         - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"), "gain").select(
             "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", (F.col("base_score") + F.col("gain")).alias("score"))


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents; a fifth of them takes no part in training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    docs = read_table(spark, tables_dir, "documents").withColumn("train", ~held_out)
    return score_texts(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
