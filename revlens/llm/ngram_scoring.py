"""Language-model scores of whole documents from log-frequency Bloom filters.

Words are counted exactly. Counts of word pairs are rounded down to powers of two and kept in
Bloom filters: a pair of level q is inserted q times, with the level as part of the key, and
a reader probes level after level until one is missing.

* What makes up at least ``1 / FILTER_SIZE`` of all tokens is broadcast: words with their
  counts, and one filter of pairs. Both are bounded at every size of the corpus.
* All rarer pairs are dealt by hash to parts of about ``PART_TOKENS`` tokens, each with a
  filter of its own. Documents send packed lists of the pairs that the broadcast filter lacks
  to these parts and get back sums. Rare words go the same way, together with the pairs that
  they end. None of them is frequent, so no part is much larger than the others.

The probability of a token w after v is ``(c(v, w) + k * P(w)) / (c(v) + k)``, where P is the
smoothed share of w in the corpus and k is learned. Its logarithm is a term for the pair and w
less a term for v alone, so each can be found where its count is, and summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import blocks, mix, word_hashes
from revlens.llm.workspace import Workspace

FILTER_SIZE = 1 << 21  # the most words, and the most pairs, that are broadcast
PART_TOKENS = 1 << 21  # training tokens for each part of the rarer pairs
END = np.uint64(0x0E0D)  # stands for the end of a text, after its last word
START = np.uint64(0x57A7)
PROBES = 12
BITS_PER_LEVEL = 32  # with so many bits, about one in a million unknown pairs is taken for a known one
BLOCK_TOKENS = 1 << 20
BLOCK_TEXTS = 1 << 15  # so that a short numbers the texts of a block
STRENGTHS = 2.0 ** np.arange(25)  # the range in which k is learned
PLACE = np.uint64((1 << 21) - 1)  # bits of a pair's key that hold the place of a frequent last word


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of all words, each text closed by an end token."""
    words, first = word_hashes(texts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The hash of each token with its predecessor; every text has a start."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = START
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, n = np.unique(_tokens(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["h", "c"])


def _in_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, tokens, first) of ranges of rows (text, ...) that bound the memory for their pairs."""
    for at in range(0, batch.num_rows, BLOCK_TEXTS):
        rows = batch.slice(at, BLOCK_TEXTS)
        tokens, first = _tokens(rows.column(0))
        for begin, end in blocks(first, BLOCK_TOKENS):
            yield rows.slice(begin, end - begin), tokens[first[begin]:first[end]], first[begin:end + 1] - first[begin]


class WordCounts:
    """Exact counts of a set of words, by hash; ``place`` is a word's position in it."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, count) of each wanted word; the count of others is 0."""
        if not len(self.words):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
        place = np.minimum(np.searchsorted(self.words, wanted), len(self.words) - 1)
        return place, np.where(self.words[place] == wanted, self.counts[place], 0)


class LogFrequencyFilter:
    """Quantised counts in a Bloom filter: level q of a count c is 1 + floor(log2(c / least))."""

    def __init__(self, flags: np.ndarray, least: int):
        self.flags, self.least = flags, least

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, least: int) -> LogFrequencyFilter:
        """Store distinct keys, all with counts >= ``least``."""
        levels = np.frexp(counts / least)[1]
        bits = np.zeros(-(-max(64, int(levels.sum()) * BITS_PER_LEVEL) // 8) * 8, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            at, step = cls._starts(keys[levels >= level], level)
            for _ in range(PROBES):
                bits[at % np.uint64(len(bits))] = True
                at = at + step
        return cls(np.packbits(bits, bitorder="little"), least)

    @staticmethod
    def _starts(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """(start, step) of the places of a level of each key."""
        h = mix(keys + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64)))
        return h, mix(h) | np.uint64(1)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The stored counts, rounded down to ``least`` times a power of two; 0 for unknown keys."""
        levels, open_rows, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        size = np.uint64(len(self.flags) * 8)
        while len(open_rows):
            at, step = self._starts(keys[open_rows], level)
            for _ in range(PROBES):
                place = at % size
                hit = (self.flags[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                open_rows, step = open_rows[hit], step[hit]
                at = at[hit] + step
            levels[open_rows] = level
            level += 1
        return np.where(levels > 0, self.least * 2.0 ** (levels - 1), 0.0)


def _dealt(part: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """(parts, lists): the entries of each column as one list per part that has any, in their order."""
    order = np.argsort(part, kind="stable")
    found, begins = np.unique(part[order], return_index=True)
    offsets = pa.array(np.append(begins, len(part)).astype(np.int32))
    return found, [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mix(keys) % np.uint64(parts)).astype(np.int64)


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch with the given columns and nulls in all others."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema],
                                      schema=schema)


def _flat(table: pa.Table, column: str, kind: type = np.uint64) -> np.ndarray:
    """All entries of a column of lists, one list after another."""
    values = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.view(kind) if kind is np.uint64 else values.astype(kind)


def _keys(tokens: np.ndarray, first: np.ndarray, frequent: WordCounts) -> tuple[np.ndarray, np.ndarray]:
    """(key, count) per token: the key of its pair, which names a frequent word by its place, and the word's count."""
    place, count = frequent.find(tokens)
    pair = _pairs(tokens, first)
    return np.where(count > 0, pair & ~PLACE | place.astype(np.uint64), pair), count


_LONGS = pa.list_(pa.int64())
# Rows on their way to a part: counts of pairs that end in a frequent word, of pairs with the
# rare word that ends them, or of rare words alone.
_COUNTED = pa.schema([("part", pa.int64()), ("pair", _LONGS), ("word", _LONGS), ("n", _LONGS)])
_COUNTED_TYPE = "part long, pair array<long>, word array<long>, n array<long>"
_PART = pa.schema([("part", pa.int64()), ("flags", pa.binary()), ("word", _LONGS), ("n", _LONGS),
                   ("top", _LONGS), ("top_n", _LONGS), ("slopes", pa.list_(pa.float64()))])
_PART_TYPE = ("part long, flags binary, word array<long>, n array<long>, top array<long>, top_n array<long>, "
              "slopes array<double>")
_TEXT = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                   ("base", pa.float64()), ("score", pa.float64())])
_TEXT_TYPE = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"
# What a block of texts asks a part, and the sums that it gets back; one row has the texts themselves.
_ASKED = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("at", pa.list_(pa.int16())), ("pair", _LONGS), ("word", _LONGS),
                    ("texts", pa.list_(_TEXT))])
_ASKED_TYPE = f"part long, block long, at array<short>, pair array<long>, word array<long>, texts array<struct<{_TEXT_TYPE}>>"
_SUMS = pa.schema([("block", pa.int64()), ("at", pa.list_(pa.int16())), ("score", pa.list_(pa.float32())), ("known", _LONGS),
                   ("base", pa.list_(pa.float64())), ("texts", pa.list_(_TEXT))])
_SUMS_TYPE = (f"block long, at array<short>, score array<float>, known array<long>, base array<double>, "
              f"texts array<struct<{_TEXT_TYPE}>>")


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch with the given columns, and nulls in the others."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if isinstance(columns.get(f.name), (list, np.ndarray))
                                       else columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mix(keys) % np.uint64(parts)).astype(np.int64)


def _dealt(part: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The parts that have entries, and for each column a list of entries per part, in their order."""
    order = np.argsort(part, kind="stable")
    found, begins = np.unique(part[order], return_index=True)
    offsets = pa.array(np.append(begins, len(part)), pa.int32())
    return found, *(pa.ListArray.from_arrays(offsets, pa.array(c[order].view(np.int64) if c.dtype == np.uint64 else c[order])) for c in columns)


def _flat(table: pa.Table, column: str) -> np.ndarray:
    """All entries of a column of lists, one list after another; hashes are to be viewed as unsigned."""
    return pa.concat_arrays([c.flatten() for c in table[column].chunks] or [pa.array([], table.schema.field(column).type.value_type)]).to_numpy(
        zero_copy_only=False)


def _where(table: pa.Table, **given: bool) -> pa.Table:
    """The rows in which the named columns are given, or null."""
    for name, wanted in given.items():
        table = table.filter(table[name].is_valid() if wanted else table[name].is_null())
    return table


def _count_pairs(frequent, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, first in _in_blocks(batch):
                key, count = _keys(tokens, first, frequent.value)
                key, at, n = np.unique(key, return_index=True, return_counts=True)
                rare, word = count[at] == 0, tokens[at]
                part, pair, n_pair = _dealt(_part(key[~rare], parts), key[~rare], n[~rare])
                yield _rows(_COUNTED, part=part, pair=pair, n=n_pair)
                part, pair, word, n_pair = _dealt(_part(word[rare], parts), key[rare], word[rare], n[rare])
                yield _rows(_COUNTED, part=part, pair=pair, word=word, n=n_pair)
    return run


def _deal_words(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_numpy().view(np.uint64)
            part, word, n = _dealt(_part(words, parts), words, batch.column(1).to_numpy())
            yield _rows(_COUNTED, part=part, word=word, n=n)
    return run


def _fill_part(frequent, least: int, total: float):
    """applyInArrow over the counts of one part: its filter, its rare words, its frequent pairs and the slopes for k."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        alone, ended, plain = _where(table, pair=False), _where(table, pair=True, word=True), _where(table, pair=True, word=False)
        rare = WordCounts(_flat(alone, "word").view(np.uint64), _flat(alone, "n"))
        pairs = np.concatenate([_flat(plain, "pair"), _flat(ended, "pair")]).view(np.uint64)
        n = np.concatenate([_flat(plain, "n"), _flat(ended, "n")])
        word_n = np.concatenate([frequent.value.counts[(_flat(plain, "pair").view(np.uint64) & PLACE).astype(np.int64)],
                                 rare.find(_flat(ended, "word").view(np.uint64))[1]])
        order = np.argsort(pairs)
        pairs = pairs[order]
        begins = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
        pairs, word_n = pairs[begins], word_n[order][begins]
        n = np.add.reduceat(n[order], begins) if len(begins) else n
        # An occurrence is predicted from all others, so a pair seen once says only that k matters.
        again = n > 1
        share, others = (word_n[again] + 0.1) / total, n[again] - 1
        slopes = [float((~again).sum() / k + (n[again] * share / (others + k * share)).sum()) for k in STRENGTHS]
        top = n >= least
        stored = LogFrequencyFilter.build(pairs[~top], n[~top], 1)
        return pa.Table.from_pylist([{
            "part": key[0].as_py(), "flags": stored.flags.tobytes(), "word": rare.words.view(np.int64), "n": rare.counts,
            "top": pairs[top].view(np.int64), "top_n": n[top], "slopes": slopes}], schema=_PART)
    return run


def _ask(frequent, pairs, n_starts: int, total: float, k: float, parts: int):
    """mapInArrow over (text, doc_id, held_out): what is known from the broadcast tables, and the lists for the parts.

    The sums take all that the parts are asked for as pairs that are unknown; rare words are left to the parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, tokens, first in _in_blocks(batch):
                block += 1
                key, count = _keys(tokens, first, frequent.value)
                text = np.repeat(np.arange(rows.num_rows, dtype=np.int16), np.diff(first))
                rare = count == 0
                prior = k * (count + 0.1) / total
                together = np.zeros(len(tokens))
                together[~rare] = pairs.value.counts(key[~rare])
                score = np.log10(together + prior) - np.where(tokens == END, np.log10(n_starts + k), np.log10(count + k))
                score[rare] = 0
                base = np.where(rare, 0, np.log10(count + 0.1) - np.log10(total))
                known, base, score = (np.add.reduceat(x, first[:-1]) for x in ((~rare).astype(np.int64), base, score))
                texts = pa.StructArray.from_arrays([rows.column(1), rows.column(2), pa.array(np.diff(first)), pa.array(known), pa.array(base),
                                                    pa.array(score)], fields=list(_TEXT))
                yield _rows(_ASKED, part=[block % parts], block=[block], texts=pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts))
                open_pairs = ~rare & (together == 0)
                part, at, pair = _dealt(_part(key[open_pairs], parts), text[open_pairs], key[open_pairs])
                yield _rows(_ASKED, part=part, block=np.full(len(part), block), at=at, pair=pair)
                part, at, pair, word = _dealt(_part(tokens[rare], parts), text[rare], key[rare], tokens[rare])
                yield _rows(_ASKED, part=part, block=np.full(len(part), block), at=at, pair=pair, word=word)
    return run


def _per_text(asked: pa.Table, use: np.ndarray, **sums: np.ndarray) -> pa.RecordBatch:
    """Sums per row of ``asked`` and text over the entries in ``use``."""
    sizes = np.diff(np.concatenate([[0], np.cumsum(asked["at"].combine_chunks().value_lengths().to_numpy())]))
    row = np.repeat(np.arange(len(asked)), sizes)[use]
    place = row * BLOCK_TEXTS + _flat(asked, "at")[use]
    begins = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[:len(place)])
    found, at, *lists = _dealt(row[begins], (place[begins] % BLOCK_TEXTS).astype(np.int16),
                               *(np.add.reduceat(x[use], begins) if len(begins) else x[use] for x in sums.values()))
    return _rows(_SUMS, block=asked["block"].to_numpy()[found], at=at, **{name: x.cast(_SUMS.field(name).type) for name, x in zip(sums, lists)})


def _answer(frequent, total: float, k: float):
    """Cogrouped applyInArrow: a part's filter and words with all that is asked of it."""
    def run(filled: pa.Table, asked: pa.Table) -> pa.Table:
        stored, rare = LogFrequencyFilter.build(np.empty(0, np.uint64), np.empty(0), 1), WordCounts(np.empty(0, np.uint64), np.empty(0, np.int64))
        if len(filled):
            stored = LogFrequencyFilter(np.frombuffer(filled["flags"][0].as_py(), np.uint8), 1)
            rare = WordCounts(_flat(filled, "word").view(np.uint64), _flat(filled, "n"))
        texts, plain, ended = _where(asked, texts=True), _where(asked, pair=True, word=False), _where(asked, word=True)
        out = [_rows(_SUMS, block=texts["block"].combine_chunks(), texts=texts["texts"].combine_chunks())] if len(texts) else []
        if len(plain):
            pair = _flat(plain, "pair").view(np.uint64)
            together = stored.counts(pair)
            prior = k * (frequent.value.counts[(pair & PLACE).astype(np.int64)] + 0.1) / total
            out.append(_per_text(plain, together > 0, score=np.log10(1 + together / prior)))
        if len(ended):
            count = rare.find(_flat(ended, "word").view(np.uint64))[1]
            together = stored.counts(_flat(ended, "pair").view(np.uint64))
            out.append(_per_text(ended, np.ones(len(count), bool), known=(count > 0).astype(np.int64), base=np.log10((count + 0.1) / total),
                                 score=np.log10(together + k * (count + 0.1) / total) - np.log10(count + k)))
        return pa.Table.from_batches(out, schema=_SUMS)
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """applyInArrow over the rows of one block: its texts with all sums added."""
    texts = _where(table, texts=True)["texts"].combine_chunks().flatten()
    columns = dict(zip(_TEXT.names, texts.flatten()))
    for name, source in (("n_known", "known"), ("base", "base"), ("score", "score")):
        given = _where(table, at=True, **{source: True})
        added = np.bincount(_flat(given, "at"), _flat(given, source), len(texts))
        columns[name] = pa.array(columns[name].to_numpy() + added).cast(columns[name].type)
    return pa.table(columns)


def pair_strength(parts: DataFrame, words: DataFrame, n_starts: int) -> float:
    """The k that makes the training tokens likeliest, each predicted from all others.

    The likelihood has one peak: its slope is that of all pairs less that of their first words.
    """
    pairs = parts.select(F.posexplode("slopes").alias("i", "slope")).groupBy("i").agg(F.sum("slope").alias("slope")).collect()
    first = words.where(F.col("h") != int(END)).agg(*[F.sum(F.col("c") / (F.col("c") - 1 + float(k))) for k in STRENGTHS]).first()
    slopes = np.zeros(len(STRENGTHS))
    for row in pairs:
        slopes[row.i] = row.slope
    slopes -= [(x or 0.0) + n_starts / max(n_starts - 1 + k, 1.0) for x, k in zip(first, STRENGTHS)]
    return float(STRENGTHS[min(int((slopes > 0).sum()), len(STRENGTHS) - 1)])


def score_documents(docs: DataFrame, learn_from) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) per document.

    ``docs`` has doc_id and text and should read a stored table, so that a repeated task meets
    its rows in the same order; ``learn_from`` is a boolean Column over them that marks the
    training documents. Tokens are the words of a text and its end. ``base_score`` sums
    log10((c + 0.1) / (N + 0.1 * (V + 1))) with c the token's training count; ``score`` is
    the log10 probability under the model of words and pairs. A null or empty text has one
    token, its end. Rows that repeat a doc_id are scored as one document holding all their
    texts. Without training documents every token has the same probability. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "ngram-scoring")
    docs = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"),
                       (~F.coalesce(learn_from, F.lit(False))).alias("held_out"))
    training = docs.where("not held_out").select("text")
    words = work.save(training.mapInArrow(_count_words, "h long, c long").groupBy("h").agg(F.sum("c").alias("c")), "words")
    n, v, texts = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.col("h") == int(END), F.col("c"))), F.lit(0))).first()
    total = n + 0.1 * (v + 1)
    least = 1 << (max(1, -(-n // FILTER_SIZE)) - 1).bit_length()
    parts = max(1, -(-n // PART_TOKENS))
    table = words.where(F.col("c") >= least).toArrow()  # at most FILTER_SIZE rows, because each holds that share of the tokens
    frequent = spark.sparkContext.broadcast(WordCounts(table["h"].to_numpy().view(np.uint64), table["c"].to_numpy()))
    counted = (training.mapInArrow(_count_pairs(frequent, parts), _COUNTED_TYPE)
               .union(words.where(F.col("c") < least).mapInArrow(_deal_words(parts), _COUNTED_TYPE)))
    filled = work.save(counted.groupBy("part").applyInArrow(_fill_part(frequent, least, total), _PART_TYPE), "parts")
    k = pair_strength(filled, words, texts)
    top = filled.select(F.explode(F.arrays_zip("top", "top_n")).alias("p")).select("p.*").toArrow()  # bounded like the words
    pairs = spark.sparkContext.broadcast(LogFrequencyFilter.build(top["top"].to_numpy().view(np.uint64), top["top_n"].to_numpy(), least))
    asked = docs.mapInArrow(_ask(frequent, pairs, texts, total, k, parts), _ASKED_TYPE)
    sums = (filled.select("part", "flags", "word", "n").groupBy("part").cogroup(asked.groupBy("part"))
            .applyInArrow(_answer(frequent, total, k), _SUMS_TYPE))
    return (sums.groupBy("block").applyInArrow(_add_up, _TEXT_TYPE).groupBy("doc_id")
            .agg(F.bool_and("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.lit(n).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score")))
