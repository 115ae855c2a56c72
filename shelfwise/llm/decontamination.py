"""Benchmark passages in training texts, found with an FM-index per shard of documents.

Each task turns a few megabytes of documents into one sequence of word
numbers and indexes it: suffix order, last column, and a wavelet matrix that
counts a word in any prefix of that column. All benchmark windows are then
searched backwards at once, and their places read from sampled suffix
positions. Words that no benchmark item has cannot be part of a match, so they
only separate the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns, shared
from .hashing import byte_values, hashed_words

#: Benchmark text that one pass searches for; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20
SAMPLED = 16
#: Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
WORD_BYTES = byte_values(lambda b: chr(b).isalnum() or b >= 128)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length where ties remain."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    in_order = symbols[order]
    heads = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    rank[n] = -1
    width = 1
    size = np.diff(np.append(heads, n))
    tied = order[np.repeat(size > 1, size)]
    while len(tied):
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + width, n)] + 1
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        group = key // (n + 1)
        new_group = np.append(True, group[1:] != group[:-1])
        new_key = np.append(True, key[1:] != key[:-1])
        index = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(new_group, index, 0))
        key_start = np.maximum.accumulate(np.where(new_key, index, 0))
        rank[tied] = group + key_start - group_start
        heads = np.flatnonzero(new_key)
        size = np.diff(np.append(heads, len(tied)))
        tied = tied[np.repeat(size > 1, size)]
        width *= 2
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    return order


class FmIndex:
    """Backward search and location over a sequence of symbols; symbol 0 separates and never matches."""

    def __init__(self, sequence: np.ndarray, largest: int):
        n = len(sequence)
        apart = sequence == 0
        # Each separator is a symbol of its own for the order, so comparing stops there.
        separators = np.cumsum(apart)
        order = suffix_order(np.where(apart, separators - 1, sequence + separators[-1]))
        self.column = sequence[order - 1]
        self.size = n
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=largest + 1))])
        sampled = (order % SAMPLED == 0) | (self.column == 0)
        self.sample_rank = np.concatenate([[0], np.cumsum(sampled)])
        self.sampled, self.samples = sampled, order[sampled]
        self.levels = []
        rest = self.column
        for shift in range(largest.bit_length() - 1, -1, -1):
            bit = (rest >> shift) & 1
            ones = np.zeros(n + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.levels.append((shift, ones, n - int(ones[-1])))
            rest = np.concatenate([rest[bit == 0], rest[bit == 1]])
        self.begins = self._descend(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ones, zeros in self.levels:
            before = ones[at]
            at = np.where((symbols >> shift) & 1, zeros + before, at - before)
        return at

    def back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row of the suffix longer by the given symbol at its front."""
        return self.first[symbols] + self._descend(symbols, rows) - self.begins[symbols]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pattern, first row, end row) of the patterns that occur; they are flush right, after zeros."""
        which = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for step in range(1, patterns.shape[1] + 1):
            symbols = patterns[which, -step]
            live = lengths[which] >= step
            low = np.where(live, self.back(symbols, low), low)
            high = np.where(live, self.back(symbols, high), high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the given rows' suffixes."""
        places, waiting, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(waiting):
            known = self.sampled[rows]
            places[waiting[known]] = self.samples[self.sample_rank[rows[known]]] + steps
            waiting, rows = waiting[~known], rows[~known]
            rows = self.back(self.column[rows], rows)
            steps += 1
        return places


class Windows:
    """The distinct word windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        hashes, counts = hashed_words(pa.array([text for _, text in items], pa.string()), WORD_BYTES)
        self.words = np.unique(hashes)
        numbers = np.searchsorted(self.words, hashes) + 1
        found: dict[tuple[int, ...], set[int]] = {}
        end = 0
        for i, n in enumerate(counts.tolist()):
            words, end = numbers[end : end + n].tolist(), end + n
            for k in range(max(1, n - width + 1) if n else 0):
                found.setdefault(tuple(words[k : k + width]), set()).add(i)
        self.names = [None if name is None else str(name) for name, _ in items]
        self.lengths = np.array([len(w) for w in found], np.int64)
        self.patterns = np.array([(0,) * (width - len(w)) + w for w in found], np.int64).reshape(-1, width)
        self.items = [*found.values()]


def scan(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """(words of each text, first and end word of each match over all texts, (text, item) pairs)."""
    hashes, counts = hashed_words(texts, WORD_BYTES)
    ends = np.cumsum(counts)
    nothing = counts, np.zeros(0, np.int64), np.zeros(0, np.int64), []
    if not len(windows.words) or not len(hashes):
        return nothing
    number = np.minimum(np.searchsorted(windows.words, hashes), len(windows.words) - 1)
    known = np.flatnonzero(windows.words[number] == hashes)
    if not len(known):
        return nothing
    text_of = np.searchsorted(ends, known, side="right")
    breaks = np.append(True, (np.diff(known) > 1) | (np.diff(text_of) > 0))
    place = np.arange(len(known)) + np.cumsum(breaks)
    sequence = np.zeros(place[-1] + 2, np.int64)
    sequence[place] = number[known] + 1
    word_at = np.zeros(len(sequence), np.int64)
    word_at[place] = known
    index = FmIndex(sequence, len(windows.words))
    which, low, high = index.search(windows.patterns, windows.lengths)
    rows = np.repeat(low, high - low) + np.arange(int((high - low).sum())) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    pattern = np.repeat(which, high - low)
    first = word_at[index.locate(rows)]
    pairs = np.unique(np.stack([np.searchsorted(ends, first, side="right"), pattern]), axis=1).T.tolist()
    return counts, first, first + windows.lengths[pattern], sorted({(t, i) for t, p in pairs for i in windows.items[p]})


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add what each text shares with benchmark items.

    ``n_words``; ``spans``, the merged runs of words [first, end) inside any
    shared window of ``width`` words; ``n_hit``, the words in them; ``items``,
    the sorted ids of the items with a window in the text, as strings. An item of
    fewer words is one window; NULL and empty texts have none. Items with equal
    text or id are fine; one with a NULL id marks words but is not listed.
    Columns of these names are replaced. The benchmark is read in blocks of
    about ``block_bytes``, each of them one more pass over the documents inside
    the same stage.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("id"), F.col(f"`{item_text_col}`").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    schema = "n_words long, n_hit long, spans array<struct<first:long,end:long>>, items array<string>"
    out = docs
    # Longer than any name the table has, so it replaces none.
    earlier = "earlier" + "_" * max(map(len, docs.columns))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        sent = shared(spark, Windows([(r.id, r.text) for r in rows], width))

        def search(texts: Iterator[pa.Array], sent=sent) -> Iterator[list[pa.Array]]:
            windows = sent()
            for piece in texts:
                yield matches(piece, windows)

        if block:
            names = ["n_words", "n_hit", "spans", "items"]
            out = out.withColumn(earlier, F.struct("spans", "items"))
            out = add_columns(out, text_col, schema, search)
            out = out.withColumn("items", F.array_sort(F.array_union("items", f"{earlier}.items"))).withColumn("spans", _merged(f"{earlier}.spans", "spans")).drop(earlier)
            out = out.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"]))
            out = out.select(*[c for c in out.columns if c not in names], *names)
        else:
            out = add_columns(docs, text_col, schema, search)
    return out


def _merged(a: str, b: str):
    """Union of two sorted lists of spans, with those that touch or overlap made one."""
    spans = F.array_sort(F.concat(a, b))
    empty = F.slice(spans, 1, 0)

    def join(done, s):
        last = F.element_at(done, -1)
        wider = F.struct(last["first"].alias("first"), F.greatest(last["end"], s["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["first"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(wider))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, empty, join)


def matches(texts: pa.Array, windows: Windows) -> list[pa.Array]:
    """The columns that ``find_passages`` adds, for one piece of texts."""
    counts, first, end, pairs = scan(texts, windows)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    depth = np.bincount(first, minlength=bounds[-1] + 1) - np.bincount(end, minlength=bounds[-1] + 1)
    hit = np.append(np.cumsum(depth)[:-1] > 0, False)
    hits_before = np.concatenate([[0], np.cumsum(hit)])
    # A run also ends where its text does.
    starts_text = np.zeros(len(hit), bool)
    starts_text[bounds[:-1]] = True
    begins = np.flatnonzero(hit & (np.append(True, ~hit[:-1]) | starts_text))
    ends = np.flatnonzero(np.append(hit[:-1], False) & (np.append(~hit[1:], True) | np.append(starts_text[1:], True))) + 1
    text_of = np.searchsorted(bounds, begins, side="right") - 1
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text_of, minlength=len(texts)))])
    spans = pa.StructArray.from_arrays([pa.array(begins - bounds[text_of]), pa.array(ends - bounds[text_of])], ["first", "end"])
    listed = [[] for _ in range(len(texts))]
    for t, i in pairs:
        if windows.names[i] is not None:
            listed[t].append(windows.names[i])
    return [
        pa.array(counts.astype(np.int64)),
        pa.array(np.diff(hits_before[bounds]).astype(np.int64)),
        pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), spans),
        pa.array([sorted({*x}) for x in listed], pa.list_(pa.string())),
    ]
