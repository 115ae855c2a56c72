"""Exact byte-pair encoding by dynamic programming over prefixes.

Of all encodings of a word's prefixes, each has one last token. It is found
among the tokens that end there: the one whose pairing with the last token of
the shorter prefix before it is stable, so that no merge would have crossed
their border earlier. Following the last tokens back gives the word's ids,
without replaying any merge.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .batches import add_columns, shared

WORD_END = "</w>"
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: The symbols of a word are its bytes, with this added to the last one; 2 * LAST stands between words.
LAST = 256
NEVER = np.int64(1) << 40


def byte_characters() -> list[str]:
    """The printable stand-in for each byte: itself where printable, else the next free one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(free)) for b in range(256)]


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    """The values of ``wanted`` among sorted keys."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class BpeTables:
    """Merges and tokens of a tokenizer with word ends, as arrays that executors share."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.definition = definition
        byte_of = {c: b for b, c in enumerate(byte_characters())}

        def symbols(token: str) -> str:
            ends = token.endswith(WORD_END) and token != WORD_END
            own = [byte_of[c] for c in (token[: -len(WORD_END)] if ends else token)]
            return "".join(map(chr, own[:-1])) + chr(own[-1] + LAST * ends)

        ids = {symbols(t): i for t, i in model["vocab"].items()}
        n = max(ids.values()) + 1
        self.length = np.zeros(n, np.int64)
        self.length[[*ids.values()]] = [*map(len, ids)]
        #: The merge that completes a token, -1 for single symbols, and the tokens that it joins.
        self.made = np.full(n, -1, np.int64)
        self.halves = np.zeros((2, n), np.int64)
        merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(symbols, pair if isinstance(pair, list) else pair.split(" "))
            merges[ids[left] << 20 | ids[right]] = rank
            if self.made[whole := ids[left + right]] < 0:
                self.made[whole], self.halves[:, whole] = rank, (ids[left], ids[right])
        self.merge_keys = np.array(sorted(merges), np.int64)
        self.merge_ranks = np.array([merges[k] for k in sorted(merges)], np.int64)
        # The automaton that reads a word backwards: its states are all suffixes of tokens.
        states = {"": 0}
        for t in ids:
            for i in range(len(t)):
                states.setdefault(t[i:], len(states))
        edges = sorted((states[t[1:]] << 10 | ord(t[0]), s) for t, s in states.items() if t)
        self.edge_keys, self.edge_ends = np.array(edges, np.int64).T.copy()
        self.token = np.array([ids.get(t, -1) for t in states], np.int64)

    def stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of neighbouring tokens: whether no merge crosses their border before both are complete."""
        good, live = np.ones(len(left), bool), np.arange(len(left))
        bound = np.full(len(left), NEVER)
        while len(live):
            crossing = lookup(self.merge_keys, self.merge_ranks, left << 20 | right, NEVER)
            good[live[crossing < bound]] = False
            a, b = self.made[left], self.made[right]
            # Look at the state before the later of the two was complete. Of equal merges the left one comes first.
            undo = a > b
            on = (crossing >= bound) & (undo | (b >= 0))
            bound = np.where(undo, a, b + 1)[on]
            left, right = np.where(undo, self.halves[1][left], left)[on], np.where(undo, right, self.halves[0][right])[on]
            live = live[on]
        return good

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        encoded = [w.encode() for w in words]
        sizes = np.array([*map(len, encoded)], np.int64)
        stops = np.cumsum(sizes + 1) - 1  # the last symbol of each word; before each word stands a gap
        row = np.full(stops[-1] + 1, 2 * LAST, np.int64)
        ends = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)), sizes) + 1
        row[ends] = np.frombuffer(b"".join(encoded), np.uint8)
        row[stops] += LAST
        depth = ends - np.repeat(stops - sizes, sizes)

        matches, state, begins = [], np.zeros(len(ends), np.int64), ends
        at = np.arange(len(ends))
        while len(at):
            state = lookup(self.edge_keys, self.edge_ends, state << 10 | row[begins], -1)
            alive = state >= 0
            at, state, begins = at[alive], state[alive], begins[alive]
            whole = self.token[state] >= 0
            matches.append((at[whole], begins[whole], self.token[state[whole]]))
            begins = begins - 1
        at, begins, tokens = map(np.concatenate, zip(*matches))
        by = np.argsort(depth[at], kind="stable")
        at, begins, tokens = at[by], begins[by], tokens[by]

        start, unknown = -2, -1
        last = np.where(row == 2 * LAST, start, unknown)
        for part in np.split(np.arange(len(at)), np.cumsum(np.bincount(depth[at]))[:-1]):
            before, token = last[begins[part] - 1], tokens[part]
            fits = before == start
            pairs, which = np.unique(before[before >= 0] << 20 | token[before >= 0], return_inverse=True)
            fits[before >= 0] = self.stable(pairs >> 20, pairs & 0xFFFFF)[which]
            last[ends[at[part[fits]]]] = token[fits]

        out, here, word, step = [], stops, np.arange(len(words)), 0
        while len(word):
            token = last[here]
            out.append((word, np.full(len(word), -step), token))
            here = here - self.length[token]
            on = last[here] != start
            here, word, step = here[on], word[on], step + 1
        word, step, token = map(np.concatenate, zip(*out))
        ids = token[np.lexsort((step, word))].astype("<u4").tobytes()
        cuts = np.concatenate([[0], 4 * np.cumsum(np.bincount(word, minlength=len(words)))]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


class WordBpe:
    """Encodes texts as the ``tokenizers`` library does, remembering the words it has seen."""

    def __init__(self, tables: BpeTables):
        self.tables = tables
        self.library = Tokenizer.from_str(tables.definition)
        self.special = {t["content"]: t["id"] for t in json.loads(tables.definition)["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.known: dict[str, bytes] = {}
        # Below U+0250 composing changes nothing and lower case goes letter by letter.
        self.beyond = re.compile("[^\\x00-\u024f]")
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\x09-\x0d\x20\x85\xa0\p{L}\p{N}]+")

    def _split(self, text: str) -> list[str]:
        if self.beyond.search(text):
            # Other scripts: the library's own rules for composing, lower case and splitting.
            split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [bytes(self.byte_of[c] for c in w).decode() for w, _ in split]
        return self.words.findall(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special and self.split_special.search(text) else [text]
            split.append([self._split(p) if i % 2 == 0 else [p] for i, p in enumerate(parts)])
        known = self.known
        if new := list({w for parts in split for words in parts[::2] for w in words if w not in known}):
            self.known.update(zip(new, self.tables.encode_words(new)))
        word = self.known.__getitem__
        special = lambda p: np.uint32(self.special[p]).tobytes()
        return [b"".join([b"".join(map(special if i % 2 else word, words)) for i, words in enumerate(parts)]) for parts in split]


def token_texts(definition: str) -> list[str]:
    """The token of every id, special ones included."""
    parsed = json.loads(definition)
    vocab = parsed["model"]["vocab"] | {t["content"]: t["id"] for t in parsed["added_tokens"]}
    tokens = [""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        tokens[i] = token
    return tokens


def joined_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The tokens of each list of ids with a blank between; NULL is empty."""
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0))])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.take(ids.flatten())), " ")


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as ``ids_col`` (array of int), and what they decode to as ``decoded_col``.

    NULL and empty texts have no ids. Columns of these names are replaced. The
    tokenizer's file is read by the driver and sent to the executors.
    """
    tables = shared(docs.sparkSession, BpeTables(Path(tokenizer_file).read_text(encoding="utf-8")))

    def encode(texts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        bpe = WordBpe(tables())
        tokens = pa.array(token_texts(bpe.tables.definition), pa.string()) if decoded_col else None
        for piece in texts:
            ids = bpe.encode([t or "" for t in piece.to_pylist()])
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))
            yield [lists, joined_tokens(lists, tokens)] if decoded_col else [lists]

    schema = f"`{ids_col}` array<int>" + (f", `{decoded_col}` string" if decoded_col else "")
    return add_columns(docs, text_col, schema, encode, 2 << 20)


def decode_ids(ids: Column, tokenizer_file: str) -> Column:
    """The text of token ids: their tokens, special ones included, with a blank between."""
    tokens = token_texts(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return joined_tokens(column, pa.array(tokens, pa.string()))

    return decode(ids)
