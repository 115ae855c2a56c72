"""Languages of a text, with their shares.

A text is seen as a mixture: each of its letter trigrams comes from one of the
languages, whose trigram probabilities were learned from labelled documents.
Expectation-maximisation finds the shares. A further language is accepted only
if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns, shared, text_bytes

BUCKETS = 1 << 16
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
#: A-Z as a-z; everything in ASCII that is no letter as one blank.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets (rows) in each language (columns)."""

    names: list[str]
    logs: np.ndarray


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, count) of every distinct three-byte bucket in every whole text."""
    data, offsets = text_bytes(texts)
    if len(data) < 3:
        return (np.zeros(0, np.int64),) * 3
    folded = _FOLD[data]
    code = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(2654435761) >> np.uint32(16)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[:-2]
    # A trigram lies in one text and has more than blanks.
    inside = np.arange(len(code)) + 2 < np.repeat(offsets[1:], np.diff(offsets))[:-2]
    inside &= (folded[:-2] != 32) | (folded[1:-1] != 32)
    keys = np.sort((text << 16 | code)[inside])
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[heads] >> 16, keys[heads] & 0xFFFF, np.diff(np.append(heads, len(keys)))


def train_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    max_documents: int = 5000,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Learn trigram probabilities from about ``max_documents`` documents of each language, chosen by hash of their id.

    Rows without text or language are left out. Without any labelled row the
    model knows no language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.pmod(F.xxhash64(F.lit(7), id_col), F.lit(1 << 30)).alias("draw")
    )
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    taken = F.lit(False)
    for name in names:
        taken = taken | ((F.col("lang") == name) & (F.col("draw") < int(min(1, max_documents / sizes[name]) * (1 << 30))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            text, bucket, n = trigrams(batch.column("text"))
            for name in {*langs}:
                own = langs[text] == name
                totals[name] = totals.get(name, 0) + np.bincount(bucket[own], n[own], BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(used), pa.string()), "bucket": used.astype(np.int32), "n": total[used]})

    # At most BUCKETS rows for each language.
    grams = rows.where(taken).select("lang", "text").mapInArrow(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(names)), smoothing)
    counts[grams["bucket"].to_numpy(int), np.searchsorted(names, grams["lang"].to_numpy(str)) if len(grams) else []] += grams["n"].to_numpy(float)
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)))


def mixtures(texts: pa.Array, model: LanguageModel, rounds: int, penalty: float) -> np.ndarray:
    """The share of each language (columns) in each text (rows): all of one language, or a mixture that pays its penalty."""
    n, languages = len(texts), len(model.names)
    text, bucket, count = trigrams(texts)
    shares = np.zeros((n, languages))
    if not languages or not len(text):
        return shares
    heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    present = text[heads]
    row = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(text))))
    logs = model.logs[bucket]
    top = logs.max(axis=1, keepdims=True)
    likely = np.exp(logs - top)
    total = np.add.reduceat(count, heads)
    single = np.add.reduceat(logs * count[:, None], heads, axis=0)

    def fit(chosen: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the chosen texts: the shares, their likelihood, and one that no mixture of any languages exceeds."""
        inside = chosen[row]
        own, times, peak = likely[inside], count[inside], top[inside, 0]
        of = (np.cumsum(chosen) - 1)[row[inside]]
        begins = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        mix = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(rounds):
            part = own * mix[of]
            part *= (times / part.sum(axis=1))[:, None]
            mix = np.add.reduceat(part, begins, axis=0) / total[chosen][:, None]
        mixed = (own * mix[of]).sum(axis=1)
        value = np.add.reduceat((np.log(mixed) + peak) * times, begins)
        # The likelihood is concave in the shares, so it stays below its tangent.
        slopes = np.add.reduceat(own * (times / mixed)[:, None], begins, axis=0)
        return mix, value, value + slopes.max(axis=1) - total[chosen]

    best = np.zeros((len(heads), languages))
    best[np.arange(len(heads)), single.argmax(axis=1)] = 1
    value = single.max(axis=1)
    if languages > 1:
        everything, _, highest = fit(np.ones(len(heads), bool), np.ones((len(heads), languages)))
        order = np.argsort(-everything, axis=1)
        for size in range(2, languages + 1):
            price = penalty * (size - 1) * np.log(total + 1)
            # The others cannot gain from so many languages or more.
            chosen = highest - price > value
            if not chosen.any():
                break
            allowed = np.zeros((int(chosen.sum()), languages))
            np.put_along_axis(allowed, order[chosen, :size], 1, axis=1)
            mix, score, _ = fit(chosen, allowed)
            score = score - price[chosen]
            better = score > value[chosen]
            at = np.flatnonzero(chosen)[better]
            best[at], value[at] = mix[better], score[better]
    shares[present] = best
    return shares


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    rounds: int = 8,
    penalty: float = 3.0,
) -> DataFrame:
    """Add the language of every whole text.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``languages`` maps each accepted language to its share. A text that
    is NULL or has no letter gets ``und``, score 0 and an empty map, as does
    any text if the model knows no language. Columns of these names are
    replaced. Each further language costs ``penalty`` times the logarithm of
    the text's length.
    """
    sent = shared(docs.sparkSession, model)

    def identify(texts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        model = sent()
        names = model.names
        for piece in texts:
            shares = mixtures(piece, model, rounds, penalty)
            lettered = np.array([bool(t and _LETTER.search(t)) for t in piece.to_pylist()], bool)
            if names:
                # Texts too short for a trigram are told apart by nothing: the first language stands for all.
                unseen = lettered & (shares.sum(axis=1) == 0)
                shares[unseen] = 1 / len(names)
            shares[~lettered] = 0
            first = shares.argmax(axis=1) if names else np.zeros(len(piece), int)
            found = shares.sum(axis=1) > 0
            listed = [[(names[j], row[j]) for j in np.flatnonzero(row > 0.001)] for row in shares]
            yield [
                pa.array([names[j] if ok else UNDETERMINED for j, ok in zip(first, found)], pa.string()),
                pa.array(np.minimum(shares.max(axis=1), 1.0) if names else np.zeros(len(piece))),
                pa.array(listed, pa.map_(pa.string(), pa.float64())),
            ]

    return add_columns(docs, text_col, "lang_pred string, score double, languages map<string,double>", identify, 2 << 20)
