"""Corpus scores from a hierarchical Pitman-Yor language model.

Every word of the training texts is a restaurant whose customers are the words
that follow it. Its tables send one customer each to the parent restaurant that
all of them share. Sweeps of a Gibbs sampler seat the customers of every pair of
words again, given how all others sit, and the seatings of the later sweeps are
averaged. A pair seen once has one table in any seating and needs no draw.

Texts are kept in blocks of a few megabytes. A block sends each of its different
pairs once, packed with others, to the bucket that their hash chooses. There the
pairs of all blocks are counted, and only their places in the bucket are kept.
The places are later answered with the pairs' customers, less the discount of
their tables. So neither a frequent pair nor the number of tokens makes rows. Words and pairs stay in tables that grow with the corpus; only
the states of the most frequent words are broadcast, in bounded number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import shared_folder
from .batches import pieces, shared
from .hashing import byte_values, hashed_words, mixed

#: How many words are broadcast, the most frequent first; all others are looked up in joins.
FREQUENT_WORDS = 1 << 17
#: About how many tokens a bucket of pairs stands for.
BUCKET = 1 << 20
WORD_BYTES = byte_values(lambda b: b not in (9, 10, 11, 12, 13, 32))
END = np.uint64(1)
PIECE = 4 << 20
PAIR = ["context", "word"]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by END, and the number of tokens of each text."""
    # A few texts at a time, as hashing takes many times their memory.
    parts = [hashed_words(part.column(0), WORD_BYTES) for part in pieces(pa.record_batch([texts], ["text"]), 0, PIECE // 8)]
    words, counts = (np.concatenate(c) for c in zip(*parts))
    return np.insert(mixed(words) | np.uint64(2), np.cumsum(counts), END), counts + 1


def pack(values: np.ndarray) -> bytes:
    """Compress 8-byte values, all first bytes first; small and repeated ones shrink most."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def unpack(packed: list[bytes], sizes: list[int], dtype: type) -> np.ndarray:
    """The values of several packs, one after the other."""
    planes = [np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8).reshape(8, n).T for data, n in zip(packed, sizes)]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, 8), np.uint8), *planes])).view(dtype).ravel()


def pack_repeated(values: np.ndarray) -> bytes:
    """Compress numbers of which few differ: each different one once, and where it stands."""
    different, at = np.unique(values.astype(np.float64), return_inverse=True)
    return len(different).to_bytes(8, "little") + pack(np.concatenate([different.view(np.int64), at]))


def unpack_repeated(packed: bytes, size: int) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    both = unpack([packed[8:]], [n + size], np.int64)
    return both[:n].view(np.float64)[both[n:]]


def pair_hash(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes that sort pairs by context first, so that neighbours pack well."""
    contexts = contexts.view(np.uint64)
    first = np.where(contexts < FREQUENT_WORDS, contexts, contexts >> np.uint64(46))
    return first << np.uint64(46) | mixed(mixed(contexts) + words.view(np.uint64)) >> np.uint64(18)


def different_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different hashes in order, where one of each stands, and which of them each pair has."""
    different, which = np.unique(hashes, return_inverse=True)
    at = np.empty(len(different), np.int64)
    at[which] = np.arange(len(which))
    return different, at, which


def contexts_of(words: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The word before each word; the first of a text follows an end."""
    before = np.roll(words, 1)
    before[np.cumsum(sizes) - sizes] = end
    return before


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts pairs of one bucket side by side, the buckets that occur, and where each starts."""
    # Small types sort much faster.
    bucket = ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    return order, *np.unique(bucket[order], return_index=True)


@dataclass
class Codes:
    """Short codes for words: frequent ones by rank from 0, all others by a negative hash."""

    words: np.ndarray
    ranks: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        rare = (words | np.uint64(1 << 63)).view(np.int64)
        if not len(self.words):
            return rare
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.ranks[at], rare)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take, when ``opening`` is the weight of a new table.

    They come in one by one at first and in growing parties later, so a dish
    with a billion customers needs a few hundred draws.
    """
    tables = np.minimum(customers, 1)
    live = np.flatnonzero(customers > 1)
    seated = np.ones(len(live))
    while len(live):
        party = np.minimum(np.maximum(1, seated // 16), customers[live] - seated)
        taken = tables[live]
        chance = opening[live] / (opening[live] + seated - discount * taken)
        tables[live] = taken + random.binomial(party.astype(np.int64), chance)
        seated = seated + party
        on = seated < customers[live]
        live, seated = live[on], seated[on]
    return tables


def seated(rows: DataFrame, customers: str, sweep: int, discount: float) -> DataFrame:
    """``rows`` with ``tables`` drawn for their ``customers``; the column ``opening`` goes."""
    names = [c for c in rows.columns if c not in ("opening", "tables")]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([sweep, TaskContext.get().partitionId()])
        for batch in batches:
            n, opening = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in (customers, "opening"))
            tables = seat(n.astype(np.int64), opening, discount, random)
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in names), pa.array(tables)], [*names, "tables"])

    return rows.mapInArrow(draw, ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names), "tables long"]))


@dataclass
class Seating:
    """A trained model.

    ``pairs``: context, word and ``own``, the customers of the pair less the
    discount of their tables, for all pairs with several customers.
    ``words``: code, count ``n``, ``opened`` (tables in the word's own
    restaurant) and ``p`` (its probability in the parent). ``fresh`` is the
    parent's probability of any word that training texts do not have.
    """

    pairs: DataFrame
    words: DataFrame
    fresh: float
    discount: float
    strength: float


@dataclass
class States:
    """What is known of some words: frequent ones at the place of their code, then others in order of theirs, then any unknown word."""

    frequent: int
    others: np.ndarray
    n: np.ndarray
    opened: np.ndarray
    p: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, n: np.ndarray, opened: np.ndarray, p: np.ndarray, fresh: float) -> States:
        order = np.argsort(codes)
        others = codes[order][codes[order] < 0]
        frequent = int(codes.max(initial=-1)) + 1
        at = np.where(codes < 0, frequent + np.searchsorted(others, codes), codes)
        made = cls(frequent, others, *(np.full(frequent + len(others) + 1, v, float) for v in (0, 0, fresh)))
        made.n[at], made.opened[at], made.p[at] = n, opened, p
        return made

    def places(self, codes: np.ndarray) -> np.ndarray:
        unknown = len(self.p) - 1
        places = np.where((codes >= 0) & (codes < self.frequent), codes, unknown)
        rare = np.flatnonzero(codes < 0)
        if len(self.others) and len(rare):
            at = np.minimum(np.searchsorted(self.others, codes[rare]), len(self.others) - 1)
            places[rare] = np.where(self.others[at] == codes[rare], self.frequent + at, unknown)
        return places

    def probabilities(self, own: np.ndarray, contexts: np.ndarray, words: np.ndarray, discount: float, strength: float) -> np.ndarray:
        """Probability of each word after its context, when ``own`` is what the pair itself has."""
        at = self.places(contexts)
        return (own + (strength + discount * self.opened[at]) * self.p[self.places(words)]) / (strength + self.n[at])


def with_words(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Add what ``words`` holds on the context (``followed``, ``opened``) and on the word (``n``, ``p``) of each pair."""

    def meet(some: DataFrame, of: DataFrame, hint) -> DataFrame:
        contexts = of.select(F.col("code").alias("context"), F.col("n").alias("followed"), "opened")
        return some.join(hint(contexts), "context", "left").join(hint(of.select(F.col("code").alias("word"), "n", "p")), "word", "left")

    frequent = (F.col("context") >= 0) & (F.col("word") >= 0)
    return meet(pairs.where(frequent), words.where("code >= 0"), F.broadcast).unionByName(meet(pairs.where(~frequent), words, lambda df: df))


def train(pairs: DataFrame, words: DataFrame, at: str, sweeps: int, discount: float, strength: float) -> Seating:
    """Seat the customers of ``pairs``, with the counts ``n`` of all ``words`` by code.

    ``pairs`` holds context, word and ``customers`` of each pair with several;
    rows without a context or word are passed over.

    Each token is followed by one other, the end of a text by the start of the
    next, so a word has as many customers in its restaurant as occurrences.
    Those that no pair with several has are of pairs with one.
    A word that occurs once has one customer and one guest, each at a table of
    its own in any seating, so such words stay out of the sweeps.
    Tables of each sweep are written below ``at``.
    """
    spark = pairs.sparkSession
    written = lambda df, name: (df.write.parquet(f"{at}/{name}", compression="zstd"), spark.read.parquet(f"{at}/{name}"))[1]
    distinct, once = words.agg(F.count("*"), F.count_if(F.col("n") == 1)).first()
    several = written(words.where("n > 1"), "several")

    def by_word(seats: DataFrame) -> DataFrame:
        """Tables in each word's own restaurant, and those that serve it in all others."""
        none = F.lit(0).cast("long")
        own = F.struct(F.col("context").alias("code"), F.col("tables").alias("opened"), none.alias("guests"))
        serving = F.struct(F.col("word").alias("code"), none.alias("opened"), F.col("tables").alias("guests"))
        return seats.select(F.inline(F.array(own, serving))).groupBy("code").agg(F.sum("opened").alias("opened"), F.sum("guests").alias("guests"))

    live = pairs.where("context IS NOT NULL AND word IS NOT NULL").select(*PAIR, "customers", F.lit(1).cast("long").alias("tables"), F.lit(0).cast("long").alias("kept"))
    paired = several.join(by_word(live.withColumn("tables", F.col("customers"))), "code", "left")
    single = written(paired.select("code", *[(F.col("n") - F.coalesce(c, F.lit(0))).alias(c) for c in ("opened", "guests")]), "single")
    parent_tables, kept = distinct, []
    for sweep in range(sweeps + 1):
        seats = by_word(live).unionByName(single).groupBy("code").agg(F.sum("opened").cast("double").alias("opened"), F.sum("guests").alias("guests"))
        opening = (strength + discount * parent_tables) / (distinct + 1)
        parent = written(seated(several.join(seats, "code").withColumn("opening", F.lit(opening)), "guests", sweep, discount), f"parent-{sweep}")
        parent_tables, guests = (once + n for n in parent.agg(F.coalesce(F.sum("tables"), F.lit(0)), F.coalesce(F.sum("guests"), F.lit(0))).first())
        fresh = (strength + discount * parent_tables) / (distinct + 1) / (strength + guests)
        p = (F.col("guests") - discount * F.col("tables")) / F.lit(float(strength + guests)) + F.lit(fresh)
        state = parent.select("code", "n", "opened", p.alias("p"))
        if sweep > sweeps // 2:
            kept.append((state, fresh, (1 - discount) / (strength + guests) + fresh))
        if sweep < sweeps:
            weight = (strength + discount * F.col("opened")) * F.col("p")
            drawn = with_words(live, state).select(*PAIR, "customers", "kept", weight.alias("opening"))
            keep = F.col("tables") if sweep + 1 > sweeps // 2 else F.lit(0)
            live = written(seated(drawn, "customers", sweep, discount).withColumn("kept", F.col("kept") + keep), f"seats-{sweep}")
    states = kept[0][0]
    for state, *_ in kept[1:]:
        states = states.unionByName(state)
    averaged = written(states.groupBy("code").agg(F.first("n").alias("n"), F.avg("opened").alias("opened"), F.avg("p").alias("p")), "words-seated")
    own = live.select(*PAIR, (F.col("customers") - F.lit(discount / len(kept)) * F.col("kept")).alias("own"))
    fresh, p_once = (sum(values) / len(kept) for values in list(zip(*kept))[1:])
    singular = words.where("n = 1").select("code", "n", F.lit(1.0).alias("opened"), F.lit(p_once).alias("p"))
    return Seating(own, averaged.unionByName(singular), fresh, discount, strength)


ASKED = "bucket long, block long, size int, contexts binary, words binary, customers binary"
COUNTED = "context long, word long, customers long, bucket long, block long, size int, places binary"


def packed_by_bucket(hashes: np.ndarray, buckets: int, block: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that has some of these pairs or words, with their values in each column."""
    order, used, starts = by_bucket(hashes, buckets)
    parts = np.split(order, starts[1:]) if len(used) else []
    packed = [pa.array([(pack_repeated if values.dtype == float else pack)(values[part]) for part in parts], pa.binary()) for values in columns.values()]
    sizes = pa.array([len(part) for part in parts], pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array([block] * len(used), pa.int64()), sizes, *packed], ["bucket", "block", "size", *columns])


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each block as a row, with its words and the number of words of each text."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(at)[i] for at, name in enumerate(batch.schema.names)}
            sizes = row["sizes"].values.to_numpy()
            yield row, unpack([row["words"].as_py()], [int(sizes.sum())], np.int64), sizes


def asked_pairs(blocks: DataFrame, end: int, buckets: int) -> DataFrame:
    """The different pairs of each block with their customers there, packed by bucket."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, sizes in blocks_of(batches):
            contexts = contexts_of(words, sizes, end)
            hashes, first, which = different_pairs(pair_hash(contexts, words))
            training = np.repeat(row["training"].values.to_numpy(zero_copy_only=False), sizes)
            customers = np.bincount(which[training], minlength=len(first))
            pairs = {"contexts": contexts[first], "words": words[first], "customers": customers.astype(np.int64)}
            yield packed_by_bucket(hashes, buckets, row["block"].as_py(), **pairs)

    return blocks.select("block", "training", "sizes", "words").mapInArrow(ask, ASKED)


def packed_places(places: np.ndarray, customers: np.ndarray) -> bytes:
    """Pack what a block needs to know of its pairs: 0 without customers, 1 with one, else 1 more than the step from the place before."""
    steps, several = np.minimum(customers, 1), customers > 1
    steps[several] = np.diff(places[several], prepend=-1) + 1
    return pack(steps)


def count_pairs(bucket: pa.Table) -> pa.Table:
    """The pairs of a bucket that have several customers, and for each block the places of its pairs among them.

    Each block sends its pairs in order of their hashes, so that places ascend.
    """
    sizes = bucket["size"].to_pylist()
    contexts, words, found = (unpack(bucket[c].to_pylist(), sizes, np.int64) for c in ("contexts", "words", "customers"))
    _, first, which = different_pairs(pair_hash(contexts, words))
    customers = np.bincount(which, found, len(first)).astype(np.int64)
    several = customers > 1
    places = np.cumsum(several) - 1
    parts = [packed_places(places[part], customers[part]) for part in np.split(which, np.cumsum(sizes)[:-1])]
    pairs = pa.table({"context": contexts[first[several]], "word": words[first[several]], "customers": customers[several]})
    blocks = pa.table({"bucket": bucket["bucket"], "block": bucket["block"], "size": bucket["size"], "places": pa.array(parts, pa.binary())})
    return pa.concat_tables([pairs, blocks], promote_options="default")


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of many batches at once, so that each bucket gets few packs."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BUCKET:
            yield [np.concatenate([b.column(i).to_numpy() for b in waiting]) for i in range(batch.num_columns)]
            waiting = []
    if waiting:
        yield [np.concatenate([b.column(i).to_numpy() for b in waiting]) for i in range(waiting[0].num_columns)]


def model_and_blocks(bucket: pa.Table) -> tuple[pa.Table, pa.Table]:
    """What the model sent to a bucket, and what the blocks ask there."""
    is_model = pa.compute.equal(bucket["block"], -1)
    return bucket.filter(is_model), bucket.filter(pa.compute.invert(is_model))


def all_repeated(rows: pa.Table, column: str) -> np.ndarray:
    """The numbers of all rows, one row after the other."""
    return np.concatenate([np.zeros(0), *map(unpack_repeated, rows[column].to_pylist(), rows["size"].to_pylist())])


def answered_words(blocks: DataFrame, words: DataFrame, fresh: float, buckets: int) -> DataFrame:
    """For each block and bucket, the states of the block's different rare words, in order of their codes."""
    states = ("n", "opened", "p")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found, _ in blocks_of(batches):
            rare = np.unique(found[found < 0])
            yield packed_by_bucket(mixed(rare.view(np.uint64)), buckets, row["block"].as_py(), codes=rare)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, *values in gathered(batches):
            yield packed_by_bucket(mixed(codes.view(np.uint64)), buckets, -1, codes=codes, **dict(zip(states, values)))

    def answer(bucket: pa.Table) -> pa.Table:
        model, rows = model_and_blocks(bucket)
        known = States.of(unpack(model["codes"].to_pylist(), model["size"].to_pylist(), np.int64), *(all_repeated(model, c) for c in states), fresh)
        asked = [known.places(unpack([codes], [size], np.int64)) for codes, size in zip(rows["codes"].to_pylist(), rows["size"].to_pylist())]
        found = {c: pa.array([pack_repeated(getattr(known, c)[at]) for at in asked], pa.binary()) for c in states}
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "size": rows["size"], **found})

    asked = blocks.select("block", "sizes", "words").mapInArrow(ask, "bucket long, block long, size int, codes binary")
    known = words.select("code", *[F.col(c).cast("double") for c in states])
    sent = known.mapInArrow(send, "bucket long, block long, size int, codes binary, n binary, opened binary, p binary")
    answers = asked.unionByName(sent, allowMissingColumns=True).groupBy("bucket")
    return answers.applyInArrow(answer, "block long, bucket long, size int, n binary, opened binary, p binary")


def answered_pairs(places: DataFrame, model: Seating, buckets: int) -> DataFrame:
    """For each block and bucket, ``own`` of the pairs in the order in which they were asked."""
    discount = model.discount

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts, words, own in gathered(batches):
            hashes = pair_hash(contexts, words)
            yield packed_by_bucket(hashes, buckets, -1, places=hashes, own=own)

    def answer(bucket: pa.Table) -> pa.Table:
        pairs, rows = model_and_blocks(bucket)
        hashes, own = unpack(pairs["places"].to_pylist(), pairs["size"].to_pylist(), np.uint64), all_repeated(pairs, "own")
        # Places count the pairs with several customers in the order of their hashes.
        own = own[np.argsort(hashes)]
        answers = []
        for packed, size in zip(rows["places"].to_pylist(), rows["size"].to_pylist()):
            steps = unpack([packed], [size], np.int64)
            values, several = steps * (1 - discount), steps > 1
            values[several] = own[np.cumsum(steps[several] - 1) - 1]
            answers.append(pack_repeated(values))
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "size": rows["size"], "own": pa.array(answers, pa.binary())})

    seated = model.pairs.select(*PAIR, "own").mapInArrow(send, "bucket long, block long, size int, places binary, own binary")
    return places.unionByName(seated, allowMissingColumns=True).groupBy("bucket").applyInArrow(answer, "block long, bucket long, size int, own binary")


def score_texts(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    sweeps: int = 3,
    discount: float = 0.7,
    strength: float = 2.0,
) -> DataFrame:
    """Score every whole text by a model of those rows where ``training`` holds.

    Tokens are runs without ASCII white space, A-Z in lower case, and one end.
    Returns for each row the id, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (log10 probability
    under add-one word frequencies), ``score`` (under the model) and
    ``perplexity``. NULL and empty texts have the end only. Rows with equal or
    NULL ids are scored each for itself. Without training texts every word is
    unknown. Words are told apart by 63-bit hashes.
    """
    spark = docs.sparkSession
    at = shared_folder(spark, "language-model")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 0, PIECE):
                words, n = np.unique(tokens(piece.column(0))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    rows.where("training").select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{at}/words", compression="zstd")
    words = spark.read.parquet(f"{at}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    by_hash = np.argsort(top)
    codes = Codes(top[by_hash], by_hash)
    sent = shared(spark, codes)

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(sent().of(batch.column(0).to_numpy().view(np.uint64))), batch.column(1)], ["code", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = sent(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, 1, PIECE):
                found, sizes = tokens(piece.column(1))
                whole = pa.array([0, len(sizes)], pa.int32())
                lists = [pa.ListArray.from_arrays(whole, c) for c in (piece.column(0), piece.column(2), pa.array(sizes))]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *lists, pa.array([pack(known.of(found))], pa.binary())], ["block", "ids", "training", "sizes", "words"])
                block += 1

    id_type = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(encode, f"block long, ids array<{id_type}>, training array<boolean>, sizes array<long>, words binary").write.parquet(f"{at}/texts")
    blocks = spark.read.parquet(f"{at}/texts")
    end = int(codes.of(np.array([END]))[0])

    buckets = int(total) // BUCKET + 1
    asked_pairs(blocks, end, buckets).groupBy("bucket").applyInArrow(count_pairs, COUNTED).write.parquet(f"{at}/pairs")
    counted = spark.read.parquet(f"{at}/pairs")
    model = train(counted.where("block IS NULL").select(*PAIR, "customers"), words.mapInArrow(recode, "code long, n long"), at, sweeps, discount, strength)
    top_states = model.words.where("code >= 0").toPandas()
    frequent = shared(spark, [top_states[c].to_numpy() for c in ("code", "n", "opened", "p")])
    fresh = model.fresh

    def in_order(answers: pa.ListScalar, column: str, order: np.ndarray) -> np.ndarray:
        """The answers of all buckets, put where ``order`` took the questions from."""
        values = np.empty(len(order))
        if len(order):
            values[order] = np.concatenate([unpack_repeated(a[column], a["size"]) for a in sorted(answers.as_py(), key=lambda a: a["bucket"])])
        return values

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = frequent()
        for row, found, sizes in blocks_of(batches):
            rare = np.unique(found[found < 0])
            order = by_bucket(mixed(rare.view(np.uint64)), buckets)[0]
            states = States.of(*(np.concatenate(c) for c in zip(top, [rare, *(in_order(row["states"], c, order) for c in ("n", "opened", "p"))])), fresh)
            contexts = contexts_of(found, sizes, end)
            pairs, which = np.unique(pair_hash(contexts, found), return_inverse=True)
            own = in_order(row["answers"], "own", by_bucket(pairs, buckets)[0])
            p = states.probabilities(own[which], contexts, found, discount, strength)
            n = states.n[states.places(found)]
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(v, starts) for v in ((n > 0).astype(np.int64), np.log10((n + 1) / (total + distinct + 1)), np.log10(p))]
            yield pa.RecordBatch.from_arrays([row["ids"].values, pa.array(sizes), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    places = counted.where("block IS NOT NULL").select("bucket", "block", "size", "places")
    answers = answered_pairs(places, model, buckets).groupBy("block").agg(F.collect_list(F.struct("bucket", "size", "own")).alias("answers"))
    states = answered_words(blocks, model.words.where("code < 0"), fresh, buckets).groupBy("block").agg(F.collect_list(F.struct("bucket", "size", "n", "opened", "p")).alias("states"))
    scored = blocks.select("block", "ids", "sizes", "words").join(answers, "block").join(states, "block", "left")
    return scored.mapInArrow(score, f"id {id_type}, n_tokens long, n_known long, base_score double, score double").select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(int(total)).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
