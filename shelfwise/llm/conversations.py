"""Repair the structure of chat conversations with the fewest changes.

A good conversation is an optional system turn, then user and assistant in
turn. The cheapest edits are found by iterative-deepening A*: a depth-first
search that tries edits in alphabetical order, under a growing bound of cost,
and remembers states that failed. Long conversations are searched in segments
by many tasks, for each state of the grammar that a segment can start and end
in; the cheapest way through all segments is chosen afterwards. Texts are never
collected: they stream past the chosen edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import ASCII_SPACE

SEGMENT = 10

#: States of the grammar: at the start, after the system turn, after a user's, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a turn that is made to fit, by a new role or as a new turn.
FITTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: A row's code is the initial of its role, in upper case if its text is truncated, or one of these.
MUST_GO, OTHER_ROLE = "-", "x"


def least_costs(codes: str) -> list[int]:
    """What the rows from each place on cost at least, whatever comes before them."""
    costs, after = [0], ""
    for code in reversed(codes):
        if code == MUST_GO:
            costs.append(costs[-1] + DELETE_COST)
            continue
        role = code.lower()
        # One edit, which costs 2 or more, ends two repetitions of a role at most.
        repeated = role == after and role in "ua"
        costs.append(costs[-1] + REROLE_COST * (role == OTHER_ROLE) + TRUNCATED_COST * code.isupper() + repeated)
        after = role
    return costs[::-1]


def possible_edits(code: str, state: int) -> list[tuple[str, int, int, int]]:
    """Initial, cost, rows used and state reached of each edit before or of a row, in alphabetical order."""
    edits = [("I", INSERT_COST, 0, FITTED[state])]
    if code:
        cut = TRUNCATED_COST * code.isupper()
        edits.insert(0, ("D", DELETE_COST, 1, state))
        if (state, code.lower()) in KEEP:
            edits.append(("K", cut, 1, KEEP[state, code.lower()]))
        if code != MUST_GO:
            edits.append(("R", REROLE_COST + cut, 1, FITTED[state]))
    return edits


def cheapest_edits(codes: str, entry: int, end: int | None) -> tuple[int, str] | None:
    """The cost and initials of the cheapest edits of some rows, the first in alphabetical order of equals.

    They lead from the state ``entry`` to the state ``end``, which the last row
    must reach; without ``end``, to a complete conversation. None if there is no way.
    """
    if (end == START and entry != START) or (end == SYSTEM and entry != SYSTEM and (entry != START or "s" not in codes.lower())):
        return None
    rest = least_costs(codes)
    bound, beyond = rest[0], 0
    edits = [[possible_edits(code, state) for state in range(4)] for code in codes]
    # Only a complete conversation may gain turns after its last row.
    edits.append([possible_edits("", state) if end is None else [] for state in range(4)])

    def visit(i: int, state: int, left: int) -> str | None:
        nonlocal beyond
        if i == len(codes) and (state == end or (end is None and state in COMPLETE)):
            return ""
        failed[i, state] = left
        for letter, cost, step, reached in edits[i][state]:
            needed = cost + rest[i + step]
            if needed > left:
                beyond = min(beyond, bound - left + needed)
            # A state that failed, or is being tried, cannot succeed with less left to spend.
            elif failed.get((i + step, reached), -1) < left - cost:
                found = visit(i + step, reached, left - cost)
                if found is not None:
                    return letter + found
        return None

    while True:
        failed, beyond = {}, 1 << 60
        found = visit(0, entry, bound)
        if found is not None:
            return bound, found
        bound = beyond


def ways_through(codes: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a segment for each pair of states that it can start and end in."""
    pairs = [(a, b) for a in ([START] if first else range(4)) for b in ([None] if last else range(4))]
    return [{"entry": a, "end": b, "cost": way[0], "edits": way[1]} for a, b in pairs if (way := cheapest_edits(codes, a, b))]


def cheapest_way(segments: list[list[dict]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits through all segments of a conversation, in order."""
    # Edits of one segment are never the beginning of other edits of it, so ties are settled segment by segment.
    best: dict[int | None, tuple[int, dict | None]] = {None: (0, None)}
    chosen = []
    for ways in reversed(segments):
        through: dict[int | None, tuple[int, dict]] = {}
        for way in ways:
            if way["end"] in best:
                total = way["cost"] + best[way["end"]][0]
                known = through.get(way["entry"])
                if known is None or (total, way["edits"]) < (known[0], known[1]["edits"]):
                    through[way["entry"]] = (total, way)
        best = through
        chosen.append(through)
    edits, state = [], START
    for through in reversed(chosen):
        edits.append(through[state][1]["edits"])
        state = through[state][1]["end"]
    return best[START][0], "".join(edits)


class RepairedText:
    """SHA-256 of a repaired conversation, fed with its rows in order."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state, self.digest, self.empty = edits, 0, START, hashlib.sha256(), True

    def line(self, role: bytes, text: bytes = b"") -> None:
        self.digest.update((b"" if self.empty else b"\n") + role + b":" + text)
        self.empty = False

    def fit(self, text: bytes = b"") -> None:
        self.state = FITTED[self.state]
        self.line(b"user" if self.state == USER else b"assistant", text)

    def insert(self) -> None:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            self.fit()

    def row(self, role: bytes, text: bytes) -> None:
        self.insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self.state = KEEP[self.state, role[:1].decode()]
            self.line(role, text)
        elif edit == "R":
            self.fit(text)

    def hexdigest(self) -> str:
        self.insert()
        return self.digest.hexdigest()


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Find each conversation's faults and the cheapest edits that repair it.

    Rows count in the order of turn (NULL first), role and text. Returns one row
    per conversation: ``gaps`` (missing turn numbers), rows that are ``blank``,
    else ``duplicate`` (of an earlier row), else ``truncated`` (no . ! or ? at
    the end), ``illegal`` (neighbouring roles that may not follow each other),
    ``cost`` and ``audit`` (initials of Keep, Rerole, Delete and Insert) of the
    edits, and ``repaired_sha256`` of the ``role:text`` lines after them.

    NULL roles and texts count as one space. Blank and duplicate rows go. A role
    is known by its initial. Rows with a NULL conversation form one. Other
    columns are ignored; an empty table gives an empty result.
    """
    conv_type, turn_type = (turns.schema[c].dataType.simpleString() for c in (conv_col, turn_col))
    blank = F.lit(" ")
    rows = turns.select(F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"), F.coalesce(F.col(f"`{role_col}`"), blank).alias("role"), F.coalesce(F.col(f"`{text_col}`"), blank).alias("text"))

    in_order = [F.col("turn").asc_nulls_first(), "role", "text"]
    conversation = Window.partitionBy("conv").orderBy(*in_order)
    end = F.right(F.btrim("text", F.lit(ASCII_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    known = rows.withColumn("repeat", F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1)
    known = known.select(
        "conv",
        "turn",
        (F.row_number().over(conversation) - 1).alias("place"),
        F.lead(F.lit(False), 1, True).over(conversation).alias("last"),
        F.when(end == "", "blank").when(F.col("repeat"), "duplicate").when(~end.isin(".", "!", "?"), "truncated").alias("fault"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE).alias("initial"),
        F.coalesce(~F.concat(F.lag(initial).over(conversation), initial).isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.coalesce(F.col("turn") != F.lag("turn").over(conversation), F.col("turn").isNotNull()).alias("new_turn"),
    )
    code = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    segments = known.groupBy("conv", F.floor(F.col("place") / SEGMENT).alias("segment")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))), lambda x: x["code"]), "").alias("codes"),
        F.bool_or("last").alias("last"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        count(F.col("new_turn"), "turns"),
        *[count(F.col("fault") == fault, fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("illegal"), "illegal"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Short conversations often have the same roles and faults.
        known_ways = lru_cache(1 << 16)(ways_through)
        for batch in batches:
            ways = [known_ways(codes, segment == 0, last) for codes, segment, last in zip(*(batch.column(c).to_pylist() for c in ("codes", "segment", "last")))]
            kept = [i for i, name in enumerate(batch.schema.names) if name not in ("codes", "last")]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(ways, WAYS)], [*(batch.schema.names[i] for i in kept), "ways"])

    counts = "turns long, blank long, duplicate long, truncated long, illegal long"
    searched = segments.repartition("conv", "segment").mapInArrow(
        search, f"conv {conv_type}, segment long, first_turn {turn_type}, last_turn {turn_type}, {counts}, ways array<struct<entry:int,end:int,cost:int,edits:string>>"
    )
    conversations = searched.groupBy("conv").agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
        F.array_sort(F.collect_list(F.struct("segment", "ways"))).alias("segments"),
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest_way([s["ways"] for s in segments]) for segments in batch.column("segments").to_pylist()]
            columns = [*batch.columns[:-1], pa.array([cost for cost, _ in found], pa.int64()), pa.array([edits for _, edits in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "cost", "audit"])

    facts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    repairs = conversations.mapInArrow(choose, f"conv {conv_type}, {facts}")

    # Each conversation's edits come before its rows.
    stream = repairs.unionByName(rows.withColumns({"role": F.col("role").cast("binary"), "text": F.col("text").cast("binary")}), allowMissingColumns=True)
    stream = stream.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *in_order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, current = None, None
        names = ["conv", *(f.split()[0] for f in facts.split(", "))]
        done = lambda: pa.RecordBatch.from_arrays([*row.columns, pa.array([current.hexdigest()])], [*names, "repaired_sha256"])
        for batch in batches:
            for i, (audit, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
                if audit is None:
                    current.row(role, text)
                    continue
                if row is not None:
                    yield done()
                row, current = batch.select(names).slice(i, 1), RepairedText(audit)
        if row is not None:
            yield done()

    return stream.mapInArrow(write, f"conv {conv_type}, {facts}, repaired_sha256 string").withColumnRenamed("conv", conv_col)


WAYS = pa.list_(pa.struct([("entry", pa.int32()), ("end", pa.int32()), ("cost", pa.int32()), ("edits", pa.string())]))
