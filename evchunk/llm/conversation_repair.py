"""Damaged conversations repaired by the cheapest edits.

A repaired conversation reads: perhaps a system turn, then user and assistant turns in
alternation, ending with the assistant; or it is empty.  Turns can be kept, given another
role, deleted or inserted, each at a cost, and of all cheapest repairs the one whose edits
spell the smallest string is taken (D, I, K, R for delete, insert, keep, rerole).

The costs of what is still to be done are computed from the last turn backwards, one number
for each state the conversation can be in.  Of these vectors only every n-th is stored, n
being about the square root of the number of turns.  Walking forwards, the vectors between
two stored ones are computed again, and an edit is taken if it leads from a cost to the cost
that remains.  The edits of a conversation are one string, so its turns are planned in one
task, which holds one byte a turn; texts only stream through.

A turn is blank without any word, duplicate if the same role said the same before, and
truncated if its last word has no end mark; the first that holds counts.

Defined results for odd input: a null role or text counts as one space; a null turn comes
first, and equal turns are ordered by role and text, repeated rows being kept; rows without a
conversation id form one conversation; an unknown role is judged by its first letter; an
empty table gives an empty result; extra columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evchunk.context import ship_package
from evchunk.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
NEVER = 1 << 60

#: States: nothing yet, after the system, after a user, after an assistant.
BEGIN, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The one role that can be inserted or assigned in each state, and the state it leads to.
SPEAKS_NEXT = ("user", "user", "assistant", "user")
THEN = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
ORDERLY = ("su", "ua", "au")

Turn = tuple[str, int]
Costs = tuple[int, ...]

BATCH_ROWS = 2000
PLANS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
REPAIRED = "conv_id long, place long, role string, text string, edit string"


def _kept(state: int, initial: str) -> int | None:
    """State after a turn that keeps its role, if the role may speak now."""
    if state == BEGIN and initial == "s":
        return AFTER_SYSTEM
    return THEN[state] if initial == SPEAKS_NEXT[state][0] else None


def _with_insertions(costs: Sequence[int]) -> Costs:
    """The same costs where turns may be inserted first; more than two in a row never pay."""
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[THEN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


AT_END = _with_insertions([0, NEVER, NEVER, 0])


def _edits(turn: Turn, after: Costs, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn in a state: the edit, its whole cost, and the next state."""
    initial, fault = turn
    yield "D", DELETE_COST + after[state], state
    if fault in (BLANK, DUPLICATE):
        return
    penalty = TRUNCATED_COST if fault == TRUNCATED else 0
    kept = _kept(state, initial)
    if kept is not None:
        yield "K", penalty + after[kept], kept
    yield "R", REROLE_COST + penalty + after[THEN[state]], THEN[state]


def _before(turn: Turn, after: Costs) -> Costs:
    return _with_insertions([min(cost for _, cost, _ in _edits(turn, after, state)) for state in range(len(THEN))])


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """Cost and edits of the best repair of turns given as role initial and fault."""
    step = isqrt(len(turns)) + 1
    costs, checkpoints = AT_END, {}
    for at in range(len(turns) - 1, -1, -1):
        if (at + 1) % step == 0 or at + 1 == len(turns):
            checkpoints[at // step] = costs
        costs = _before(turns[at], costs)
    total, state, edits = costs[BEGIN], BEGIN, []
    here = costs
    for block in range(-(-len(turns) // step)):
        part = turns[block * step : (block + 1) * step]
        remaining = [checkpoints[block]]
        for turn in reversed(part):
            remaining.append(_before(turn, remaining[-1]))
        remaining.reverse()
        for turn, here, after in zip(part, remaining, remaining[1:]):
            while True:
                tight = {edit: then for edit, cost, then in _edits(turn, after, state) if cost == here[state]}
                if here[state] == INSERT_COST + here[THEN[state]]:
                    tight["I"] = THEN[state]
                edit = min(tight)
                edits.append(edit)
                state = tight[edit]
                if edit != "I":
                    break
    while AT_END[state]:
        edits.append("I")
        state = THEN[state]
    return total, "".join(edits)


def _fault() -> Column:
    return (
        F.when(~F.col("text").rlike(WORD), BLANK)
        .when(F.col("_copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(ENDED), TRUNCATED)
        .otherwise(SOUND)
    )


def judged_turns(turns: DataFrame) -> DataFrame:
    """The turns in order (``place``, from 1 in each conversation) with the ``fault`` of each."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    ).repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(in_order).cast("long"))
    copies = placed.withColumn("_copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")))
    return copies.withColumn("fault", _fault()).drop("_copy")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*waiting)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    for row in rows:
        waiting.append(row)
        if len(waiting) >= BATCH_ROWS:
            yield batch()
            waiting.clear()
    if waiting:
        yield batch()


def _plan(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
    turns: list[Turn] = []
    known: dict[Turn, Turn] = {}
    faults, illegal, gaps, last, before = [0] * 4, 0, 0, None, None
    for _, turn, initial, fault in rows:
        faults[fault] += 1
        illegal += before is not None and before + initial not in ORDERLY
        gaps += last is not None and turn > last and turn - last - 1
        last, before = turn, initial
        turns.append(known.setdefault((initial, fault), (initial, fault)))
    cost, audit = cheapest_edits(turns)
    return conv_id, int(gaps), faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, audit


def repair_plans(judged: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, and cost and edits of its repair."""
    ship_package(judged.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in
                        ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_plan(key, rows) for key, rows in groupby(_rows(batches), lambda r: r[0])), schema)

    in_order = judged.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return in_order.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInArrow(run, PLANS)


def _repair(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply the edits, which come as the text of the first row, to the rows after it."""
    audit = next(rows)[3]
    state = BEGIN
    place = 0
    for edit in audit:
        role, text = (SPEAKS_NEXT[state], "") if edit == "I" else next(rows)[2:]
        if edit == "D":
            continue
        if edit == "R":
            role = SPEAKS_NEXT[state]
        state = _kept(state, role[:1])
        place += 1
        yield conv_id, place, role, text, edit


def repaired_turns(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn and in order within each partition, with the edit that made each turn."""
    ship_package(judged.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), *[(c, pa.string()) for c in ("role", "text", "edit")]])
    edits = plans.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = edits.union(judged.select("conv_id", "place", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_conversation = groupby(_rows(batches), lambda r: r[0])
        return _batches((row for key, group in by_conversation for row in _repair(key, group)), schema)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, REPAIRED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for key, turns in groupby(_rows(batches), lambda r: r[0]):
            digest = hashlib.sha256()
            for _, place, role, text, _ in turns:
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield key, digest.hexdigest()

    return _batches(rows(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, one row for each ``conv_id`` of ``conversations``.

    A conversation of which no turn is left gets zeros, no edits and the digest of nothing.
    """
    judged = stored(judged_turns(turns), "conversation-turns")
    plans = stored(repair_plans(judged), "conversation-plans")
    digests = repaired_turns(judged, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    asked = conversations.select(F.col("conv_id").cast("long").alias("_asked")).distinct()
    found = asked.join(plans, F.col("_asked").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    with_digest = found.join(digests, F.col("_asked").eqNullSafe(F.col("conv_id")), "left")
    return with_digest.select(
        F.col("_asked").alias("conv_id"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
