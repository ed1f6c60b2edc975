"""Repair conversations so that user and assistant take turns, at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Turns may be kept, given another role (cost 3), deleted (4) or
inserted without text (3). Blank and repeated turns must go, and keeping a turn that
breaks off in mid-sentence costs 3 more.

The cheapest edits come from dynamic programming over runs of turns with equal role
and fault. What a turn does to the cost of each state is a min-plus matrix; a run
applies cached binary powers of it. A second walk then unrolls the choices.

Each conversation is read by one task as a stream of sorted rows. In memory it keeps
a few bytes for each turn, not the texts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.order import settled

RELABEL, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
NEVER = float("inf")

# What has been said so far: nothing, the system turn, a user turn, or a whole pair.
START, SYSTEM, ASKED, ANSWERED = STATES = range(4)
AFTER = {"s": {START: SYSTEM}, "u": {START: ASKED, SYSTEM: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}
NEXT = AFTER["u"] | AFTER["a"]

PLAN = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string"
)
REPAIRED = "conv_id bigint, place bigint, turn bigint, role string, text string"
ROWS_PER_BATCH = 4096

Costs = tuple[float, float, float, float]
Matrix = tuple[Costs, Costs, Costs, Costs]


@functools.cache
def _moves(symbol: str) -> dict[str, tuple[int, dict[int, int]]]:
    """Edits of a turn: their cost, and the state that each state turns into. ``symbol``: role initial and fault."""
    role, fault = symbol
    edits = {"D": (DELETE, {state: state for state in STATES})}
    if fault not in "bd":
        more = BROKEN_OFF if fault == "t" else 0
        edits |= {"K": (more, AFTER.get(role, {})), "R": (RELABEL + more, NEXT)}
    return edits


def _product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in STATES) for j in STATES) for i in STATES)


def _apply(a: Matrix, costs: Costs) -> Costs:
    return tuple(min(a[i][j] + costs[j] for j in STATES) for i in STATES)


@functools.cache
def _inserts() -> Matrix:
    """Cost from state to state by inserted turns alone."""
    one = tuple(tuple(0 if i == j else INSERT if NEXT[i] == j else NEVER for j in STATES) for i in STATES)
    return _product(_product(one, one), one)


@functools.cache
def _power(symbol: str, k: int) -> Matrix:
    """The min-plus matrix of 2**k turns in a row."""
    if k:
        return _product(_power(symbol, k - 1), _power(symbol, k - 1))
    edits = _moves(symbol).values()
    turn = tuple(tuple(min((c for c, to in edits if to.get(i) == j), default=NEVER) for j in STATES) for i in STATES)
    return _product(_inserts(), turn)


@functools.lru_cache(1 << 16)
def _edits(symbol: str, state: int, costs: Costs) -> tuple[str, int]:
    """The cheapest edits at a turn, and the state after them. ``costs``: of all that follows, by state.

    Of several, the ones that come first in the alphabet.
    """
    here, made = _apply(_power(symbol, 0), costs), ""
    while True:
        options = {edit: (cost + costs[to[state]], to[state]) for edit, (cost, to) in _moves(symbol).items() if state in to}
        options["I"] = (INSERT + here[NEXT[state]], NEXT[state])
        edit = min(edit for edit, (cost, _) in options.items() if cost == here[state])
        made, state = made + edit, options[edit][1]
        if edit != "I":
            return made, state


@functools.lru_cache(1 << 16)
def _before(symbol: str, k: int, costs: Costs) -> tuple[Costs, float]:
    """Costs before 2**k more turns, less the smallest, and that. Few differences of costs occur."""
    costs = _apply(_power(symbol, k), costs)
    return tuple(c - min(costs) for c in costs), min(costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits (K, R, D, I in order) that repair a conversation of ``runs`` (symbol, turns)."""
    end = tuple(_inserts()[i][START] if i == START else _inserts()[i][ANSWERED] for i in STATES)
    after, total = [end], 0  # costs of what follows each run, from the last run to the first
    for symbol, n in reversed(runs):
        costs = after[-1]
        for k in range(n.bit_length()):
            if n >> k & 1:
                costs, least = _before(symbol, k, costs)
                total += least
        after.append(costs)
    total, state, made = total + after.pop()[START], START, []
    for symbol, n in runs:
        steps = [after.pop()]
        for _ in range(n - 1):
            steps.append(_before(symbol, 0, steps[-1])[0])
        for costs in reversed(steps):
            edits, state = _edits(symbol, state, costs)
            made.append(edits)
    return int(total), "".join(made) + "I" * (end[state] // INSERT)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_PER_BATCH):
            yield from zip(*[column.to_pylist() for column in batch.slice(at, ROWS_PER_BATCH).columns])


def _batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size. ``columns``: names and types as in a Spark schema."""
    types = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) == ROWS_PER_BATCH or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _planned(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For sorted rows (conv_id, turn, role initial, fault): one row of ``PLAN`` for each conversation."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        runs: list[list] = []
        faults = dict.fromkeys("bdt", 0)
        first = last = before = None
        distinct = illegal = 0
        for _, turn, role, fault in turns:
            if turn is not None:
                first = turn if first is None else first
                distinct += turn != last
                last = turn
            illegal += before is not None and before + role not in ("su", "ua", "au")
            before = role
            if fault in faults:
                faults[fault] += 1
            symbol = (role or " ") + fault
            if runs and runs[-1][0] == symbol:
                runs[-1][1] += 1
            else:
                runs.append([symbol, 1])
        cost, audit = cheapest_edits(runs)
        gaps = 0 if first is None else last - first + 1 - distinct
        yield conv_id, gaps, *faults.values(), illegal, cost, audit


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For rows (conv_id, audit, turn, role, text), of which the first of each conversation has the audit."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        edits = iter(next(turns)[1])
        place, asked = 0, False
        for _, _, turn, role, text in chain(turns, [(None,) * 5]):  # the last for turns inserted at the end
            for edit in edits:
                if edit == "I":
                    new = (None, "assistant" if asked else "user", "")
                elif edit == "R":
                    new = (turn, "assistant" if asked else "user", text)
                else:
                    new = (turn, role, text)
                if edit != "D":
                    yield conv_id, place, *new
                    place, asked = place + 1, new[1][:1] == "u"
                if edit != "I":
                    break




def _hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For rows of ``REPAIRED`` in order: conv_id and the SHA-256 of its lines ``role:text``."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, _, role, text in turns:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _whole(turns: DataFrame) -> DataFrame:
    """The columns that count, nulls in role and text as one space. Turns with equal numbers are ordered by content."""
    filled = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    conv_id, turn = (F.col(name).cast("bigint").alias(name) for name in ("conv_id", "turn"))
    return turns.select(conv_id, turn, *filled).withColumn("digest", F.md5("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` (conv_id, turn, role, text): its faults and the cheapest edits.

    Turns are taken in the order of their numbers, those without one first. Returns

    - gaps: numbers missing between the first and the last turn
    - blank, duplicate, truncated: turns by their first fault: no text, the same role
      and text as an earlier turn, text that ends without ``.``, ``!`` or ``?``
    - illegal: neighbours that may not follow each other
    - cost and audit: of the edits, as letters in order: Keep, Relabel, Delete, Insert
    """
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    broken_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z")
    rows = _whole(turns).withColumns({"blank": blank, "broken_off": broken_off}).drop("text")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "b").when(seen, "d").when(F.col("broken_off"), "t").otherwise("k")
    rows = rows.select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    rows = _by_conversation(rows, "turn", "role", "digest").select("conv_id", "turn", F.left("role", F.lit(1)), "fault")
    return rows.mapInArrow(lambda batches: _batches(_planned(_rows(batches)), PLAN), PLAN)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that are left after the edits of ``plan_repairs``, with inserted ones, numbered by ``place``.

    Rows of a conversation follow each other in one partition. Inserted turns have no
    ``turn`` number and an empty text.
    """
    rows = _whole(turns).withColumn("audit", F.lit(None).cast("string"))
    rows = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    rows = rows.withColumn("later", F.col("audit").isNull())
    rows = _by_conversation(rows, "later", "turn", "role", "digest").select("conv_id", "audit", "turn", "role", "text")
    return rows.mapInArrow(lambda batches: _batches(_repaired(_rows(batches)), REPAIRED), REPAIRED)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conversation that ``conversations`` (conv_id) names, and a digest of the repaired one.

    Conversations without turns have zeros, an empty audit and the digest of nothing.
    """
    plans = settled(plan_repairs(turns), "conversation-plans")
    digest = "conv_id bigint, repaired_sha256 string"
    digests = repair_conversations(turns, plans).mapInArrow(lambda batches: _batches(_hashed(_rows(batches)), digest), digest)
    found = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    for part in (plans, digests):
        found = found.join(part, F.col("id").eqNullSafe(part["conv_id"]), "left").drop("conv_id")
    numbers = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
    found = found.na.fill(numbers | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return found.withColumnRenamed("id", "conv_id")
