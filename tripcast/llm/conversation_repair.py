"""Find faults in chat conversations and repair their structure with the cheapest edits.

A sound conversation may open with a system turn and then alternates user and assistant
turns, ending with the assistant.  Turns are kept, given another role or deleted, and empty
turns are inserted, at least total cost.

Each conversation becomes a signature with one letter per turn: its role and whether it must
go or is truncated.  Signatures are sorted by their endings, so that those which end alike
stand together and share the nodes of one automaton, built from the end.  A node knows, for
each state the conversation can be in before it, the cost to the end and the first edit of
the best way there.  It is worked out once, whatever the number of conversations that end so.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.common import stored

WHITE_SPACE = " \t\n\v\f\r"
MUST_GO, OTHER_ROLE = "x", "o"  # signature letters beside s, u, a; capitals are truncated turns

# Where a conversation stands: nothing said, or the role that spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ANSWER = (USER, USER, ASSISTANT, USER)  # the turn that an edit can supply in each state
ROLE = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
NO_WAY = 1 << 60


class Step(NamedTuple):
    """The best way to the end from one node and state; the first letter decides ties, as no
    two edits in a state share theirs."""

    cost: int
    edit: str
    state: int


def with_inserts(steps: list[Step]) -> list[Step]:
    """``steps`` where an empty turn may come first; after three of them states repeat."""
    for _ in range(3):
        steps = [min(step, Step(INSERT_COST + steps[ANSWER[s]].cost, INSERT, ANSWER[s])) for s, step in enumerate(steps)]
    return steps


END = with_inserts([Step(0, "", START), Step(NO_WAY, "", SYSTEM), Step(NO_WAY, "", USER), Step(0, "", ASSISTANT)])


def node(letter: str, after: list[Step]) -> list[Step]:
    """The node of a turn, from the node of what follows it."""
    steps = []
    for state in STATES:
        ways = [Step(DELETE_COST + after[state].cost, DELETE, state)]
        if letter != MUST_GO:
            shortfall = TRUNCATED_COST * letter.isupper()
            ways.append(Step(REROLE_COST + shortfall + after[ANSWER[state]].cost, REROLE, ANSWER[state]))
            if (kept := KEPT.get((state, letter.lower()))) is not None:
                ways.append(Step(shortfall + after[kept].cost, KEEP, kept))
        steps.append(min(ways))
    return with_inserts(steps)


def best_edits(path: list[list[Step]]) -> str:
    """The edits of the conversation whose nodes are ``path``, from its end to its first turn."""
    edits, state, at = [], START, len(path) - 1
    while step := path[at][state]:
        if not step.edit:
            return "".join(edits)
        edits.append(step.edit)
        state = step.state
        at -= step.edit != INSERT


def plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each signature; signatures come back to front, in order."""
    before, path = "", [END]
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column(0).to_pylist():
            shared = len(commonprefix([before, signature]))
            del path[shared + 1:]
            for letter in signature[shared:]:
                path.append(node(letter, path[-1]))
            before = signature
            costs.append(path[-1][START].cost)
            audits.append(best_edits(path))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         names=["ending", "cost", "audit"])


def marked_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its position in the conversation, its first fault and its signature letter.

    Turns are ordered by ``turn`` (nulls first), then role and text.  A turn is blank without
    a visible character, a duplicate if its role and text came earlier, and truncated if its
    last visible character does not end a sentence.  A null role or text is empty.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    last = F.expr(f"right(rtrim('{WHITE_SPACE}', text), 1)")
    initial, before = F.substring("role", 1, 1), F.lag("role").over(conversation)
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    placed = (rows.withColumn("position", F.row_number().over(conversation).cast("long"))
              .withColumn("illegal", before.isNotNull() & ~F.concat(F.substring(before, 1, 1), initial).isin("su", "ua", "au"))
              .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(conversation)))
              .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position"))))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(*".!?"), "truncated")
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    return (placed.withColumn("fault", fault).drop("copy")
            .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
                        .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)))


def repair_plans(marked: DataFrame) -> DataFrame:
    """One row per conversation: its faults by kind, the cost of repair and the edits in order.

    ``gaps`` counts the missing numbers between the least and the greatest ``turn``,
    ``illegal`` the neighbouring turns whose roles may not follow each other.  A conversation
    needs one letter of memory per turn here, as does its ``audit`` in the result.
    """
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    letters = F.transform(F.array_sort(F.collect_list(F.struct("position", "letter"))), lambda x: x["letter"])
    found = stored(marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"),
        F.reverse(F.array_join(letters, "")).alias("ending")))
    plans = (found.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
             .mapInArrow(plan_edits, "ending string, cost long, audit string"))
    return found.join(plans, "ending").drop("ending")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``position`` (from 1), ``role``, ``text``, ``edit``.

    The turns of a conversation come together and in order.  Its edits travel ahead of its
    turns, so a task reads both in passing and holds no conversation.
    """
    edits = plans.select("conv_id", F.lit(0).cast("long").alias("position"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = (edits.unionByName(marked.select("conv_id", "position", "role", "text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "position"))
    key = f"conv_id {marked.schema['conv_id'].dataType.simpleString()}"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, START, 0
        for batch in batches:
            source, out = [], []

            def supplied(row: int, text: str) -> None:
                nonlocal state, position
                state, position = ANSWER[state], position + 1
                source.append(row)
                out.append((position, ROLE[state], text, audit[at]))

            for row, (place, role, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                if place == 0:
                    audit, at, state, position = text, 0, START, 0
                else:
                    if audit[at] == KEEP:
                        state, position = KEPT[state, role[0]], position + 1
                        source.append(row)
                        out.append((position, role, text, KEEP))
                    elif audit[at] == REROLE:
                        supplied(row, text)
                    at += 1
                while audit[at:at + 1] == INSERT:
                    supplied(row, "")
                    at += 1
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(columns[0], pa.int64()),
                 *(pa.array(c, pa.string()) for c in columns[1:])], names=["conv_id", "position", "role", "text", "edit"])

    return rows.mapInArrow(apply, f"{key}, position long, role string, text string, edit string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines of ``role:text``: ``conv_id``, ``repaired_sha256``.

    Takes the rows of :func:`repaired_turns` as they come, and keeps no text.
    """
    key = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, current, text = None, None, None
        names = ["conv_id", "repaired_sha256"]
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for key_value, position, role, said in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if position == 1:
                    if text:
                        done.append((current, text.hexdigest()))
                    current, text = key_value, hashlib.sha256()
                else:
                    text.update(b"\n")
                text.update(f"{role}:{said}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=names)
        if text:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([text.hexdigest()])], names=names)

    return repaired.mapInArrow(digests, f"{key}, repaired_sha256 string")


def _joined(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``conv_id``; null is an id like any other."""
    return left.join(right.withColumnRenamed("conv_id", "_conv_id"),
                     F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    ``conversations`` may name more conversations in ``conv_id``: one of which no turn is
    left has zeros, no edits and the digest of an empty text, like one whose turns all go.
    """
    marked = stored(marked_turns(turns))
    plans = stored(repair_plans(marked))
    ids = (marked if conversations is None else conversations).select("conv_id").distinct()
    report = _joined(_joined(ids, plans), text_digests(repaired_turns(marked, plans)))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
