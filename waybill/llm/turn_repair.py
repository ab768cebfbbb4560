"""Repair of the turn structure of conversations with the cheapest edits.

A usable conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant. For every other one, the
cheapest way to such an order is a path through an edit lattice: a point is a
number of turns read and the role written last, a step keeps, re-labels, deletes
or inserts a turn. The path is found by a search from both ends. Spark numbers
the turns, finds their faults and carries the edits back to the texts, so Python
sees one letter for each turn and fault, never the texts.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waybill.operators.sequence import sequence_within
from waybill.session import stage

#: Prices of the edits, and what a truncated turn adds when it stays.
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Allowed next roles: (state before, role's initial, state after). The states are
#: 0 nothing written, 1 system, 2 user, 3 assistant; a conversation may end in 0 or 3.
MOVES = [(0, "s", 1), (0, "u", 2), (1, "u", 2), (2, "a", 3), (3, "u", 2)]
FINAL_STATES = (0, 3)
ROLES = {"u": "user", "a": "assistant"}

BLANKS = " \t\n\x0b\f\r"


def cheapest_edits(initials: str, faults: str) -> tuple[int, list[tuple[str, str | None, int]]]:
    """The price and the edits that repair a conversation.

    ``initials`` holds the first letter of each turn's role, ``faults`` one letter
    for each turn: b (blank) and d (duplicate) must go, t is truncated. An edit is
    its initial (Keep, Relabel as R, Delete, Insert), the role it gives, if any, and
    how many turns are read after it. Of equally cheap edits those whose initials
    come first in the alphabet are taken.
    """
    n = len(initials)

    def steps(read: int, state: int, way: int):
        """Edits from a point onwards (way 0), or those that lead to it (way 1)."""
        row = read - way
        if 0 <= row < n:
            yield "D", None, DELETE, (read + 1 - 2 * way, state)
        for before, role, after in MOVES:
            here, there = (after, before) if way else (before, after)
            if here != state:
                continue
            if role in ROLES:
                yield "I", role, INSERT, (read, there)
            if 0 <= row < n and faults[row] not in "bd":
                extra = TRUNCATED if faults[row] == "t" else 0
                if initials[row] == role:
                    yield "K", None, extra, (read + 1 - 2 * way, there)
                elif role in ROLES:
                    yield "R", role, RELABEL + extra, (read + 1 - 2 * way, there)

    # Both searches go on until no path of the best price can be left unseen.
    heaps = ([(0, (0, 0))], [(0, (n, state)) for state in FINAL_STATES])
    reached: tuple[dict, dict] = ({}, {})
    best = 0 if n == 0 else float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        way = min((0, 1), key=lambda w: (heaps[w][0][0], len(reached[w])))
        price, point = heappop(heaps[way])
        if point in reached[way]:
            continue
        reached[way][point] = price
        for _, _, more, other in steps(*point, way):
            if other in reached[1 - way]:
                best = min(best, price + more + reached[1 - way][other])
            if other not in reached[way]:
                heappush(heaps[way], (price + more, other))

    # Points before a crossing that lie on a path of the best price.
    ahead, behind = reached
    open_points = [
        point
        for point, price in ahead.items()
        if any(price + more + behind.get(other, best + 1) == best for _, _, more, other in steps(*point, 0))
    ]
    on_path = set(open_points)
    while open_points:
        point = open_points.pop()
        for _, _, more, other in steps(*point, 1):
            if other not in on_path and ahead.get(other, best + 1) + more == ahead[point]:
                on_path.add(other)
                open_points.append(other)

    # The edits from one point differ in their initials, so the least one decides.
    edits, point, spent = [], (0, 0), 0
    while point[0] < n or spent < best:
        letter, role, more, point = min(
            (
                step
                for step in steps(*point, 0)
                if spent + step[2] + behind.get(step[3], best + 1) == best
                or (step[3] in on_path and spent + step[2] == ahead[step[3]])
            ),
            key=lambda step: step[0],
        )
        spent += more
        edits.append((letter, role, point[0]))
    return best, edits


def check_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name each one's first fault.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by ``turn`` (null first), then role and text. The faults: ``blank``
    has no visible character (a null text too), ``duplicate`` repeats role and text
    of an earlier turn, ``truncated`` ends without ``.``, ``!`` or ``?``. A null
    conv_id counts as one conversation. ``conversation`` wraps conv_id for joins.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    numbered = sequence_within(rows, "conversation", ["turn", "role", "text"], "position")
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("position")) > 1
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(earlier, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return stage(numbered.withColumn("fault", fault), "checked-turns")


def plan_repairs(checked: DataFrame) -> DataFrame:
    """One row per conversation of ``check_turns``: conversation, gaps (turn numbers
    missing between the least and the greatest), turns by first fault (blank, duplicate,
    truncated), illegal (neighbours in no allowed order), and the cheapest repair: cost,
    audit (initials of its edits in order) and edits.
    """
    letter = F.coalesce(F.left("fault", F.lit(1)), F.lit("-"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    per = checked.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.array_sort(F.collect_list(F.struct("position", initial.alias("initial"), letter.alias("fault")))).alias("turns"),
    )
    pairs = F.zip_with(
        F.slice("turns", 1, F.size("turns") - 1), F.slice("turns", 2, F.size("turns")), lambda a, b: F.concat(a.initial, b.initial)
    )
    codes = per.select(
        "conversation", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join("turns.initial", "").alias("initials"),
        F.array_join("turns.fault", "").alias("faults"),
    )

    def repair(batches):
        edit = pa.struct([("edit", pa.string()), ("role", pa.string()), ("position", pa.int32())])
        for batch in batches:
            found = [cheapest_edits(*map(str, pair)) for pair in zip(batch.column("initials"), batch.column("faults"), strict=True)]
            edits = [[{"edit": e, "role": ROLES.get(role), "position": at} for e, role, at in steps] for _, steps in found]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-2],
                    pa.array([cost for cost, _ in found], pa.int64()),
                    pa.array(["".join(e for e, _, _ in steps) for _, steps in found], pa.string()),
                    pa.array(edits, pa.list_(edit)),
                ],
                names=[*batch.schema.names[:-2], "cost", "audit", "edits"],
            )

    id_type = checked.schema["conversation"].dataType.simpleString()
    return codes.mapInArrow(
        repair,
        f"conversation {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, edits array<struct<edit: string, role: string, position: int>>",
    )


def repaired_turns(checked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conversation, step (their order),
    role and text; an inserted turn has an empty text."""
    edits = plans.select("conversation", F.posexplode("edits").alias("step", "edit")).where("edit.edit <> 'D'")
    kept = edits.select("conversation", "step", F.when(F.col("edit.edit") != "I", F.col("edit.position")).alias("position"), "edit.role")
    texts = checked.select("conversation", "position", F.col("role").alias("old_role"), "text")
    return kept.join(texts, ["conversation", "position"], "left").select(
        "conversation", "step", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: conversation, sha256.

    Lines pass through one after another, so a long conversation needs no memory.
    """

    def digest(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column("conversation").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if state and key == current:
                    state.update(b"\n")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(line.encode())
            yield rows(done, batch.schema.field("conversation").type)
            kind = batch.schema.field("conversation").type
        if state:
            yield rows([(current, state.hexdigest())], kind)

    def rows(done, kind):
        keys, sums = [key for key, _ in done], [value for _, value in done]
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(sums, pa.string())], names=["conversation", "sha256"])

    lines = turns.select("conversation", "step", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conversation").sortWithinPartitions("conversation", "step")
    return ordered.mapInArrow(digest, f"conversation {turns.schema['conversation'].dataType.simpleString()}, sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Report and repair every conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, the counts of ``plan_repairs``, cost, audit and
    repaired_sha256 (of the repaired ``role:text`` lines). An empty table gives
    no rows; a conversation whose turns all go has the checksum of an empty text.
    Texts of any length are only compared, sorted and hashed.
    """
    checked = check_turns(turns)
    plans = stage(plan_repairs(checked), "repair-plans")
    sums = conversation_checksums(repaired_turns(checked, plans))
    return plans.join(sums, "conversation", "left").select(
        "conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
