"""Repair conversations with missing, repeated, blank or cut-off turns and wrong roles, at the least cost.

A conversation is in order when its roles read: perhaps a system turn, then user and assistant in turns,
ending with the assistant.  Every turn is kept, given another role or deleted, and empty turns may be put in
between.  The cheapest edits are found in one pass: for each role that a repaired conversation can stand at,
one survivor is kept, and survivors point back into a shared tree of edits.  As soon as all of them descend
from one node, the edits up to it are certain; they are given out and forgotten, so memory holds only the
turns that are still open, however long the conversation is.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# Which role may follow which; a conversation may end where nothing was kept or after the assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
# Going on from another role never costs more than one inserted and one deleted turn.
LEAD = INSERT + DELETE
FLUSH_ROWS, FLUSH_CHARS = 8192, 1 << 23


@lru_cache(maxsize=None)
def ways(last: str, role: str) -> tuple[tuple[str, int, str, str], ...]:
    """Edits that take a turn of `role` in after `last`: (role then reached, cost, edits, roles), cheapest for each."""
    best: dict[str, tuple[int, str, str]] = {}
    before = [(last, "")]
    for inserted in range(len(FOLLOWS)):
        for new, roles in [(new, roles + new) for at, roles in before for new in FOLLOWS[at]]:
            for edit, cost in [("K", 0)] * (new == role) + [("R", REROLE)] * (new in ROLES):
                way = (INSERT * inserted + cost, "I" * inserted + edit, roles)
                best[new] = min(way, best.get(new, way))
        before = [(new, roles + new) for at, roles in before for new in FOLLOWS[at] if new in ROLES]
    return tuple((new, *way) for new, way in best.items())


@lru_cache(maxsize=None)
def ending(last: str) -> str:
    """Roles to insert after `last` so that the conversation may end."""
    roles = ""
    while (roles or last)[-1:] not in ENDS:
        roles += FOLLOWS[(roles or last)[-1:]]
    return roles


class Edit:
    """What is done with one turn, after the edit of the turn before it."""

    __slots__ = ("parent", "children", "turn", "edits", "roles")

    def __init__(self, parent=None, turn=None, edits="", roles=""):
        self.parent, self.children, self.turn, self.edits, self.roles = parent, 0, turn, edits, roles


class Repair:
    """Cheapest edits of one conversation, given out as soon as they are certain.

    `survivors` maps the last role to (cost, place, edit).  Places order the edits of the survivors as text;
    two survivors differ first within the edits of one turn, none of which begins another, so comparing their
    places compares all their open edits.
    """

    def __init__(self, give):
        self.give = give
        self.root = Edit()
        self.survivors = {"": (0, 0, self.root)}

    def add(self, turn: tuple, role: str, cut_off: bool) -> None:
        found = {}
        for last, (cost, place, edit) in self.survivors.items():
            options = [(last, DELETE, "D", "")]
            options += [(new, extra + CUT_OFF * cut_off, edits, roles) for new, extra, edits, roles in ways(last, role)]
            for new, extra, edits, roles in options:
                rank = (cost + extra, place, edits)
                if new not in found or rank < found[new][0]:
                    found[new] = (rank, edit, roles)
        limit = min(rank[0] for rank, _, _ in found.values()) + LEAD
        kept = sorted((rank[1:], rank[0], new) for new, (rank, _, _) in found.items() if rank[0] <= limit)
        old, self.survivors = self.survivors, {}
        for place, ((_, edits), cost, new) in enumerate(kept):
            _, parent, roles = found[new]
            parent.children += 1
            self.survivors[new] = (cost, place, Edit(parent, turn, edits, roles))
        for _, _, edit in old.values():
            while not edit.children and edit is not self.root:
                edit = edit.parent
                edit.children -= 1
        if self.root.children == 1:
            self.settle(next(iter(self.survivors.values()))[2])

    def settle(self, edit: Edit, all_of_it: bool = False) -> None:
        """Give out the edits that all survivors share, or all up to `edit`."""
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.parent
        for edit in reversed(path):
            self.give(edit.turn, edit.edits, edit.roles)
            edit.parent, edit.turn, self.root = None, None, edit
            if edit.children != 1 and not all_of_it:
                break

    def finish(self) -> None:
        ends = {last: ending(last) for last in self.survivors}
        rank = lambda last: (self.survivors[last][0] + INSERT * len(ends[last]), self.survivors[last][1])
        last = min(self.survivors, key=rank)
        self.settle(self.survivors[last][2], all_of_it=True)
        self.give(None, "I" * len(ends[last]), ends[last])


def _repairer(schema: pa.Schema):
    def run(batches):
        out, chars = [], 0
        conversation, repair, number = None, None, 0

        def give(turn, edits, roles):
            nonlocal chars
            # Inserted turns stand before the turn they were found with, or behind the last one.
            row, last_row = turn or (None,) * 8, turn is not None
            at = row[7] if last_row else number
            for part, edit in enumerate(edits):
                if edit == "I":
                    out.append((conversation[0], at, part, "I", INSERT, None, ROLES[roles[part]], "", None, 0, False))
                    continue
                _, turn_, role, text, fault, gap, clash, _ = row
                cost = {"K": 0, "R": REROLE, "D": DELETE}[edit] + CUT_OFF * (fault == "truncated" and edit != "D")
                role = ROLES[roles[part]] if edit == "R" else role
                text = None if edit == "D" else text
                chars += len(text or "")
                out.append((conversation[0], at, part, edit, cost, turn_, role, text, fault, gap, clash))

        def flush():
            nonlocal out, chars
            columns = [pa.array(values, field.type) for values, field in zip(zip(*out), schema)]
            out, chars = [], 0
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation != row[:1]:
                    if repair:
                        repair.finish()
                    conversation, repair, number = row[:1], Repair(give), 0
                turn = (*row, number)
                # Blank and repeated turns go in any case, whatever else is still open.
                if row[4] in ("blank", "duplicate"):
                    give(turn, "D", "")
                else:
                    repair.add(turn, row[2][:1], row[4] == "truncated")
                number += 1
                if len(out) >= FLUSH_ROWS or chars >= FLUSH_CHARS:
                    yield flush()
        if repair:
            repair.finish()
        if out:
            yield flush()

    return run


def _checked(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in order within their conversation, each with its first fault and how it follows the one before."""
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    # Both windows and the repair use the one shuffle above.
    same = Window.partitionBy("conv_id", "role", F.md5("text"))
    rows = rows.withColumn("copy", F.row_number().over(same.orderBy("turn")))
    order = ("turn", "role", "text", "copy")
    before = Window.partitionBy("conv_id").orderBy(*order)
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (
        F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    pair = F.concat(F.left(F.lag("role").over(before), F.lit(1)), F.left("role", F.lit(1)))
    gap = F.greatest(F.try_subtract("turn", F.lag("turn").over(before)) - 1, F.lit(0))
    return rows.select(
        "*",
        fault.alias("fault"),
        F.coalesce(gap, F.lit(0)).alias("gap"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("clash"),
    ).sortWithinPartitions("conv_id", *order).drop("copy")


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per edit: what becomes of each turn, and the turns put in.

    Columns: conv_id; `row` (number of the turn in its conversation, from 0) and `part`, which together give the
    order; `edit` (K kept, R given another role, D deleted, I inserted) and its `cost`; the original `turn`
    number; the repaired `role` and `text` (null where deleted); the `fault` found (blank, duplicate, truncated);
    `gap`, the turn numbers missing before it; `clash`, whether its role cannot follow the one before.

    Turns are taken by number, nulls first; those with one number by role and text.  Null roles and texts count
    as one blank.  Of equal costs, the edits that come first as text win.  Rows without a conv_id make one
    conversation.  Each conversation streams through one task, which holds only its open turns.
    """
    rows = _checked(turns, conv_id, turn, role, text)
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {kind}, row long, part int, edit string, cost long, turn long, role string, text string,"
        " fault string, gap long, clash boolean"
    )
    typed = turns.sparkSession.createDataFrame([], schema).schema
    return rows.mapInArrow(_repairer(to_arrow_schema(typed)), typed)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from its edits: faults by kind, cost, `audit` (edits as text) and repaired turns."""
    count = lambda found: F.count_if(found).alias
    ordered = F.sort_array(F.collect_list(F.struct("row", "part", "edit", "role", "text")))
    report = edits.groupBy("conv_id").agg(
        F.sum("gap").alias("gaps"),
        *(count(F.col("fault") == kind)(kind) for kind in ("blank", "duplicate", "truncated")),
        count(F.col("clash"))("illegal"),
        F.sum("cost").alias("cost"),
        ordered.alias("edits"),
    )
    left: Column = F.filter("edits", lambda e: e["edit"] != "D")
    repaired = F.transform(left, lambda e: F.struct(e["role"].alias("role"), e["text"].alias("text")))
    return report.select("*", F.array_join("edits.edit", "").alias("audit"), repaired.alias("repaired")).drop("edits")
