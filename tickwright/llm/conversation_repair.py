"""Find faults in conversations and mend them with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns in alternation, beginning with the user and ending with
the assistant.  Every row is kept, given another role or deleted, and empty
turns may be inserted.  Of several cheapest ways, the one whose edits read
least in ASCII order (D, I, K, R) is taken.

The cheapest cost from each place to the end comes from dynamic programming,
one row at a time over many conversations at once.  Edits that keep to that
cost link places into paths.  Each place is then ranked by the edits that
follow it: first by one edit, then by two, four and so on, where the rank over
twice as many edits is the pair of the ranks here and at the place that far
ahead.  The ranks choose among the ways a conversation can begin, and the same
doubled steps list the edits of the way chosen.

A conversation is read twice, one time without its texts to choose the edits
and one time to apply them.  A task therefore holds about 200 bytes for each
row of its longest conversation, however long the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits.  An unfinished text that is not deleted costs ``UNFINISHED`` more.
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
EDITS = np.array(["", "D", "I", "K", "R"])
FAULTS = pa.array([None, "blank", "duplicate", "truncated"])
#: Conversations are worked on together until they have about this many rows.
CHUNK_ROWS = 20_000

_OTHER, _SYSTEM, _USER, _ASSISTANT = range(4)
# What a conversation can need next: nothing at all (every row goes), its system turn, its first user turn,
# an assistant turn, or either the end or another user turn.
_NOTHING, _OPENING, _FIRST, _REPLY, _MORE = range(5)
_WANTED = np.array([-1, _SYSTEM, _USER, _ASSISTANT, _USER])
_AFTER = np.array([_NOTHING, _FIRST, _REPLY, _MORE, _REPLY])
_NEVER = 1 << 40
_CHANGED = np.array([_NEVER, _NEVER, REROLE, REROLE, REROLE])


@dataclass
class Plan:
    """Edits of many conversations in order: the letter as a place in ``EDITS``, the role it gives, and its row.

    An inserted turn has the number of the row that follows it.  ``cost`` has
    one value for each conversation.
    """

    conversation: np.ndarray
    edit: np.ndarray
    role: np.ndarray
    row: np.ndarray
    cost: np.ndarray


def _costs(first: np.ndarray, take: np.ndarray) -> np.ndarray:
    """Cheapest cost from each place to the end of its conversation; one more place than rows in each."""
    rows = np.diff(first)
    by_length = np.argsort(-rows, kind="stable")
    last = first[1:] + np.arange(len(rows))  # the place after the last row
    cost = np.full((len(take) + len(rows), 5), _NEVER)
    for left in range(rows.max(initial=0) + 1):
        some = by_length[:np.searchsorted(-rows[by_length], -left, side="right")]
        place = last[some] - left
        if left:
            ahead = cost[place + 1]
            here = np.minimum(DELETE + ahead, take[place - some] + ahead[:, _AFTER])
        else:
            here = np.tile([0, _NEVER, _NEVER, _NEVER, 0], (len(some), 1))
        reply, more = here[:, _REPLY].copy(), here[:, _MORE].copy()
        here[:, _REPLY] = np.minimum(reply, INSERT + more)
        here[:, _MORE] = np.minimum(more, INSERT + reply)
        here[:, _FIRST] = np.minimum(here[:, _FIRST], INSERT + here[:, _REPLY])
        cost[place] = np.minimum(here, _NEVER)
    return cost


def plan_edits(first: np.ndarray, role: np.ndarray, unwanted: np.ndarray, unfinished: np.ndarray) -> Plan:
    """The cheapest edits; rows ``first[i]:first[i + 1]`` belong to conversation ``i``, which has one at least.

    ``role`` tells the initials s, u and a from others, ``unwanted`` rows must
    be deleted and ``unfinished`` rows cost more when they stay.
    """
    fits = role[:, None] == _WANTED
    take = np.where(fits, 0, _CHANGED) + UNFINISHED * unfinished[:, None] + _NEVER * unwanted[:, None]
    cost = _costs(first, take)
    conversation = np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)
    places = np.arange(len(cost))
    has_row = np.ones(len(cost), bool)
    has_row[first[1:] + np.arange(len(first) - 1)] = False

    # Per place and need, the least edit that keeps to the cheapest cost, and where it leads.
    edit, ahead = np.zeros(cost.shape, np.int64), np.arange(cost.size).reshape(cost.shape)
    onward, row = places[has_row], (places - conversation)[has_row]
    taken = np.zeros(cost.shape, bool)
    taken[onward] = (take[row] + cost[onward + 1][:, _AFTER] == cost[onward]) & (cost[onward] < _NEVER)
    kept = np.zeros(cost.shape, bool)
    kept[onward] = fits[row]
    edit[taken] = np.where(kept[taken], 3, 4)
    ahead[taken] = ((places[:, None] + 1) * 5 + _AFTER)[taken]
    inserted = (INSERT + cost[:, _AFTER] == cost) & (_CHANGED < _NEVER)
    edit[inserted], ahead[inserted] = 2, (places[:, None] * 5 + _AFTER)[inserted]
    deleted = np.zeros(cost.shape, bool)
    deleted[onward] = DELETE + cost[onward + 1] == cost[onward]
    edit[deleted], ahead[deleted] = 1, ((places[:, None] + 1) * 5 + np.arange(5))[deleted]
    edit, ahead = edit.ravel(), ahead.ravel()

    begin = first[:-1] + np.arange(len(first) - 1)
    least = cost[begin, :_REPLY].min(1)
    of, need = np.nonzero(cost[begin, :_REPLY] == least[:, None])
    start = begin[of] * 5 + need
    rank, step, node, way, far = edit, ahead, start, np.arange(len(start)), np.zeros(len(start), np.int64)
    length = 1
    while True:
        further = step[node]
        live = edit[further] > 0
        if not live.any():
            break
        node, way = np.concatenate([node, further[live]]), np.concatenate([way, way[live]])
        far = np.concatenate([far, far[live] + length])
        rank = np.unique(rank * (rank.max() + 1) + rank[step], return_inverse=True)[1]
        step, length = step[step], 2 * length
    order = np.lexsort((rank[start], of))
    best = np.zeros(len(start), bool)
    best[order[np.concatenate([[True], np.diff(of[order]) > 0])]] = True
    chosen = best[way]
    node, way, far = node[chosen], way[chosen], far[chosen]
    node = node[np.lexsort((far, way))]
    owner = conversation[node // 5]
    return Plan(owner, edit[node], _WANTED[node % 5], node // 5 - owner, least)


def _repeated(conversation: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Rows whose content an earlier row of the conversation has."""
    order = np.lexsort((content, conversation))
    same = np.zeros(len(order), bool)
    same[order[1:]] = (conversation[order[1:]] == conversation[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
    return same


class _Chunk:
    """Some whole conversations: their edits are chosen from the rows without texts, then applied to those with texts."""

    def __init__(self, rows: pa.Table):
        filled = lambda name: np.asarray(pc.fill_null(rows.column(name), 0))
        missing = lambda name: np.asarray(pc.is_null(rows.column(name)))
        conv_id, content, turn, initial = (filled(c) for c in ("conv_id", "content", "turn", "initial"))
        new = np.ones(len(rows), bool)  # the first row of a conversation
        new[1:] = (conv_id[1:] != conv_id[:-1]) | (missing("conv_id")[1:] != missing("conv_id")[:-1])
        fault = np.where(filled("blank"), 1, np.where(_repeated(np.cumsum(new), content), 2, np.where(filled("open"), 3, 0)))
        before = np.roll(initial, 1)
        in_order = (initial == _USER) & ((before == _SYSTEM) | (before == _ASSISTANT)) | (initial == _ASSISTANT) & (before == _USER)
        skipped = np.where(new | np.roll(missing("turn"), 1), 0, np.maximum(turn - np.roll(turn, 1) - 1, 0))

        plan = plan_edits(np.append(np.flatnonzero(new), len(new)), initial, (fault == 1) | (fault == 2), fault == 3)
        opens = np.concatenate([[True], np.diff(plan.conversation) > 0])
        place = np.arange(len(opens))
        inserted = plan.edit == 2
        given = np.where(inserted | (plan.edit == 4), plan.role, 0)
        of_row = lambda values: pa.array(np.append(values, 0)[np.where(inserted, len(values), plan.row)])
        self.row, self.end_of_row, self.read, self.written = pa.array(plan.row, mask=inserted), np.flatnonzero(~inserted) + 1, 0, 0
        self.edits = pa.table({
            "conv_id": rows.column("conv_id").take(np.flatnonzero(new)).take(plan.conversation),
            "place": place - place[opens][np.cumsum(opens) - 1], "edit": EDITS[plan.edit],
            "role": pa.array([None, None, "user", "assistant"]).take(given), "cost": np.where(opens, plan.cost[plan.conversation], 0),
            "fault": FAULTS.take(of_row(fault)), "illegal": of_row(~(in_order | new)).cast(pa.bool_()), "skipped": of_row(skipped)})

    def apply(self, role: pa.Array, text: pa.Array) -> pa.RecordBatch:
        """The edits of the next rows, and the turns inserted before them."""
        return self._write(int(self.end_of_row[self.read + len(text) - 1]), role, text)

    def rest(self) -> pa.RecordBatch:
        """The turns inserted after the last row."""
        return self._write(len(self.edits), pa.array([], pa.string()), pa.array([], pa.string()))

    def _write(self, end: int, role: pa.Array, text: pa.Array) -> pa.RecordBatch:
        edits = self.edits.slice(self.written, end - self.written).combine_chunks()
        row = pc.subtract(self.row.slice(self.written, end - self.written), self.read)
        self.written, self.read = end, self.read + len(text)
        columns = {name: edits.column(name).combine_chunks() for name in edits.column_names}
        columns["role"] = pc.coalesce(columns["role"], role.take(row))
        columns["text"] = pc.fill_null(text.take(row), "")
        return pa.RecordBatch.from_pydict(columns).select(_EDIT_COLUMNS)


_EDIT_COLUMNS = ["conv_id", "place", "edit", "role", "text", "cost", "fault", "illegal", "skipped"]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks come one after the other, each with all its rows without texts first."""
    outlines, chunk = [], None
    for batch in batches:
        reading = np.asarray(batch.column("reading"))
        cuts = [0, *(np.flatnonzero(np.diff(reading)) + 1).tolist(), len(reading)]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if a == b:
                continue
            if not reading[a]:
                if chunk:
                    yield chunk.rest()
                    chunk = None
                outlines.append(part.select(["conv_id", "turn", "initial", "blank", "open", "content"]))
                continue
            if not chunk:
                chunk, outlines = _Chunk(pa.Table.from_batches(outlines)), []
            yield chunk.apply(part.column("role"), part.column("text"))
    if chunk:
        yield chunk.rest()


def repair_conversations(rows: DataFrame) -> DataFrame:
    """All edits in order: ``(conv_id, place, edit, role, text, cost, fault, illegal, skipped)``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Rows go by turn, those without one first, and rows of the
    same turn by role and text.  A null role or text is empty.  Rows without a
    ``conv_id`` make one conversation.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted);
    all but deleted rows make the mended conversation.  ``fault`` is the first
    of ``blank``, ``duplicate`` (an earlier row says the same in the same
    role) and ``truncated`` (no sentence end) that holds.  ``illegal`` marks a
    role that cannot follow the one before, and ``skipped`` counts the turn
    numbers missing before a row.  The first edit of a conversation carries
    the ``cost`` of all.  Each conversation is contiguous and in order.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = 1 + rows.count() // (CHUNK_ROWS * parts)
    blank = r"[ \t\n\x0B\f\r]"
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    initial = F.substring("role", 1, 1)
    outline = {
        "initial": F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(_OTHER),
        "blank": F.col("text").rlike(rf"^{blank}*\z").cast("int"), "open": (~F.col("text").rlike(rf"[.!?]{blank}*\z")).cast("int"),
        "content": F.xxhash64("role", "text"),
    }
    twice = rows.select("*", F.pmod(F.xxhash64("conv_id"), F.lit(chunks)).alias("chunk"), F.explode(F.array(F.lit(0), F.lit(1))).alias("reading"))
    ordered = twice.repartition("conv_id").sortWithinPartitions("chunk", "reading", "conv_id", "turn", "role", "text")
    first = F.col("reading") == 0
    return ordered.select(
        "reading", "conv_id", "turn", *(F.when(first, column).alias(name) for name, column in outline.items()),
        *(F.when(~first, F.col(c)).alias(c) for c in ("role", "text")),
    ).mapInArrow(_repair, "conv_id long, place long, edit string, role string, text string, cost long, fault string, illegal boolean, skipped long")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its edits are contiguous and begin at place 0."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    done, conv_id, totals, audit, content = [], None, None, [], None

    def finished():
        return {"conv_id": conv_id, **dict(zip(counts, totals.tolist())), "audit": "".join(audit), "repaired_sha256": content.hexdigest()}

    def written():
        return pa.RecordBatch.from_pylist(done, pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    for batch in batches:
        fault = batch.column("fault")
        numbers = np.stack([np.asarray(batch.column("skipped")), *(np.asarray(pc.fill_null(pc.equal(fault, f), False)) for f in counts[1:4]),
                            np.asarray(batch.column("illegal")), np.asarray(batch.column("cost"))]).astype(np.int64)
        edits = batch.column("edit").to_pylist()
        lines = pc.binary_join_element_wise(batch.column("role"), batch.column("text"), ":").to_pylist()
        opens = set(np.flatnonzero(np.asarray(batch.column("place")) == 0).tolist())
        cuts = sorted({0, *opens, len(edits)})
        for a, b in zip(cuts, cuts[1:]):
            if a in opens:
                if totals is not None:
                    done.append(finished())
                conv_id, totals, audit, content, empty = batch.column("conv_id")[a].as_py(), np.zeros(len(counts), np.int64), [], hashlib.sha256(), True
            totals += numbers[:, a:b].sum(1)
            audit.extend(edits[a:b])
            kept = [line for line, edit in zip(lines[a:b], edits[a:b]) if edit != "D"]
            if kept:
                content.update(("" if empty else "\n").encode() + "\n".join(kept).encode())
                empty = False
        yield written()
        done.clear()
    if totals is not None:
        done.append(finished())
        yield written()


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation in ``rows``, and a digest of the mended one.

    ``audit`` lists the edits, and ``repaired_sha256`` is over the lines
    ``role:text`` of the mended conversation.  See :func:`repair_conversations`.
    """
    return repair_conversations(rows).mapInArrow(
        _describe, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
