"""Repair of conversations whose turns are out of order, missing, repeated or cut off.

A sound conversation is empty, or it alternates between user and assistant, begins with
the user and ends with the assistant; a system turn may come first.  The cheapest edits
that make a conversation sound are found by aligning its turns to every target of that
form (Wagner-Fischer).  The cheapest alignment so far bounds the next ones: targets and
cells of the cost matrix that cannot reach it are skipped (Ukkonen's band).  Among equally
cheap edits, the audit that sorts first wins.

Long conversations are aligned in blocks of ``BLOCK`` turns.  Blocks meet in one of four
states, so the result is that of one large alignment, in linear time.  A conversation is
read as a stream: a few bytes a turn stay in memory, and long texts wait in a temporary file.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLOCK = 32
_SPACE = " \t\n\v\f\r"
_NEVER = 1 << 60
_TEXTS_IN_MEMORY = 16 << 20

# What a block of turns finds before it: nothing yet, only a system turn, a finished answer, or an open question.
_START, _SYSTEM, _ANSWERED, _ASKED = range(4)
_NEXT = {_START: "u", _SYSTEM: "u", _ANSWERED: "u", _ASKED: "a"}

_AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
_TURNS = "conv_id long, position long, edit string, role string, text string"


def align(turns: str, target: str, limit: int, last: bool = True) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits from ``turns`` to ``target``, or None if they cost over ``limit``.

    A turn is the initial of its role, in upper case if its text is truncated, or ``-`` if
    it must go.  Only in the ``last`` block may turns be inserted after all others.
    """
    n, m = len(turns), len(target)
    least = DELETE_COST * (n - m) if n >= m else INSERT_COST * (m - n)
    if least > limit:
        return None
    slack = (limit - least) // (DELETE_COST + INSERT_COST)
    low, high = min(0, m - n) - slack, max(0, m - n) + slack  # band of j - i
    after = [_NEVER] * (m + 2)
    after[m] = 0
    if last:
        for j in range(m - 1, max(-1, n + low - 1), -1):
            after[j] = after[j + 1] + INSERT_COST if target[j] != "s" else _NEVER
    rows = [after]
    for i in range(n - 1, -1, -1):
        turn, here = turns[i], [_NEVER] * (m + 2)
        extra, role = TRUNCATED_COST * turn.isupper(), turn.lower()
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            cost = after[j] + DELETE_COST
            if j < m:
                wanted = target[j]
                if role == wanted:
                    cost = min(cost, after[j + 1] + extra)
                elif role != "-" and wanted != "s":
                    cost = min(cost, after[j + 1] + extra + REROLE_COST)
                if wanted != "s":
                    cost = min(cost, here[j + 1] + INSERT_COST)
            here[j] = cost
        rows.append(here)
        after = here
    rows.reverse()
    total = rows[0][0]
    if total > limit:
        return None
    i, j, audit = 0, 0, []
    while i < n or j < m:  # letters in the order in which audits sort
        cost = rows[i][j]
        if i < n and cost == rows[i + 1][j] + DELETE_COST:
            audit.append(DELETE)
            i += 1
        elif j < m and target[j] != "s" and cost == rows[i][j + 1] + INSERT_COST:
            audit.append(INSERT)
            j += 1
        else:
            audit.append(KEEP if turns[i].lower() == target[j] else REROLE)
            i, j = i + 1, j + 1
    return total, "".join(audit)


def _targets(state: int, length: int) -> Iterator[tuple[str, int]]:
    """Role initials of every target part of ``length`` that may follow ``state``, with the state after it."""
    if length == 0:
        yield "", state
        return
    first = _NEXT[state]
    part = ("ua" if first == "u" else "au") * (length // 2 + 1)
    yield part[:length], _ASKED if part[length - 1] == "u" else _ANSWERED
    if state == _START:
        part = "s" + "ua" * (length // 2 + 1)
        yield part[:length], _SYSTEM if length == 1 else _ASKED if part[length - 1] == "u" else _ANSWERED


@lru_cache(maxsize=1 << 15)
def _block_edits(turns: str, state: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest edits of a block for each state after it: cost and audit."""
    found: dict[int, tuple[int, str]] = {}
    stay = sum(turn != "-" for turn in turns)
    gone = DELETE_COST * (len(turns) - stay)
    bound = lambda length: gone + (DELETE_COST * (stay - length) if length <= stay else INSERT_COST * (length - stay))
    for length in sorted(range(2 * len(turns) + 3), key=bound):
        for target, then in _targets(state, length):
            limit = found[then][0] if then in found else DELETE_COST * len(turns) + INSERT_COST * length
            if bound(length) <= limit and (new := align(turns, target, limit, last)):
                found[then] = min(new, found.get(then, new))
    return found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that make a conversation sound; see ``align`` for ``turns``."""
    blocks = [turns[at : at + BLOCK] for at in range(0, len(turns), BLOCK)] or [""]
    rest = {_START: 0, _ANSWERED: 0}  # cost from each state to the end
    steps: list[dict[int, tuple[int, str, int]]] = []
    for number in range(len(blocks) - 1, -1, -1):
        best = {}
        for state in range(4) if number else (_START,):
            options = [(cost + rest[then], audit, then) for then, (cost, audit) in _block_edits(blocks[number], state, number == len(blocks) - 1).items() if then in rest]
            if options:
                best[state] = min(options)
        steps.append(best)
        rest = {state: cost for state, (cost, _, _) in best.items()}
    state, audit = _START, []
    for best in reversed(steps):
        _, part, state = best[state]
        audit.append(part)
    return rest[_START], "".join(audit)


class _Conversation:
    """The turns of one conversation, taken in one by one."""

    def __init__(self, conv_id):
        self.conv_id, self.roles, self.turns, self.seen, self.sizes = conv_id, [], [], set(), []
        self.texts = tempfile.SpooledTemporaryFile(max_size=_TEXTS_IN_MEMORY)
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = None

    def add(self, turn, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if self.roles and self.roles[-1][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        coded = text.encode("utf-8", "surrogatepass")
        key = hashlib.blake2b(f"{len(role)}:{role}".encode("utf-8", "surrogatepass") + coded, digest_size=16).digest()
        end = text.rstrip(_SPACE)[-1:]
        shape = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if not end:
            self.blank, shape = self.blank + 1, "-"
        elif key in self.seen:
            self.duplicate, shape = self.duplicate + 1, "-"
        elif end not in ".!?":
            self.truncated, shape = self.truncated + 1, shape.upper()
        self.seen.add(key)
        self.turns.append(shape)
        self.roles.append(role)
        self.sizes.append(len(coded))
        self.texts.write(coded)

    def repaired(self, audit: str) -> Iterator[tuple[str, str, bytes]]:
        """Edit, role and text of each turn that stays or is new."""
        self.texts.seek(0)
        at, before = 0, ""
        for edit in audit:
            text = b""
            role = "assistant" if before == "u" else "user"
            if edit != INSERT:
                text = self.texts.read(self.sizes[at])
                role = self.roles[at] if edit == KEEP else role
                at += 1
            if edit != DELETE:
                before = role[:1]
                yield edit, role, text

    def summary(self) -> tuple:
        cost, audit = cheapest_edits("".join(self.turns))
        digest, joint = hashlib.sha256(), b""
        for _, role, text in self.repaired(audit):
            digest.update(joint + role.encode("utf-8", "surrogatepass") + b":")
            digest.update(text)
            joint = b"\n"
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, digest.hexdigest())


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    """The conversations of a partition that is sorted by conversation and turn."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*[batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text")]):
            if current is None or current.conv_id != conv_id:
                if current:
                    yield current
                current = _Conversation(conv_id)
            current.add(turn, role, text)
    if current:
        yield current


def _in_order(turns: DataFrame) -> DataFrame:
    columns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return columns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that make it sound.

    ``turns`` has conv_id, turn, role and text.  Turns are taken by number, missing numbers
    first, and equal numbers by role and text.  A missing role or text is empty, and a
    missing conv_id is a conversation of its own.  Columns:

    * gaps: turn numbers missing between the first and the last
    * blank, duplicate, truncated: turns without text, with role and text of an earlier
      turn, or without a mark at the end of the last sentence; each counts once, as the first of these
    * illegal: neighbours whose roles may not follow each other
    * cost, audit: the edits in order (K keep, R change role, D delete, I insert)
    * repaired_sha256: digest of the sound conversation, as lines of ``role:text``
    """
    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((c.summary() for c in _conversations(batches)), _AUDIT)

    return _in_order(turns).mapInArrow(audits, _AUDIT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The sound conversations: conv_id, position (from 0), edit, role, text.

    Takes ``turns`` as ``audit_conversations`` does.  Inserted turns have an empty text, for
    someone to fill in.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c.conv_id, position, edit, role, text.decode("utf-8", "surrogatepass"))
                for c in _conversations(batches)
                for position, (edit, role, text) in enumerate(c.repaired(cheapest_edits("".join(c.turns))[1])))
        yield from _batches(rows, _TURNS)

    return _in_order(turns).mapInArrow(repaired, _TURNS)


def _batches(rows: Iterator[tuple], schema: str, most: int = 2000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    names, types = zip(*[column.split() for column in schema.split(", ")])
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*waiting), types)], list(names))
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*waiting), types)], list(names))
