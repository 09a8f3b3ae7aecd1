"""Cheapest repairs of conversations whose turns got lost, repeated, cut off or given to the wrong speaker.

A sound conversation may open with a system turn and then alternates between user and assistant, ending
with the assistant. A turn is kept, given another speaker, deleted, or preceded by an inserted one.

What to do depends only on a conversation's signature, one letter for each turn's speaker and fault.
Different signatures are sorted by their ends, so that neighbours share the nodes of an automaton from
the end backwards. A node keeps, for each state of the grammar, the least cost from there to the end and the
first edit of the best way, and is worked out once for all conversations that end in the same way.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandworks.llm.tables import Workspace
from strandworks.llm.words import by_size
from strandworks.session import task_slots

BLANKS, ENDS = " \t\n\x0b\x0c\r", (".", "!", "?")
SPEAKERS, SOUND, BLANK, DUPLICATE, TRUNCATED = "sua?", 0, 1, 2, 3
#: Letters of signatures: four faults for each speaker.
SIGNS = "ABCDEFGHIJKLMNOP"
#: States of the grammar: START, and after a system, user or assistant turn. NEXT has the speaker and state that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
REROLE, DELETE, INSERT, CUT_OFF, NEVER = 1, 2, 5, 5, 1 << 60
#: Turns and bytes that travel as one row.
BLOCK_TURNS, BLOCK_BYTES = 256, 1 << 20


def sign(role: str, text: str, repeated: bool) -> str:
    """A turn's letter: its speaker's initial and its first fault."""
    words = text.rstrip(BLANKS)
    fault = BLANK if not words else DUPLICATE if repeated else SOUND if words.endswith(ENDS) else TRUNCATED
    return SIGNS[4 * SPEAKERS.index(role[0] if role[:1] in ("s", "u", "a") else "?") + fault]


def follow(state: int, speaker: str) -> int | None:
    """State after a turn that is kept, or None where its speaker may not follow."""
    if speaker == "s":
        return SYSTEM if state == START else None
    return NEXT[state][1] if NEXT[state][0][0] == speaker else None


class Automaton:
    """Costs to the end and first edits, for each state of the grammar, at the nodes of one signature after another."""

    def __init__(self):
        self.nodes = [self._insert([(0, ""), (NEVER, ""), (NEVER, ""), (0, "")])]
        self.reverse = ""
        self._known: dict = {}

    @staticmethod
    def _insert(best: list) -> tuple:
        """Allow inserted turns before what the node's best edits do."""
        for _ in range(2):
            best = [min(now, (INSERT + best[NEXT[state][1]][0], "I")) for state, now in enumerate(best)]
        return tuple(best)

    def _before(self, letter: str, after: tuple) -> tuple:
        """The node of a turn whose next turn has the node `after`, relative to after's first cost."""
        speaker, fault = divmod(SIGNS.index(letter), 4)
        extra, best = CUT_OFF if fault == TRUNCATED else 0, []
        for state in range(4):
            ways = [(DELETE + after[state][0], "D")]
            if fault not in (BLANK, DUPLICATE):
                ways.append((REROLE + extra + after[NEXT[state][1]][0], "R"))
                kept = follow(state, SPEAKERS[speaker])
                if kept is not None:
                    ways.append((extra + after[kept][0], "K"))
            best.append(min(ways))
        return self._insert(best)

    def solve(self, signature: str) -> tuple[int, str]:
        """Least cost and, of the edits with that cost, the first in alphabetical order."""
        reverse = signature[::-1]
        shared = len(os.path.commonprefix([self.reverse, reverse]))
        del self.nodes[shared + 1:]
        for letter in reverse[shared:]:
            after = self.nodes[-1]
            base = after[START][0]
            key = letter, tuple((cost - base, edit) for cost, edit in after)
            if key not in self._known:
                self._known[key] = self._before(*key)
            self.nodes.append(tuple((cost + base, edit) for cost, edit in self._known[key]))
        self.reverse = reverse
        state, at, edits = START, len(signature), []
        while edit := self.nodes[at][state][1]:
            edits.append(edit)
            if edit != "I":
                at -= 1
            if edit != "D":
                state = follow(state, SPEAKERS[SIGNS.index(reverse[at]) // 4]) if edit == "K" else NEXT[state][1]
        return self.nodes[-1][START][0], "".join(edits)


def pack_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, in rows of up to BLOCK_TURNS of one conversation.

    block ascends in order; signature takes account of repeats within the row; `whole` rows hold a whole
    conversation, others may lack some of its turns; keys are digests of speakers and texts.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.repartitionByRange(task_slots(turns.sparkSession), "conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")
    names = ["conv_id", "block", "whole", "signature", "keys", "roles", "texts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, held = TaskContext.get().partitionId() << 32, 0, []
        conv, opened = None, False  # opened: the conversation may have rows before the held ones

        def block(last: bool) -> pa.RecordBatch:
            keys = [hashlib.md5(f"{role}\0{text}".encode("utf-8", "surrogatepass")).digest() for role, text in held]
            seen: set = set()
            signature = "".join(sign(role, text, key in seen or bool(seen.add(key))) for (role, text), key in zip(held, keys))
            return pa.RecordBatch.from_arrays([pa.array([conv], types[0]), pa.array([number], pa.int64()), pa.array([last and not opened]), pa.array([signature]),
                                               pa.array([keys], pa.list_(pa.binary())), *(pa.array([list(c)], pa.list_(pa.string())) for c in zip(*held))], names)

        types, first = [None], True
        for batch in by_size(batches, 2):
            types[0] = batch.column(0).type
            for own, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held and (own != conv or len(held) == BLOCK_TURNS or size > BLOCK_BYTES):
                    yield block(own != conv)
                    number, size, held, opened = number + 1, 0, [], own == conv
                elif not held:
                    opened = first
                conv, first = own, False
                held.append((role, text))
                size += len(text)
        if held:
            yield block(False)

    return rows.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, block long, whole boolean, signature string, keys array<binary>, roles array<string>, texts array<string>")


def sign_conversations(blocks: DataFrame) -> DataFrame:
    """(conv_id, signature), with repeats of turns in earlier rows."""
    keys = blocks.where("not whole").select("conv_id", "block", F.explode(F.array_distinct("keys")).alias("key"))
    first = F.min("block").over(Window.partitionBy("conv_id", "key"))
    seen = keys.withColumn("first", first).where("block > first").groupBy("block").agg(F.collect_set("key").alias("seen"))
    letter = "substring(signature, i + 1, 1)"
    plain, repeated = ("".join(SIGNS[4 * s + f] for s in range(4) for f in faults) for faults in ((SOUND, TRUNCATED), (DUPLICATE, DUPLICATE)))
    marked = F.expr(f"array_join(transform(keys, (k, i) -> if(array_contains(seen, k), translate({letter}, '{plain}', '{repeated}'), {letter})), '')")
    signed = blocks.join(seen, "block", "left").select("conv_id", "block", F.when(F.col("seen").isNull(), F.col("signature")).otherwise(marked).alias("signature"))
    return signed.groupBy("conv_id").agg(F.array_join(F.expr("array_sort(collect_list(struct(block, signature))).signature"), "").alias("signature"))


def solve_signatures(signatures: DataFrame) -> DataFrame:
    """Faults, cost and audit of each different signature; those with the same end meet in one task."""
    names = ["signature", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for batch in batches:
            rows = []
            for signature in batch.column(0).to_pylist():
                speakers = [SPEAKERS[SIGNS.index(c) // 4] for c in signature]
                faults = [sum(signature.count(SIGNS[4 * s + fault]) for s in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:]))
                rows.append((signature, *faults, illegal, *automaton.solve(signature)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    end = F.reverse("signature")
    ordered = signatures.select("signature").distinct().repartitionByRange(end).sortWithinPartitions(end)
    return ordered.mapInArrow(run, "signature string, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list, bool]]:
    """Repaired turns (edit, role, text) part by part, with the conversation's id (an array of one) and whether it starts.

    Of each conversation the first row has the audit, the others its turns in order.
    """
    edits, at, state = "", 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while edits[at:at + 1] == "I":
            role, state = NEXT[state]
            at += 1
            yield "I", role, ""

    for batch in batches:
        for row in range(batch.num_rows):  # one at a time, as texts may be long
            own, (audit, roles, texts) = batch.column(0).slice(row, 1), (batch.column(i)[row].as_py() for i in (2, 3, 4))
            if audit is not None:
                edits, at, state = audit, 0, START
                yield own, list(inserted()), True
                continue
            part = []
            for role, text in zip(roles, texts):
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = follow(state, role[0])
                elif edit == "R":
                    role, state = NEXT[state]
                if edit != "D":
                    part.append((edit, role, text))
                part += inserted()
            yield own, part, False


class Repair:
    """Repairs of all conversations in `turns` (conv_id, turn, role, text); other columns are ignored.

    Turns are taken by their number, nulls first, then by role and text. A null role or text counts as one
    space. Turns without a conv_id form one conversation. An empty table has no repairs.
    """

    def __init__(self, turns: DataFrame):
        space = Workspace(turns.sparkSession)
        self.blocks = space.save(pack_turns(turns), "turns")
        signed = space.save(sign_conversations(self.blocks), "signatures")
        self.found = space.save(signed.join(solve_signatures(signed), "signature").drop("signature"), "repairs")

    def _in_order(self) -> DataFrame:
        heads = self.found.select("conv_id", F.lit(-1).cast("long").alias("block"), "audit", *(F.lit(None).cast("array<string>").alias(c) for c in ("roles", "texts")))
        rows = heads.union(self.blocks.select("conv_id", "block", F.lit(None).cast("string"), "roles", "texts"))
        return rows.repartition("conv_id").sortWithinPartitions("conv_id", "block")

    def turns(self) -> DataFrame:
        """The repaired conversations: conv_id, turn (from 0), role, text, edit (K kept, R other speaker, I inserted)."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place = 0
            for conv, part, starts in _repair(batches):
                place = 0 if starts else place
                if part:
                    edits, roles, texts = (pa.array(c, pa.string()) for c in zip(*part))
                    yield pa.RecordBatch.from_arrays([conv.take(pa.array([0] * len(part))), pa.array(range(place, place + len(part)), pa.int64()), roles, texts, edits],
                                                     ["conv_id", "turn", "role", "text", "edit"])
                place += len(part)

        kind = self.blocks.schema["conv_id"].dataType.simpleString()
        return self._in_order().mapInArrow(run, f"conv_id {kind}, turn long, role string, text string, edit string")

    def report(self) -> DataFrame:
        """For each conversation its faults, the cost and edits of its repair, and the SHA-256 of the repaired
        turns, written role:text and joined with line breaks."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            digest, conv, any_turn = None, None, False
            row = lambda: pa.RecordBatch.from_arrays([conv, pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
            for own, part, starts in _repair(batches):
                if starts:
                    if digest is not None:
                        yield row()
                    digest, conv, any_turn = hashlib.sha256(), own, False
                for _, role, text in part:
                    digest.update(f"{chr(10) if any_turn else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                    any_turn = True
            if digest is not None:
                yield row()

        kind = self.blocks.schema["conv_id"].dataType.simpleString()
        digests = self._in_order().mapInArrow(run, f"conv_id {kind}, repaired_sha256 string").withColumnRenamed("conv_id", "own")
        return self.found.join(digests, F.col("conv_id").eqNullSafe(F.col("own"))).drop("own")
