"""Repairs against a search through all sequences of edits; conversations are made up."""

import hashlib
import heapq
import random
import re

from strandworks.llm import conversation_repair as c


def plain_faults(turns):
    out, seen = [], set()
    for role, text in turns:
        last = re.findall("[^\x20\x09-\x0d]", text)
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def plain_repair(turns, faults):
    """Dijkstra over (turns done, roles so far); of equal costs the first audit in order comes out first."""
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, kept = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in kept)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in kept)
        key = at, initials[:1] == "s" and len(initials) == 1, initials[-1:], bool(initials)
        if key in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add(key)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                if role[:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, (*kept, (other, text))))


def test_repairs_equal_a_search(spark, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_TURNS", 4)
    rng = random.Random(6)
    chats = {}
    for i in range(250):
        texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", f"Text {i}.", f"Other {i}"]
        chats[i] = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 5, 9, 14]))]
    chats[None] = [("user", "Hi."), ("assistant", "Hello.")]
    rows = [(i, t, None if role == " " else role, text, 0) for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    repair = c.Repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, block int"))
    report, turns = {r.conv_id: r for r in repair.report().collect()}, {}
    for r in sorted(repair.turns().collect(), key=lambda r: r.turn):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert report.keys() == chats.keys()
    for i, chat in chats.items():
        faults, got = plain_faults(chat), report[i]
        cost, audit, text = plain_repair(chat, faults)
        assert (got.blank, got.duplicate, got.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), (chat, got)
        assert "\n".join(turns.get(i, [])) == text


def test_order_and_nulls(spark):
    rows = [(1, 2, "assistant", "B."), (1, None, "user", "A."), (1, 2, "assistant", "B."), (2, None, None, None), (2, None, None, None)]
    repair = c.Repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert sorted((r.conv_id, r.audit, r.cost, r.blank, r.duplicate) for r in repair.report().collect()) == [(1, "KKD", 2, 0, 1), (2, "DD", 4, 2, 0)]
    assert sorted((r.conv_id, r.turn, r.role, r.text, r.edit) for r in repair.turns().collect()) == [(1, 0, "user", "A.", "K"), (1, 1, "assistant", "B.", "K")]


def test_shared_ends_are_worked_out_once():
    automaton, calls = c.Automaton(), []
    before = automaton._before
    automaton._before = lambda *key: calls.append(key) or before(*key)
    assert automaton.solve("EI" * 5_000) == (0, "K" * 10_000) and len(calls) < 20
    shared = automaton.nodes[-2]
    automaton.solve("A" + "EI" * 5_000)
    assert automaton.nodes[-3] is shared


def test_empty_table(spark):
    assert c.Repair(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).report().collect() == []
