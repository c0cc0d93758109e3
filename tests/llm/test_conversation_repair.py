"""Conversation repair against an exhaustive search over all edits.  All conversations are made up."""

import hashlib
import heapq
import random
import re

from tickwright.llm.conversation_repair import repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def plain_report(rows):
    """Search from the cheapest and least list of edits on; every step tries all edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        blank, last = not text.strip(" \t\n\x0b\f\r"), text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if last not in tuple(".!?") else None)
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and SOUND.fullmatch(roles):
            break
        state = (i, roles[-1:], roles == "s")
        if state in done:
            continue
        done.add(state)
        follow = lambda c: {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]].find(c) >= 0 and c != ""
        for role in ("user", "assistant"):
            if follow(role[0]):
                heapq.heappush(heap, (cost + 3, audit + "I", i, roles + role[0], lines + (f"{role}:",)))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles, lines))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 if faults[i] else 0
                if follow(role[:1]):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + role[0], lines + (f"{role}:{text}",)))
                for new in ("user", "assistant"):
                    if follow(new[0]):
                        heapq.heappush(heap, (cost + more + 3, audit + "R", i + 1, roles + new[0], lines + (f"{new}:{text}",)))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, n):
    dice = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "", "under"]
    texts = ["Yes.", "No", "", " \n", "Why? ", "Ünd so!", "a:b\nc.", "\x1f"]
    return {c: [(dice.choice([None, 0, 1, 2, 3, 5, 9]), dice.choices(roles, [6, 6, 3, 1, 1, 1])[0], dice.choices(texts, [6, 2, 1, 1, 5, 5, 4, 1])[0])
                for _ in range(dice.randint(1, 9))] for c in range(n)}


def test_reports_match_a_search_over_all_edits(spark):
    talks = made_up(1, 400)
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, role, text in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, chunk string")
    found = {r[0]: tuple(r[1:]) for r in repair_report(table).collect()}
    assert found == {c: plain_report(talk) for c, talk in talks.items()}


def test_a_long_conversation_and_odd_rows(spark):
    long = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(30_000)]
    long[17_000] = (17_000, "assistant", "Turn 17000.")
    rows = [(1, *row) for row in long] + [(None, 1, None, None), (None, None, "user", "Hi."), (2, 5, "assistant", "Hm")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in repair_report(table).collect()}
    assert found[1]["audit"] == "K" * 17_000 + "R" + "K" * 12_999 and found[1]["cost"] == 3
    assert found[None]["audit"] == "KDI" and found[2]["audit"] == "D"
    turns = repair_conversations(table).where("conv_id = 1 and edit <> 'D'").orderBy("place").collect()
    assert [t["role"] for t in turns] == ["user", "assistant"] * 15_000 and turns[5]["text"] == "Turn 5."
    assert repair_report(table.where("conv_id = 3")).count() == 0
