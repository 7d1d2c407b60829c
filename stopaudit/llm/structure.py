"""Find what is broken in the structure of conversations, and the cheapest edits that mend it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.llm.text import small_batches
from stopaudit.session import fresh_path, stored

#: The last character of a text that is not white space.
LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: What a good conversation has told so far: nothing, a system turn, a user's, or an assistant's turn. It can end at the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The user's or assistant's turn that each allows next, and after which the conversation is at that role's number.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOUND = pa.struct([("signature", pa.string()), *((x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal"))])
MENDED = "signature string, cost bigint, audit string, steps array<struct<at: int, role: string>>"


def faults(turns: list[dict]) -> dict:
    """The faults of one conversation, given as its turns in order, and its signature.

    The signature has a letter for each turn: ``-`` if it is blank or repeats the role and text of an earlier one, else the role's
    initial (``x`` for roles other than system, user and assistant), as a capital if the text does not end with ``.``, ``!`` or ``?``.
    """
    seen, signature, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for t in turns:
        last, told = LAST.search(t["text"]), (t["role"], t["text"])
        fault = "blank" if last is None else "duplicate" if told in seen else "truncated" if last[1] not in ".!?" else None
        seen.add(told)
        if fault:
            counts[fault] += 1
        initial = t["role"][:1] if t["role"][:1] in ("s", "u", "a") else "x"
        signature.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    numbers = {t["turn"] for t in turns} - {None}
    return {"signature": "".join(signature), "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum((a["role"][:1], b["role"][:1]) not in LEGAL for a, b in pairwise(turns))} | counts


class SuffixAutomaton:
    """The automaton of signatures that come sorted by their ends, of which it holds the nodes of the current one.

    Signatures that end alike share the nodes of that end. For each node and each state of a good conversation, the least cost to
    mend the rest and the first edit of the least of the cheapest audits are found once; the audit goes on at the node and state that the edit leads to.
    """

    def __init__(self):
        self.signature, self.nodes = "", [self.completed([(0 if q in ENDS else 1 << 40, "", q) for q in range(4)])]

    @staticmethod
    def completed(best: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        """With inserted turns, where they are cheaper or as cheap and earlier in the alphabet; no more than two are of use in one place."""
        for _ in range(3):
            best = [min(now, (INSERT + best[NEXT[q]][0], "I", NEXT[q])) for q, now in enumerate(best)]
        return best

    def node(self, letter: str, after: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        best = []
        for q in range(4):
            options = [(DELETE + after[q][0], "D", q)]
            if letter != "-":
                extra = TRUNCATED if letter.isupper() else 0
                kept = {"s": SYSTEM if q == START else None, "u": USER if NEXT[q] == USER else None, "a": ASSISTANT if q == USER else None}.get(letter.lower())
                options.append((REROLE + extra + after[NEXT[q]][0], "R", NEXT[q]))
                if kept is not None:
                    options.append((extra + after[kept][0], "K", kept))
            best.append(min(options))
        return self.completed(best)

    def mend(self, signature: str) -> dict:
        """The cheapest edits of a signature: their cost, their initials, and the turns that are left (null: inserted) with their new roles."""
        shared = 0
        while shared < min(len(signature), len(self.signature)) and signature[-1 - shared] == self.signature[-1 - shared]:
            shared += 1
        del self.nodes[shared + 1:]
        self.signature = signature
        for letter in signature[::-1][shared:]:
            self.nodes.append(self.node(letter, self.nodes[-1]))
        left, state, audit, steps = len(signature), START, [], []
        while (move := self.nodes[left][state])[1]:
            _, edit, state = move
            audit.append(edit)
            if edit != "D":
                steps.append({"at": None if edit == "I" else len(signature) - left, "role": None if edit == "K" else ROLES[state]})
            left -= edit != "I"
        return {"signature": signature, "cost": self.nodes[-1][START][0], "audit": "".join(audit), "steps": steps}


def mended_signatures(signatures: DataFrame) -> DataFrame:
    """The cheapest edits of each distinct ``signature``; sorted by their ends, so that a task meets those that share nodes one after the other."""
    kind = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("steps", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton()
        rows = (automaton.mend(x) for batch in batches for x in batch.column(0).to_pylist())
        while part := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(part, kind)

    return signatures.select("signature").distinct().repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature")).mapInArrow(mend, MENDED)


def repair_structure(turns: DataFrame) -> DataFrame:
    """Audit and mend each conversation of ``turns`` (conv_id, turn, role, text).

    A good conversation is empty, or has user and assistant in turn after at most one system turn. Kept turns cost nothing, a new role
    1, a deleted turn 2, an inserted empty one 5, and a truncated text that stays 5. Blank and repeated turns must go. Of the cheapest edits, those whose initials come first in the alphabet are taken.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (roles that can't follow each other),
    cost, audit (the initials of all edits in order) and repaired, the mended turns as an array of role and text. Turns without number come first; those with the same
    number follow by role and text. Null roles and texts count as empty, rows without conv_id belong to no conversation.

    Edits are found once for all conversations that break in the same way. A conversation is one row.
    """
    spark = turns.sparkSession
    small_batches(spark)
    folder = fresh_path(spark, "structure")

    @F.arrow_udf("signature string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint")
    def found(convs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in convs:
            yield pa.array((faults(x.as_py()) for x in part), FOUND)

    role, text = (F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text"))
    convs = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(F.col("turn").cast("bigint").alias("turn"), role, text))).alias("turns"))
    told = stored(convs.select("conv_id", "turns", found.asNondeterministic()("turns").alias("found")).select("conv_id", "turns", "found.*"), f"{folder}/faults")
    edits = stored(mended_signatures(told), f"{folder}/edits")

    def mended(step):
        old = F.get("turns", step["at"])
        return F.struct(F.coalesce(step["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return told.join(edits, "signature").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.transform("steps", mended).alias("repaired"))
