"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant
turns in alternation. Each turn is written as one sign for its role and fault,
so a conversation is a short text of signs. Which edits are cheapest between
any two points of the wanted structure is a small matrix for each sign, and
the matrix of a sequence is the product of its parts' matrices, where costs
add up and the smallest one counts.

Most conversations share long parts. Re-Pair finds them: it gives the pair of
signs that occurs most often a new sign, again and again, over all
conversations. Every such rule gets its matrix once, from those of its two
parts, and a conversation multiplies the few matrices that are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.session import stage_table

#: What an edit costs: a turn keeps its place, gets another role or goes, or an
#: empty one is put in. A truncated turn that stays costs more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: How often Re-Pair looks for new pairs.
ROUNDS = 8

_SPACE = " \t\n\x0b\x0c\r"
# Signs: s, u, a or x (any other role), in upper case if the turn is truncated,
# or d if it must go. Rules get the characters from this one on.
_GONE, _FIRST_RULE = "d", 0x4E00
# The states of a sound conversation: nothing yet, or the role of the last turn.
_NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
_STATES = ("", "s", "u", "a")

# The letters of a sequence of edits, kept as the two parts that it was joined of.
Rope = str | tuple["Rope", "Rope"]
Matrix = dict[tuple[str, str], tuple[int, Rope]]


def _letters(rope: Rope) -> str:
    found, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            left += reversed(part)
    return "".join(found)


def _add(matrix: Matrix, way: tuple[str, str], cost: int, edits: Rope) -> None:
    """Enter a way unless a known one is cheaper, or as cheap and not greater
    as text."""
    known = matrix.get(way)
    if known is None or (cost, 0) < (known[0], 0) or (cost == known[0] and _letters(edits) < _letters(known[1])):
        matrix[way] = cost, edits


def _product(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest ways through ``left`` and then ``right``.

    Two ways between the same states that cost the same never begin with each
    other, as the longer one would have more insertions; so the smaller text
    stays smaller whatever follows.
    """
    joined: Matrix = {}
    for (start, middle), (cost, edits) in left.items():
        for (other, end), (more, further) in right.items():
            if other == middle:
                _add(joined, (start, end), cost + more, (edits, further))
    return joined


def _insertions() -> Matrix:
    ways: Matrix = {(state, state): (0, "") for state in _STATES}
    for _ in _STATES:
        for (start, end), (cost, edits) in list(ways.items()):
            for role in "ua":
                if (end, role) in _NEXT:
                    _add(ways, (start, _NEXT[end, role]), cost + INSERT, edits + "I")
    return ways


def _edits(sign: str) -> Matrix:
    """The ways over one turn, with any insertions before it."""
    ways: Matrix = {(state, state): (DELETE, "D") for state in _STATES}
    if sign != _GONE:
        extra = TRUNCATED if sign.isupper() else 0
        for (start, role), end in _NEXT.items():
            if role == sign.lower():
                _add(ways, (start, end), KEEP + extra, "K")
            if role != "s":
                _add(ways, (start, end), REROLE + extra, "R")
    return _product(_insertions(), ways)


def rule_matrices(rules: list[str]) -> dict[str, Matrix]:
    """The matrix of every sign and, from the first rule to the last, of every
    rule: a pair of signs or earlier rules."""
    matrices = {sign: _edits(sign) for sign in "suaxSUAX" + _GONE}
    for k, (left, right) in enumerate(rules):
        matrices[chr(_FIRST_RULE + k)] = _product(matrices[left], matrices[right])
    return matrices


def cheapest(signs: str, matrices: dict[str, Matrix]) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits of a conversation; the
    smallest text of those that cost the same."""
    parts = [matrices[sign] for sign in signs]
    while len(parts) > 1:
        odd = parts[len(parts) - len(parts) % 2 :]
        parts = [_product(*pair) for pair in zip(parts[::2], parts[1::2])] + odd
    whole = _product(parts[0], _insertions()) if parts else {("", ""): (0, "")}
    ends = [whole[way] for way in (("", ""), ("", "a")) if way in whole]
    return min((cost, _letters(edits)) for cost, edits in ends)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, 1_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _in_order(turns: DataFrame, *before: str) -> DataFrame:
    """The turns of each conversation in one task and in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *before, "turn", "role", "text")


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and signs of each conversation from its turns in order."""

    def conversations() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), lambda row: row[0]):
            seen, signs, numbers, illegal, before = set(), [], [], 0, ""
            counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            for _, turn, role, fault, digest in turns:
                fault = "duplicate" if fault != "blank" and digest in seen else fault
                seen.add(digest)
                if fault:
                    counts[fault] += 1
                sign = role if role in ("s", "u", "a") else "x"
                signs.append(_GONE if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
                illegal += bool(before) and before + sign not in ("su", "ua", "au")
                before = sign
                if turn is not None:
                    numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            yield conv_id, gaps, *counts.values(), illegal, "".join(signs)

    names = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    kinds = [("conv_id", pa.int64()), *((name, pa.int64()) for name in names), ("signs", pa.string())]
    yield from _batches(conversations(), pa.schema(kinds))


def conversation_faults(turns: DataFrame) -> DataFrame:
    """The faults of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, nulls first; those with the same
    number in the order of role and text. The first fault of a turn counts:
    ``blank`` (nothing but white space, or null), ``duplicate`` (role and text
    stand earlier) or ``truncated`` (the last sign is none of ``.!?``).
    ``gaps`` counts missing numbers, ``illegal`` neighbours whose roles may not
    follow each other. ``signs`` is the conversation as ``cheapest_edits``
    reads it. Only digests of a conversation's texts are held at a time.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    ended = F.rtrim(text, F.lit(_SPACE))
    fault = F.when(ended == "", "blank").when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    ordered = _in_order(turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"))
    signed = ordered.select("conv_id", "turn", F.substring(role, 1, 1).alias("initial"), fault.alias("fault"), digest.alias("digest"))
    return signed.mapInArrow(_signed, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signs string")


def _written(signs: Column, rules: list[str], first: int) -> Column:
    for k, pair in enumerate(rules):
        signs = F.replace(signs, F.lit(pair), F.lit(chr(_FIRST_RULE + first + k)))
    return signs


def shared_pairs(faults: DataFrame, rounds: int = ROUNDS) -> list[str]:
    """Re-Pair over the signs of all conversations: the pairs that get a sign
    of their own, in order.

    Each round replaces the most frequent pairs that have no sign in common,
    until none occurs twice.
    """
    texts = faults.groupBy("signs").agg(F.count("*").alias("times"))
    rules: list[str] = []
    for _ in range(rounds):
        texts = stage_table(texts, "signs")
        single = F.split("signs", "")
        pairs = F.transform(F.sequence(F.lit(1), F.length("signs") - 1), lambda k: F.concat(F.get(single, k - 1), F.get(single, k)))
        counted = texts.where(F.length("signs") > 1).select(F.explode(pairs).alias("pair"), "times")
        frequent = counted.groupBy("pair").agg(F.sum("times").alias("times")).where("times > 1")
        new: list[str] = []
        for row in frequent.orderBy(F.desc("times"), "pair").limit(64).collect():
            if not set(row["pair"]) & set("".join(new)):
                new.append(row["pair"])
        if not new:
            break
        texts = texts.groupBy(_written(F.col("signs"), new, len(rules)).alias("signs")).agg(F.sum("times").alias("times"))
        rules += new
    return rules


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """``faults`` with the ``cost`` and the ``audit`` of the cheapest repair.

    The audit has a letter for each edit in order: K keeps a turn, R gives it
    the role user or assistant, D deletes it and I inserts an empty turn. Blank
    and duplicate turns must go. Of repairs that cost the same, the one with
    the smallest audit counts. ``faults`` is read several times.
    """
    rules = shared_pairs(faults)
    matrices = rule_matrices(rules)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest(signs.as_py(), matrices) for signs in batch["written"]]
            costs, audits = zip(*found) if found else ((), ())
            columns = [*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "cost", "audit"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in faults.schema)
    return faults.withColumn("written", _written(F.col("signs"), rules, 0)).mapInArrow(solved, f"{schema}, cost long, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that are left of each conversation, whose audit comes first."""

    def turns() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            *_, audit = next(rows)
            place, system = 0, (len(audit) - audit.count("D")) % 2
            for edit in audit:
                role, text = ("", "") if edit == "I" else next(rows)[-2:]
                if edit != "D":
                    wanted = "assistant" if (place - system) % 2 else "user"
                    yield conv_id, place, role if edit == "K" else wanted, text
                    place += 1

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    yield from _batches(turns(), schema)


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the edits of ``cheapest_edits``: conv_id, place (from
    0), role and text. Each conversation is in one task, in order."""
    audits = edits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("kind"), F.col("turn").cast("long"), "role", "text")
    return _in_order(audits.union(rows), "kind").mapInArrow(_repaired, "conv_id long, place long, role string, text string")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            digest = sha256()
            for _, place, role, text in rows:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    yield from _batches(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for every
    conv_id of ``conversations``, also for those without turns."""
    edits = stage_table(cheapest_edits(stage_table(conversation_faults(turns), "faults")).drop("signs"), "edits")
    digests = repaired_turns(turns, edits).mapInArrow(_digested, "conv_id long, repaired_sha256 string")
    joined = conversations.select(F.col("conv_id").cast("long")).distinct().join(edits, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select(
        "conv_id",
        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
