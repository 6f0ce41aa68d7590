"""Recovering who speaks in plain transcripts, and writing their turns in one format.

Transcripts mark speakers in many ways and not always.  A hidden Markov model
has a state for the first and for the further lines of each role's turns.
What it sees of a line is its speaker marker, its length and whether it asks.
The most likely states (Viterbi) give every line its role, marked or not.

A conversation may be of any length.  Its lines are taken in blocks; each
block is summed up as the best score between any two states, these small
tables are chained, and the blocks are then decoded side by side.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

ROLES = ("system", "user", "assistant")
#: Speaker names as transcripts write them, by role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "model", "answer", "a"),
}
BLOCK_LINES = 4096
_UNNUMBERED = 1 << 62  # first block of lines without a number
STATES = 2 * len(ROLES)  # state 2r: first line of a turn of role r, 2r + 1: a further line
_LENGTHS = 8
_SEEN = (len(ROLES) + 1) * _LENGTHS * 2
_MARKER = re.compile(r"\s*(?:[#>*\[<|-]+\s*)?([A-Za-z]+)(?:\s*[\]>|*]+)?\s*:(?:\s*\*+)?\s*|\s*#+\s*([A-Za-z]+)\s*$")
_ROLE_OF = {name: k for k, role in enumerate(ROLES) for name in SPEAKERS[role]}


def split_marker(line: str | None) -> tuple[int | None, str]:
    """Role number that the line's speaker marker names (or None), and the line without the marker."""
    line = line or ""
    found = _MARKER.match(line)
    role = _ROLE_OF.get((found[1] or found[2]).lower()) if found else None
    return (None, line) if role is None else (role, line[found.end() :])


def _observe(line: str | None) -> int:
    role, text = split_marker(line)
    text = text.strip()
    marker = len(ROLES) if role is None else role
    return (marker * _LENGTHS + min(len(text).bit_length() // 2, _LENGTHS - 1)) * 2 + text.endswith("?")


def _blocks(lines: DataFrame, block_lines: int, *more: str) -> DataFrame:
    """One row for each block of a conversation with its lines in order.

    Lines without a number follow the numbered ones, in blocks of their own
    and in the order in which they are stored.
    """
    placed = lines.withColumn("_stored", F.monotonically_increasing_id()).withColumn("place", F.when(F.col("line_no").isNull(), F.col("_stored")))
    block = F.coalesce(F.floor(F.col("line_no") / block_lines), F.floor(F.col("place") / block_lines) + _UNNUMBERED)
    return placed.groupBy("conv_id", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "place", "line", *more))).alias("lines")
    )


def learn_roles(lines: DataFrame, block_lines: int = BLOCK_LINES) -> dict[str, np.ndarray]:
    """Log chances ``start``, ``move`` and ``see`` counted on ``lines(conv_id, line_no, line, role, starts)``.

    ``starts`` tells if the line opens a turn.  Lines of other roles are passed
    over; every count starts at a small value, so nothing is impossible.
    """
    sizes = {"start": STATES, "move": STATES * STATES, "see": STATES * _SEEN}

    def count(batches):
        totals = {name: np.zeros(size, np.int64) for name, size in sizes.items()}
        for batch in batches:
            for block, rows in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                rows = [r for r in rows if r["role"] in ROLES]
                states = np.array([2 * ROLES.index(r["role"]) + (not r["starts"]) for r in rows], np.int64)
                if block == 0 and len(states):
                    totals["start"][states[0]] += 1
                np.add.at(totals["move"], states[:-1] * STATES + states[1:], 1)
                np.add.at(totals["see"], states * _SEEN + np.array([_observe(r["line"]) for r in rows], np.int64), 1)
        names = [name for name, size in sizes.items() for _ in range(size)]
        places = [k for size in sizes.values() for k in range(size)]
        yield pa.record_batch([pa.array(names), pa.array(places, pa.int64()), pa.array(np.concatenate(list(totals.values())))], ["name", "place", "n"])

    counts = _blocks(lines, block_lines, "role", "starts").mapInArrow(count, "name string, place long, n long")
    model = {name: np.full(size, 0.1) for name, size in sizes.items()}
    for name, place, n in counts.groupBy("name", "place").agg(F.sum("n")).collect():  # one row for each model parameter
        model[name][place] += n
    model["move"], model["see"] = model["move"].reshape(STATES, STATES), model["see"].reshape(STATES, _SEEN)
    return {name: np.log(x / x.sum(axis=-1, keepdims=True)) for name, x in model.items()}


def _best_scores(seen: np.ndarray, model: dict) -> np.ndarray:
    """Best score of the block's lines by the state before the block (row STATES: none) and the last state."""
    first = np.vstack([model["move"], model["start"]])
    score = first + model["see"][:, seen[0]]
    for s in seen[1:]:
        score = (score[:, :, None] + model["move"][None]).max(axis=1) + model["see"][:, s]
    return score


def _decode(seen: np.ndarray, model: dict, before: int, last: int) -> list[int]:
    """Most likely states of the block's lines between two given states."""
    score = (model["start"] if before == STATES else model["move"][before]) + model["see"][:, seen[0]]
    back = []
    for s in seen[1:]:
        step = score[:, None] + model["move"]
        back.append(step.argmax(axis=0))
        score = step.max(axis=0) + model["see"][:, s]
    states = [last]
    for origin in reversed(back):
        states.append(int(origin[states[-1]]))
    return states[::-1]


def _chain(tables: list[np.ndarray]) -> list[tuple[int, int]]:
    """For each block of a conversation, the state before it and its last state."""
    score, back = tables[0][STATES], []
    for table in tables[1:]:
        step = score[:, None] + table[:STATES]
        back.append(step.argmax(axis=0))
        score = step.max(axis=0)
    ends = [int(score.argmax())]
    for origin in reversed(back):
        ends.append(int(origin[ends[-1]]))
    ends.reverse()
    return list(zip([STATES, *ends[:-1]], ends))


def format_transcripts(lines: DataFrame, model: dict[str, np.ndarray], block_lines: int = BLOCK_LINES) -> DataFrame:
    """``(conv_id, line_no, role, starts_turn, rendered)`` for every row of ``lines(conv_id, line_no, line)``.

    The rendered lines of a conversation, joined in order, are its transcript
    in one format: ``<|role|>`` above each turn, speaker markers removed.  A
    null line is an empty one; repeated lines are kept; lines without a
    conversation form one of their own.  Lines without a number come after the
    numbered lines of their conversation.
    """
    spark = lines.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kind = lines.schema["conv_id"].dataType.simpleString()
    blocks = materialize(_blocks(lines.select("conv_id", "line_no", "line"), block_lines), spark, "transcript-blocks")

    def sum_up(batches):
        for batch in batches:
            tables = [_best_scores(np.array([_observe(r["line"]) for r in rows]), shared.value).ravel() for rows in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(tables, pa.list_(pa.float64()))], ["conv_id", "block", "scores"])

    def link(batches):
        for batch in batches:
            chained = [_chain([np.array(b["scores"]).reshape(STATES + 1, STATES) for b in blocks]) for blocks in batch.column(1).to_pylist()]
            ends = [[{"block": b["block"], "before": x, "last": y} for b, (x, y) in zip(blocks, pairs)] for blocks, pairs in zip(batch.column(1).to_pylist(), chained)]
            kind = pa.list_(pa.struct([("block", pa.int64()), ("before", pa.int32()), ("last", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(ends, kind)], ["_conv_id", "ends"])

    def write(batches):
        for batch in batches:
            owner, out = [], []
            for k, (rows, before, last) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)))):
                states = _decode(np.array([_observe(r["line"]) for r in rows]), shared.value, before, last)
                for r, state in zip(rows, states):
                    role, starts = ROLES[state // 2], state % 2 == 0
                    text = split_marker(r["line"])[1] if starts else r["line"] or ""
                    owner.append(k)
                    out.append((r["line_no"], role, starts, f"<|{role}|>\n{text}" if starts else text))
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, (pa.int64(), pa.string(), pa.bool_(), pa.string()))]
            yield pa.record_batch([batch.column(0).take(pa.array(owner, pa.int64())), *columns], ["conv_id", "line_no", "role", "starts_turn", "rendered"])

    summed = blocks.mapInArrow(sum_up, f"conv_id {kind}, block long, scores array<double>")
    chains = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "scores"))).alias("blocks"))  # a small table for each block
    ends = chains.mapInArrow(link, f"_conv_id {kind}, ends array<struct<block:long,before:int,last:int>>").select("_conv_id", F.inline("ends").alias("_block", "before", "last"))
    bounded = blocks.join(ends, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("block") == F.col("_block")))
    return bounded.select("conv_id", "lines", "before", "last").mapInArrow(write, f"conv_id {kind}, line_no long, role string, starts_turn boolean, rendered string")
