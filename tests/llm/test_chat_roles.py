import random

import numpy as np
import pytest

from tessera.llm import chat_roles as C


def _made_up_lines(conversations=60, seed=1):
    """Transcripts made up for the test, some turns without a marker: (conv_id, line_no, line, role, starts)."""
    rng, rows = random.Random(seed), []
    for conv in range(conversations):
        names = rng.choice([("User: ", "Assistant: "), ("**Human:** ", "**AI:** "), ("Q: ", "A: ")])
        n = 0
        for turn in range(rng.randrange(2, 12)):
            role = ("user", "assistant")[turn % 2]
            for k in range(1 if role == "user" else rng.randrange(2, 5)):
                text = "what is it?" if role == "user" else "a rather long answer about the matter at hand, part by part"
                marker = names[turn % 2] if k == 0 and rng.random() > 0.15 else ""
                rows.append((conv, n, marker + text, role, k == 0))
                n += 1
    return rows


COLUMNS = "conv_id long, line_no long, line string, role string, starts boolean"


@pytest.mark.parametrize("block_lines", [4096, 3])
def test_roles_are_recovered(spark, block_lines):
    model = C.learn_roles(spark.createDataFrame(_made_up_lines(), COLUMNS))
    rows = _made_up_lines(seed=2)
    got = {(r.conv_id, r.line_no): r for r in C.format_transcripts(spark.createDataFrame(rows, COLUMNS), model, block_lines).collect()}
    assert len(got) == len(rows)
    assert np.mean([got[c, n].role == role and got[c, n].starts_turn == starts for c, n, _, role, starts in rows]) > 0.95
    assert got[0, 0].rendered == "<|user|>\nwhat is it?"


def test_blocks_give_the_best_path_of_the_whole():
    rng = np.random.default_rng(5)
    model = {"start": rng.normal(size=C.STATES), "move": rng.normal(size=(C.STATES, C.STATES)), "see": rng.normal(size=(C.STATES, C._SEEN))}
    seen = rng.integers(0, C._SEEN, 50)
    whole = C._decode(seen, model, C.STATES, int(C._best_scores(seen, model)[C.STATES].argmax()))
    parts = [seen[k : k + 8] for k in range(0, 50, 8)]
    ends = C._chain([C._best_scores(p, model) for p in parts])
    assert whole == [s for p, (before, last) in zip(parts, ends) for s in C._decode(p, model, before, last)]


def test_odd_lines(spark):
    rows = [(1, 0, None, None, None), (1, 1, "", "user", True), (1, 1, "", "user", True), (None, 5, "User: hi " * 9999, "user", True), (2, None, "x", "user", True), (3, 7, "Bob: hi", "other", True)]
    lines = spark.createDataFrame(rows, COLUMNS)
    model = C.learn_roles(lines)
    assert C.format_transcripts(lines, model).count() == len(rows)
    assert C.format_transcripts(lines.limit(0), C.learn_roles(lines.limit(0))).count() == 0
    assert C.split_marker("### Assistant") == (2, "") and C.split_marker("Note: this") == (None, "Note: this")


@pytest.mark.parametrize("block_lines", [4096, 2])
def test_lines_without_a_number_follow_the_others(spark, block_lines):
    model = C.learn_roles(spark.createDataFrame(_made_up_lines(), COLUMNS))
    # made up for the test
    rows = [(1, None, "Assistant: a rather long answer about the matter"), (1, 0, "User: what is it?"), (1, None, "part by part, and so on to the end"), (2, None, "User: who?")]
    lines = spark.createDataFrame(rows, "conv_id long, line_no long, line string").coalesce(1)
    got = sorted((tuple(r) for r in C.format_transcripts(lines, model, block_lines).collect()), key=str)
    assert got == sorted([
        (1, 0, "user", True, "<|user|>\nwhat is it?"), (1, None, "assistant", True, "<|assistant|>\na rather long answer about the matter"),
        (1, None, "assistant", False, "part by part, and so on to the end"), (2, None, "user", True, "<|user|>\nwho?"),
    ], key=str)
