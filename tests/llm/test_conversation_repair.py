"""Tests for conversation repair. All chat turns are synthetic."""

import random
import time
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stemwood.llm.conversation_repair import (
    MIN_ROW_BYTES,
    repair_conversations,
    build_repair_report,
)
from stemwood.llm.turn_edits import EMPTY, EditCosts, ConversationEditor
from stemwood.llm.viterbi import Transition, Trellis
from tests.llm.plain_repair import find_min_cost_edits, reference_report

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
CONFLICTING_COLUMNS = "part copy rows fault weight previous cost audit messages".split()


def spelled(symbols):
    """Build rows with the roles and violations encoded by ``symbols``."""
    return [
        (
            turn,
            ROLES[symbol.lower()],
            "" if symbol == "x" else f"{turn}{'.' * symbol.islower()}",
        )
        for turn, symbol in enumerate(symbols)
    ]


def table(spark, conversations):
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    )
    return turns.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def generate_malformed_turns(rng, n_rows):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = ["Sí.", "Sí.", "Why? \x0b", "Hm!\xa0", "cut off", " \t\x0c\r\n", "", None]
    return [
        (
            rng.choice([turn, turn, turn, turn + 1, 2 * turn, None]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Turn {turn}."] * 12]),
        )
        for turn in range(n_rows)
    ]


def test_short_conversations_get_lexicographically_smallest_min_cost_audit():
    editor = ConversationEditor(EditCosts())
    for length in range(5):
        for symbols in map("".join, product("suaoSUAx", repeat=length)):
            edits = editor.edit(symbols)
            assert (edits["cost"], edits["audit"]) == find_min_cost_edits(
                spelled(symbols)
            )[:2]


@given(
    st.text("suaoSUAOxuaua", min_size=2, max_size=40),
    st.builds(
        EditCosts, *[st.integers(0, 5)] * 2, st.integers(1, 5), st.integers(0, 5)
    ),
    st.integers(1, 7),
)
def test_chunked_and_unchunked_edits_match_brute_force(symbols, costs, chunk_size):
    editor = ConversationEditor(costs)
    chunks = [
        symbols[start : start + chunk_size]
        for start in range(0, len(symbols), chunk_size)
    ]
    states = [EMPTY, *editor.states_after(map(editor.as_one_step, chunks))]
    results = list(map(editor.edit, chunks, states, states[1:]))
    chunked = sum(edits["cost"] for edits in results), "".join(
        edits["audit"] for edits in results
    )
    unchunked = editor.edit(symbols)
    expected = find_min_cost_edits(spelled(symbols), costs)
    assert chunked == (unchunked["cost"], unchunked["audit"]) == expected[:2]


def test_breaks_ties_between_paths_that_diverge_early():
    editor = ConversationEditor(EditCosts())
    assert editor.edit("u" * 600)["audit"] == "KR" * 300
    assert editor.edit("u" * 601)["audit"] == "KI" + "KR" * 300


def test_long_unresolved_tie_does_not_degrade_performance():
    def timed_audit(symbols):
        started = time.process_time()
        return (
            ConversationEditor(EditCosts()).edit(symbols)["audit"],
            time.process_time() - started,
        )

    (baseline, baseline_time), (tied, tied_time) = map(
        timed_audit, ["ua" * 25_000, "u" * 50_001]
    )
    assert (baseline, tied) == ("K" * 50_000, "KI" + "KR" * 25_000)
    assert tied_time < 20 * baseline_time


def test_decoder_emits_edits_incrementally():
    editor, n_read = ConversationEditor(EditCosts()), 0

    def iter_steps():
        nonlocal n_read
        for n_read, symbol in enumerate("s" + "uauaxuauuaUa" * 1_000, 1):
            yield editor._steps[symbol]

    assert (
        max(
            n_read - n_out
            for n_out, _ in enumerate(editor._decode(iter_steps(), EMPTY))
        )
        < 12
    )


def test_trellis_emits_nothing_until_survivor_paths_merge():
    trellis = Trellis(0)
    assert trellis.advance([[Transition("b", 0, 0), Transition("a", 1, 0)]]) == []
    for _ in range(50):
        assert trellis.advance([[Transition("a", 0, 0)], [Transition("z", 1, 0)]]) == []
    transitions = trellis.advance([[Transition("a", 0, 0)], [Transition("z", 0, 0)]])
    assert "".join(transition.label for transition in transitions) == "a" + "z" * 51


def test_repaired_messages_preserve_source_turn_numbers(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello."),
        (2, "user", "How tall is it?"),
        (2, "user", "How tall is it?"),
        (3, "user", "Thirty metres."),
        (6, "user", None),
    ]
    (actual,) = repair_conversations(table(spark, {1: rows})).collect()
    assert (actual.audit, actual.cost, actual.gaps, actual.is_whole) == (
        "KIKKDRD",
        14,
        2,
        True,
    )
    assert list(map(tuple, actual.messages)) == [
        rows[0],
        (None, "user", ""),
        *rows[1:3],
        (3, "assistant", "Thirty metres."),
    ]


@pytest.mark.parametrize("part_rows", [1_000, 5])
def test_malformed_conversation_repairs_match_brute_force(
    spark, like_a_cluster, part_rows
):
    rng = random.Random(15)
    conversations = {
        conv_id: generate_malformed_turns(rng, rng.randint(1, 12))
        for conv_id in [None, *range(150)]
    }
    conversations[-1] = generate_malformed_turns(rng, 200)
    conversations[-2] = [(None, "user", "Again.")] * 40
    conversations[-3] = [(0, "user", "long " * 500_000), (1, "assistant", "Short.")]
    turns = table(spark, conversations)
    repaired = repair_conversations(turns, part_bytes=part_rows * MIN_ROW_BYTES)
    actual = {row[0]: tuple(row[1:]) for row in build_repair_report(repaired).collect()}
    assert actual == {
        conv_id: reference_report(rows) for conv_id, rows in conversations.items()
    }
    assert repaired.filter(f"length(replace(audit, 'I')) > {part_rows}").isEmpty()


def test_small_conversations_are_shuffled_once(spark):
    report = build_repair_report(
        repair_conversations(table(spark, {1: spelled("sua")}))
    )
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_empty_table_returns_no_rows(spark):
    assert build_repair_report(repair_conversations(table(spark, {}))).collect() == []
