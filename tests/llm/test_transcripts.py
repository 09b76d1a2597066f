"""Test transcript parsing. All chat turns here are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from policymart.llm.transcripts import (
    ROLES,
    TranscriptModel,
    fit_transcript_model,
    format_chats,
    viterbi,
)
from policymart.sources.tables import literal_table
from tests.llm.corpora import random_words

LABELLED_SCHEMA = (
    "id long, transcript string, openings array<struct<line: int, role: string>>"
)
TURNS = [
    ("user", "Why?"),
    ("assistant", "Because.\nNote: mostly."),
    ("user", "Thanks."),
]


@pytest.mark.parametrize(
    "transcript",
    [
        "User: Why?\nAssistant: Because.\nNote: mostly.\nUser: Thanks.",
        "\r\nHUMAN: Why?\r\n\r\nAI: Because.\r\nNote: mostly.\r\n\r\nHUMAN: Thanks.\r\n",
        "### Instruction:\nWhy?\n\n### Response:\nBecause.\nNote: mostly.\n\n### User\nThanks.",
        "[Robin] Why?\n[Sam] Because.\nNote: mostly.\n[Robin] Thanks.",
        "Robin: Why?\nSam Lee: Because.\nNote: mostly.\nRobin: Thanks.",
        "**Q:** Why?\n**A**: Because.\nNote: mostly.\n**Q:** Thanks.",
        "<|user|>\nWhy?\n<|assistant|>\nBecause.\nNote: mostly.\n<|user|>Thanks.",
    ],
)
def test_parses_common_markers_without_training(transcript):
    assert TranscriptModel().turns(transcript) == TURNS


def test_quoted_marker_in_another_style_does_not_start_new_turn():
    turns = TranscriptModel().turns("[user] It said:\nAssistant: no\n[bot] Sorry.")
    assert turns == [("user", "It said:\nAssistant: no"), ("assistant", "Sorry.")]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for n_lines in (1, 2, 6):
        initial, transitions, emissions = (
            rng.normal(size=shape) for shape in (3, (3, 3), (n_lines, 3))
        )
        scores = {
            path: initial[path[0]]
            + transitions[path[:-1], path[1:]].sum()
            + emissions[range(n_lines), path].sum()
            for path in product(range(3), repeat=n_lines)
        }
        assert tuple(viterbi(initial, transitions, emissions)) == max(
            scores, key=scores.get
        )


def made_up_chat(number):
    """Generate a labelled chat of short questions and long answers, omitting about half the markers."""
    rng = random.Random(number)
    lines = []
    turn_starts = []
    turns = []
    for role in ["user", "assistant"] * rng.randint(1, 4):
        turn_lines = [" ".join(random_words(rng.random(), 4)) + "?"]
        if role == "assistant":
            turn_lines = [
                " ".join(random_words(rng.random(), 30)) + ".",
                "",
            ] * rng.randint(1, 3)
            turn_lines.pop()
        turns.append((role, "\n".join(turn_lines)))
        turn_starts.append({"line": len(lines), "role": role})
        lines += [rng.choice(["", f"{role}: "]) + turn_lines[0], *turn_lines[1:], ""]
    return (number, "\n".join(lines), turn_starts), turns


def test_training_recovers_unmarked_turns_of_held_out_chats(spark):
    rows, expected = zip(*map(made_up_chat, range(400)))
    invalid_rows = [
        (0, None, []),
        *((0, "a", labels) for labels in (None, [None], [{"line": 7, "role": "x"}])),
    ]
    model = fit_transcript_model(
        literal_table(spark, [*rows[200:], *invalid_rows], LABELLED_SCHEMA)
    )

    def compute_accuracy(model):
        parsed_rows = format_chats(
            literal_table(spark, rows[:200], LABELLED_SCHEMA), model
        ).collect()
        return np.mean([row.turns == expected[row.id] for row in parsed_rows])

    assert compute_accuracy(model) >= 0.98 > compute_accuracy(None)


def test_formatting_is_canonical_and_idempotent(spark):
    texts = [None, "", " \n", "hello", "hello", "User: a <|im_start|> b\nBot:"]
    texts.append("Q: x\nA: y\n" * 5000)
    df = literal_table(spark, enumerate(texts), "id long, transcript string")
    formatted_df = format_chats(
        df.withColumns(dict.fromkeys(("turns", "chat", "role"), lit(1)))
    )
    format_user, format_assistant = (
        f"<|im_start|>{role}\n{{}}<|im_end|>\n".format for role in ROLES[1:3]
    )
    chats = [row.chat for row in formatted_df.orderBy("id").collect()]
    assert chats == [
        *[""] * 3,
        *[format_user("hello")] * 2,
        format_user("a <im_start> b") + format_assistant(""),
        (format_user("x") + format_assistant("y")) * 5000,
    ]
    reformatted_df = format_chats(
        formatted_df.select("id", col("chat").alias("transcript"))
    )
    assert [row.chat for row in reformatted_df.orderBy("id").collect()] == chats


def test_training_and_formatting_handle_empty_input(spark):
    empty_df = literal_table(spark, [], LABELLED_SCHEMA)
    assert format_chats(empty_df, fit_transcript_model(empty_df)).collect() == []
