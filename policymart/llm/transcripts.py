"""Parse plain-text chat transcripts into turns and render them in a canonical format.

Speaker markers vary in style or may be missing, and a line within a turn may look like a marker.
A hidden Markov model therefore labels each line as starting or continuing a turn for some role.
Its features are the line's marker, preceding context, ending, length and paragraph length. The
Viterbi algorithm finds the most likely state sequence for the whole transcript.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    lit,
    regexp_replace,
    transform,
)

from policymart.llm.support.arrays import iter_slabs

# Each role and its common aliases in transcripts.
SPEAKER_NAMES = {
    "system": ("system", "sys", "context", "developer"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "me",
        "q",
        "question",
        "instruction",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "a",
        "answer",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(SPEAKER_NAMES)
TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Supported speaker marker styles: <|im_start|>x, <|x|> or <x>, [x], **x:**, ### x: and x:
_NAME = r"([^\W\d_]\w{0,19}(?: \w{1,20})?)"
_MARKER = re.compile(
    rf"(?:<\|im_start\|>(\w{{1,20}})|<\|?{_NAME}\|?>|\[{_NAME}\]:?|\*\*{_NAME}(?::\*\*|\*\*:)"
    rf"|#{{1,6}} ?{_NAME}(?::|$)|{_NAME}:(?= |$)) ?"
)
_LINE_BREAK = re.compile(r"\r?\n")
_ROLE_OF_NAME = {
    name: n for n, role in enumerate(ROLES) for name in SPEAKER_NAMES[role]
}

# State r starts a turn for role r, and state r + len(ROLES) continues it.
_OPENING = slice(0, len(ROLES))
_CONTINUING = slice(len(ROLES), 2 * len(ROLES))
_STATES = 2 * len(ROLES)

# A marker identifies a known role, or the transcript's first, second or any later unknown speaker.
_SPEAKERS = len(ROLES) + 3

# Feature cardinalities: marker (none, or a speaker in the primary or another style); context
# (first line, after a blank line, after text); ending (blank, question, sentence, other); line
# length (four buckets); paragraph length (six buckets on a paragraph's first line, otherwise 0).
_FEATURE_SIZES = 1 + 2 * _SPEAKERS, 3, 4, 4, 7

# The count matrix has one row per state: initial count, transition counts, then emission counts.
_COUNT_OFFSETS = np.cumsum([1, _STATES, *_FEATURE_SIZES])


class TranscriptModel:
    """HMM estimated from labelled line counts. Without counts, its priors handle common markers."""

    def __init__(self, counts: np.ndarray | float = 0.0) -> None:
        start, trans, *emissions = np.split(
            _prior_counts() + counts, _COUNT_OFFSETS[:-1], axis=1
        )
        self._first = _log_probabilities(start.T)[0]
        self._moves = _log_probabilities(trans)
        self._emissions = [_log_probabilities(table).T for table in emissions]

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """Return each turn's role and text, with the marker and surrounding whitespace removed."""
        lines = _LINE_BREAK.split((transcript or "").strip())
        if lines == [""]:
            return []
        log_emissions = sum(
            table[obs] for table, obs in zip(self._emissions, line_features(lines).T)
        )
        states = viterbi(self._first, self._moves, log_emissions)
        turn_starts = [
            index for index, state in enumerate(states) if state < len(ROLES)
        ]
        turns = []
        for start, end in pairwise([*turn_starts, len(lines)]):
            marker = _MARKER.match(lines[start])
            text = "\n".join(lines[start:end])[marker.end() if marker else 0 :]
            turns.append(
                (ROLES[states[start]], text.strip().removesuffix("<|im_end|>").rstrip())
            )
        return turns


def viterbi(
    log_start: np.ndarray, log_trans: np.ndarray, log_emissions: np.ndarray
) -> list[int]:
    """Return the most likely state path given initial, transition and emission log probabilities.

    Ties are broken by the lowest state index.
    """
    scores = log_start + log_emissions[0]
    backpointers = np.zeros(log_emissions.shape, np.int8)
    for t in range(1, len(log_emissions)):
        candidates = scores[:, None] + log_trans
        backpointers[t], scores = (
            candidates.argmax(axis=0),
            candidates.max(axis=0) + log_emissions[t],
        )
    path = [int(scores.argmax())]
    for prev_states in backpointers[:0:-1]:
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def line_features(lines: Sequence[str]) -> np.ndarray:
    """Return one feature vector per line. The first marker sets the transcript's primary style."""
    rows = []
    speaker_ranks = {}
    primary_style = None
    context = 0
    for line in lines:
        marker_type, body = 0, line.rstrip()
        if marker := _MARKER.match(line):
            primary_style = primary_style or marker.lastindex
            name = marker[marker.lastindex].lower()
            is_alt_style = marker.lastindex != primary_style
            speaker = _ROLE_OF_NAME.get(name)
            if speaker is None:
                rank = (
                    2
                    if is_alt_style
                    else speaker_ranks.setdefault(name, len(speaker_ranks))
                )
                speaker = len(ROLES) + min(rank, 2)
            elif ROLES[speaker] in ("user", "assistant") and not is_alt_style:
                speaker_ranks.setdefault(ROLES[speaker], len(speaker_ranks))
            marker_type = 1 + speaker + _SPEAKERS * is_alt_style
        ending = {"": 0, "?": 1, ".": 2, "!": 2}.get(body[-1:], 3)
        rows.append((marker_type, context, ending, min(len(body) // 64, 3)))
        context = 2 if body else 1
    features = np.array(rows)
    paragraph_starts = np.flatnonzero((features[:, 0] > 0) | (features[:, 1] < 2))
    paragraph_lengths = np.add.reduceat([len(line) for line in lines], paragraph_starts)
    paragraph_buckets = np.zeros(len(lines), int)
    paragraph_buckets[paragraph_starts] = np.digitize(
        paragraph_lengths, [0, 50, 100, 200, 400, 800]
    )
    return np.column_stack([features, paragraph_buckets])


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit on all rows of ``transcript`` and ``openings``, an array of ``line`` and ``role``.

    Line numbers are zero-based. A row is skipped unless its first line starts a turn, all its line
    numbers are in range and all its roles are in ``ROLES``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_STATES, _COUNT_OFFSETS[-1]))
        for slab in iter_slabs(batches, column="transcript"):
            for row in slab.to_pylist():
                turn_starts = {
                    label["line"]: label["role"] for label in row["openings"] if label
                }
                _count_lines(counts, _LINE_BREAK.split(row["transcript"]), turn_starts)
        yield pa.record_batch({"cell": np.arange(counts.size), "lines": counts.ravel()})

    rows = labelled.select("transcript", "openings").dropna()
    cells = (
        rows.mapInArrow(count_partition, "cell long, lines double")
        .groupBy("cell")
        .sum("lines")
    )
    counts = np.zeros((_STATES, _COUNT_OFFSETS[-1]))
    for cell, line_count in cells.collect():
        counts.flat[cell] = line_count
    return TranscriptModel(counts)


def format_chats(
    transcripts: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Parse each ``transcript`` into ``turns`` and render those as ChatML in ``chat``.

    A null or blank transcript yields no turns and an empty chat. Other columns are unchanged.
    """
    model = model or TranscriptModel()
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])

    def parse(texts: pa.Array) -> pa.Array:
        parsed = (model.turns(text.as_py()) for text in texts)
        return pa.array(parsed, pa.list_(turn_type), size=len(texts))

    parsed = transcripts.withColumn(
        "turns", arrow_udf(parse, TURNS_SCHEMA)("transcript")
    )
    return parsed.withColumn("chat", render_turns(col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML. Strip pipes from embedded delimiters to prevent turn injection."""

    def render(turn: Column) -> Column:
        text = regexp_replace(turn.text, r"<\|(im_start|im_end)\|>", "<$1>")
        return concat(
            lit("<|im_start|>"), turn.role, lit("\n"), text, lit("<|im_end|>\n")
        )

    return array_join(transform(turns, render), "")


def _count_lines(
    counts: np.ndarray, lines: Sequence[str], turn_starts: dict[int, str]
) -> None:
    is_valid = all(
        i in range(len(lines)) and role in ROLES for i, role in turn_starts.items()
    )
    if 0 not in turn_starts or not is_valid:
        return
    states = np.empty(len(lines), int)
    for start, end in pairwise([*sorted(turn_starts), len(lines)]):
        states[start] = ROLES.index(turn_starts[start])
        states[start + 1 : end] = states[start] + len(ROLES)
    counts[states[0], 0] += 1
    np.add.at(counts, (states[:-1], _COUNT_OFFSETS[0] + states[1:]), 1)
    np.add.at(counts, (states[:, None], _COUNT_OFFSETS[1:-1] + line_features(lines)), 1)


def _prior_counts() -> np.ndarray:
    """Return prior pseudocounts that assume mostly reliable markers and alternating speakers.

    Zero counts remain impossible after training: a role can only continue its own turn.
    """
    counts = np.ones((_STATES, _COUNT_OFFSETS[-1]))
    identity = np.eye(len(ROLES))
    start, trans, markers, context, *_ = np.split(counts, _COUNT_OFFSETS[:-1], axis=1)
    user = ROLES.index("user")
    assistant = ROLES.index("assistant")
    start[user], start[_CONTINUING] = 5, 0
    trans[:, _CONTINUING] = 20 * np.vstack([identity, identity])
    trans[user :: len(ROLES), assistant] = trans[assistant :: len(ROLES), user] = 10
    markers[_OPENING], markers[_CONTINUING] = 0.001, 0.1
    markers[_OPENING, 0], markers[_CONTINUING, 0] = 0.5, 20
    markers[_OPENING, 1 : 1 + len(ROLES)] += 20 * identity
    markers[user, 1 + len(ROLES)] = markers[assistant, 2 + len(ROLES)] = 5
    context[_CONTINUING] = 0.01, 1, 4
    return counts


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))
