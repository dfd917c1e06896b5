"""Chat formatting: conversations as single training texts, with the characters to learn from.

Every turn stands between marks of its role, ``<s>`` opens the conversation:

    <s>[SYS] Be brief. [/SYS][INST] Hello [/INST][ANS] Hi there.</s>

A text that contains such a mark itself gets a backslash inside it (``[INST]`` becomes
``[\\INST]``, and that ``[\\\\INST]``), so marks are never ambiguous and :func:`read_turns` gives
back exactly what was written.

The texts of a batch are assembled by columns: the lengths of all segments give their offsets in
one output buffer, and marks and contents are copied there by index, without a Python string per turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN = "<s>"
# Marks before and after a turn of a role. Any other role is named in the turn.
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("[ANS] ", "</s>")}
NAMED = ("[ROLE] ", " [SAYS] ", " [/ROLE]")

_TAIL = r"(?:/?SYS\]|/?INST\]|ANS\]|/?ROLE\]|SAYS\]|/?s>)"
_MARK = rf"([\[<])(\\*{_TAIL})"
_ESCAPED = re.compile(rf"([\[<])\\(\\*{_TAIL})")
_TURN = re.compile("|".join(f"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}" for role, (a, b) in MARKS.items())
                   + f"|{re.escape(NAMED[0])}(?P<role>.*?){re.escape(NAMED[1])}(?P<text>.*?){re.escape(NAMED[2])}", re.S)

PIECES = ["", OPEN, *[mark for pair in MARKS.values() for mark in pair], *NAMED]
COPY_BYTES = 1 << 22  # bytes copied by index at a time
PART_BYTES = 1 << 26  # a longer conversation goes on in a further row

DIGEST_TYPES = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                          ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
SCHEMA = "conv_id bigint, part int, formatted string, loss array<struct<start:int,end:int>>"


def unescape(text: str) -> str:
    """The text as it was before its marks were escaped."""
    return _ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    for turn in _TURN.finditer(formatted):
        if turn.lastgroup == "text":
            yield unescape(turn["role"]), unescape(turn["text"])
        else:
            yield turn.lastgroup, unescape(turn[turn.lastgroup])


def _escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), _MARK, r"\1\\\2")


def _copy(out: np.ndarray, at: np.ndarray, texts: pa.Array) -> None:
    """Write each text to its place in ``out``."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or bounds[-1] == bounds[0]:
        return
    source, shift = np.frombuffer(texts.buffers()[2], np.uint8), at - bounds[:-1]
    for low in range(int(bounds[0]), int(bounds[-1]), COPY_BYTES):
        high = min(low + COPY_BYTES, int(bounds[-1]))
        lengths = np.diff(np.clip(bounds, low, high))
        out[np.repeat(shift, lengths) + np.arange(low, high)] = source[low:high]


def assemble(turns: pa.Table, part: int = 0) -> pa.RecordBatch:
    """One row per conversation of ``turns`` (conv_id, role, text), which come in their order.

    ``part`` above 0 says that the first conversation is continued.
    """
    turns = turns.combine_chunks()
    ids, roles, texts = (c.chunk(0) for c in turns.columns)
    known = pc.fill_null(pc.index_in(roles, pa.array(list(MARKS))), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    named = known < 0
    roles = _escaped(pc.if_else(pa.array(named), roles, pa.scalar("", pa.string())))
    texts = _escaped(texts)

    same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    same |= (ids[1:].is_null().to_numpy(zero_copy_only=False) & ids[:-1].is_null().to_numpy(zero_copy_only=False))
    first = np.r_[True, ~same]
    opened = first.copy()
    opened[0] = part == 0

    # Segments of a turn: opening, mark, role name, mark, text, mark.
    kinds = np.stack([opened.astype(np.int64), np.where(named, len(PIECES) - 3, 2 + 2 * known),
                      np.where(named, len(PIECES) - 2, 0), np.where(named, len(PIECES) - 1, 3 + 2 * known)], 1)
    fixed = np.array([len(p) for p in PIECES])[kinds]

    def laid_out(role_sizes: pa.Array, text_sizes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.column_stack([fixed[:, 0], fixed[:, 1], role_sizes.to_numpy(), fixed[:, 2], text_sizes.to_numpy(), fixed[:, 3]])
        ends = np.cumsum(sizes.reshape(-1)).reshape(sizes.shape)
        return ends - sizes, ends

    starts, ends = laid_out(pc.binary_length(roles), pc.binary_length(texts))
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for column, at in enumerate((0, 1, 3, 5)):
        for kind in np.unique(kinds[:, column]):
            mark = np.frombuffer(PIECES[kind].encode(), np.uint8)
            out[starts[kinds[:, column] == kind, at][:, None] + np.arange(len(mark))] = mark
    _copy(out, starts[:, 2], roles)
    _copy(out, starts[:, 4], texts)

    heads = np.flatnonzero(first)
    formatted = pa.StringArray.from_buffers(
        len(heads), pa.py_buffer(np.r_[starts[heads, 0], len(out)].astype(np.int32)), pa.py_buffer(out))
    starts, ends = laid_out(pc.utf8_length(roles), pc.utf8_length(texts))
    learnt = known == list(MARKS).index("assistant")
    origin = starts[heads, 0][np.cumsum(first) - 1]
    spans = pa.StructArray.from_arrays([pa.array((edge[:, 4] - origin)[learnt].astype(np.int32)) for edge in (starts, ends)],
                                       ["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(learnt)][np.r_[heads, len(first)]].astype(np.int32)), spans)
    parts = np.zeros(len(heads), np.int32)
    parts[0] = part
    return pa.record_batch([ids.take(pa.array(heads)), pa.array(parts), formatted, loss], names=["conv_id", "part", "formatted", "loss"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formats sorted turns; the last conversation of a batch waits for its other turns."""
    waiting, part, begun = None, 0, None  # ``part`` rows of conversation ``begun`` are out already
    for batch in batches:
        if not batch.num_rows:
            continue
        turns = pa.Table.from_batches([batch])
        if waiting is not None:
            turns = pa.concat_tables([waiting, turns])
        ids = turns["conv_id"].to_pylist()
        if part and ids[0] != begun:
            part = 0
        last = len(ids) - 1
        while last and ids[last - 1] == ids[-1]:
            last -= 1
        if last:
            yield assemble(turns.slice(0, last), part)
            part = 0
        waiting = turns.slice(last)
        if waiting.nbytes > PART_BYTES:
            yield assemble(waiting, part)
            waiting, part, begun = None, part + 1, ids[-1]
    if waiting is not None:
        yield assemble(waiting, part)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, part, formatted, loss) of each conversation of ``turns`` (conv_id, turn, role, text).

    ``loss`` lists the characters of ``formatted`` to learn from: the assistant's texts, without
    marks. Turns go by number, null first, then by role and text; repeated rows stay. A null text
    is empty, a null role is a role without a name, and rows without a conv_id are one conversation.
    A conversation of more than 64 MB goes on in further rows, ``part`` 1, 2, ...; their texts
    follow one another directly. Other columns are left out.
    """
    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, SCHEMA)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads formatted rows back; parts of a conversation arrive one after the other."""
    fields = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, turns, loss = None, None, None

    def told() -> dict:
        return {**now, "turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    for batch in batches:
        done = []
        for conv_id, part, formatted, spans in zip(*[c.to_pylist() for c in batch.columns]):
            if not part:
                if now:
                    done.append(told())
                now = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for role, text in read_turns(formatted):
                now["n_turns"] += 1
                turns.update(f"{role}\n{text}\n".encode())
            for span in spans:
                text = unescape(formatted[span["start"]:span["end"]])
                now["loss_chars"] += len(text)
                loss.update(text.encode())
            now["formatted_chars"] += len(formatted)
        yield pa.RecordBatch.from_pylist([{f: d[f] for f in fields} for d in done], DIGEST_TYPES)
    if now:
        yield pa.RecordBatch.from_pylist([told()], DIGEST_TYPES)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What reading the formatted conversations gives back: one row of counts and SHA-256 digests each.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed, and
    ``loss_sha256`` the texts to learn from with nothing between them.
    """
    return format_conversations(turns).mapInArrow(
        _digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
