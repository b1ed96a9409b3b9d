"""Chat templates with loss masks.

A conversation is rendered whole and encoded once; the tokenizer's offsets tell which
tokens lie in an assistant's text.  Control strings are single tokens, so no token
crosses the border of a text, and texts that spell a control string are escaped.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from loanrisk.session import ship_package

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
#: Characters after which a very long conversation goes on in another part.
PART_CHARS = 1 << 20
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """Text in which no control string can occur."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted turns, and the sorted spans of learned texts in them."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token lies in one of the sorted spans.  A token covers the
    characters from the end of the token before it to its own end; the tokens of
    one character end together and share its place."""
    if not len(spans):
        return np.zeros(len(ends), bool)
    span = np.searchsorted(spans[:, 0], ends, "left") - 1  # the last that starts before the token's end
    return (span >= 0) & (ends <= spans[span, 1])


def chat_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that knows the template's control strings as single tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(x, normalized=False) for x in (TURN, TEXT, END)])
    return tokenizer


_TOKENIZERS: dict[int, Tokenizer] = {}


def _own_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of this Python worker, made once for all its tasks."""
    if (key := hash(definition)) not in _TOKENIZERS:
        # Spark runs a task per core already; more threads would each hold memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TOKENIZERS[key] = chat_tokenizer(definition)
    return _TOKENIZERS[key]


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[int, int, list[tuple[str, str]]]]]:
    """(conversation, part, turns) in lists of about PART_CHARS, from sorted rows."""
    ready, turns, chars, total, part, current = [], [], 0, 0, 0, None
    for batch in batches:
        for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and (conv != current or chars >= PART_CHARS):
                ready.append((current, part, turns))
                part, turns, chars = (part + 1 if conv == current else 0), [], 0
                if total >= PART_CHARS:
                    yield ready
                    ready, total = [], 0
            current = conv
            turns.append((role or "", text or ""))
            chars += len(text or "")
            total += len(text or "")
    if turns:
        yield [*ready, (current, part, turns)]


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Formatted and encoded conversations with their loss masks.

    One row per conversation: ``conv_col``, ``part`` (0; very long conversations go on in
    further parts, cut between turns), ``formatted``, and per token ``ids``, ``ends`` (end
    offset in ``formatted``) and ``loss`` (whether it belongs to an assistant's text).
    Turns are ordered by ``turn_col``, then role and text; null roles and texts are
    empty; rows with a null conversation form one; other columns are ignored.
    """
    spark = turns.sparkSession
    ship_package(spark)
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _own_tokenizer(definition.value)
        for ready in _parts(batches):
            rendered = [render(turns) for _, _, turns in ready]
            encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
            ends = [np.array(e.offsets, np.int64).reshape(-1, 2)[:, 1] for e in encoded]
            yield pa.record_batch([
                pa.array([conv for conv, _, _ in ready], pa.int64()), pa.array([part for _, part, _ in ready], pa.int32()),
                pa.array([text for text, _ in rendered]), pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([loss_mask(e, spans) for e, (_, spans) in zip(ends, rendered)], pa.list_(pa.bool_()))],
                names=[conv_col, "part", "formatted", "ids", "ends", "loss"])

    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    rows = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text")
    return rows.mapInArrow(run, f"`{conv_col}` long, part int, formatted string, ids array<int>, ends array<int>, "
                                "loss array<boolean>")


class _Digest:
    """What has been read back of one conversation."""

    def __init__(self):
        self.turns, self.said, self.learned = 0, sha256(), sha256()
        self.loss_chars = self.chars = 0

    def add(self, formatted: str, ends: np.ndarray, loss: np.ndarray) -> None:
        for role, text in _TURNS.findall(formatted):
            self.said.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            self.turns += 1
        starts = np.concatenate(([0], np.maximum.accumulate(ends)[:-1])) if len(ends) else ends
        learned = unescape("".join(formatted[a:b] for a, b in zip(starts[loss].tolist(), ends[loss].tolist())))
        self.learned.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(formatted)


def chat_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Reads formatted conversations back: their turns, and the text under the loss mask.

    Takes the direct result of ``format_chats``, whose parts lie in order.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None

        def row(conv: int | None, d: _Digest) -> tuple:
            return conv, d.turns, d.said.hexdigest(), d.loss_chars, d.learned.hexdigest(), d.chars

        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                conv = batch[0][i].as_py()
                if batch["part"][i].as_py() == 0:
                    if held:
                        rows.append(row(current, held))
                    current, held = conv, _Digest()
                held.add(batch["formatted"][i].as_py(), batch["ends"][i].values.to_numpy(),
                         batch["loss"][i].values.to_numpy(zero_copy_only=False))
            yield _digest_rows(rows, conv_col)
        if held:
            yield _digest_rows([row(current, held)], conv_col)

    return formatted.mapInArrow(run, f"`{conv_col}` long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def _digest_rows(rows: list[tuple], conv_col: str) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [conv_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names=names)
