"""Chat formatting with token-level loss masks.

A conversation is rendered whole, encoded once with offsets, and a token counts
for the loss if it lies in an assistant's text: the sorted spans of those texts
are met with the sorted token spans by binary search. The template marks a turn
as

    <|endoftext|>role<|endoftext|>text

where the mark is one special token of the tokenizer, so no token reaches from a
mark into a text. Roles and texts are escaped so that they never hold the mark,
and `unescape` takes that back exactly.

Rows of a conversation arrive sorted by turn and are rendered in parts of
bounded length, cut between turns; since marks separate tokens, the parts'
tokens are those of the whole. A very long conversation is thus many rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playpulse.llm.tokens import read_vocabulary

MARK = "<|endoftext|>"
LEARNED_ROLE = "assistant"
#: Characters after which a part of a long conversation ends at the next turn.
PART_CHARS = 1 << 18

FORMATTED = "conv_id long, part int, formatted string, token_ids array<int>, loss array<boolean>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """`text` without the template's mark; `unescape` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return text.replace("<\\|", "<|").replace("\\\\", "\\")


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted turns and the (start, end) spans of the assistant's texts in them."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escape(role)}{MARK}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body]
        at += len(head) + len(body)
    return "".join(pieces), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """For each token whether its span meets one of the sorted `spans`."""
    at = np.searchsorted(spans[:, 1], starts, "right")
    inside = at < len(spans)
    inside[inside] = ends[inside] > spans[at[inside], 0]
    return inside


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("conv_id", "role", "text"))
        for conv, role, text in zip(*columns, strict=True):
            yield conv, role or "", text or ""


def _format(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(vocabulary)

        def formatted(conv: int, part: int, turns: list) -> pa.RecordBatch:
            text, spans = render(turns)
            found = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.fromiter(chain.from_iterable(found.offsets), np.int32, 2 * len(found)).reshape(-1, 2)
            mask = loss_mask(offsets[:, 0], offsets[:, 1], spans)
            columns = [[conv], [part], [text], [found.ids], [mask]]
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
            names = ["conv_id", "part", "formatted", "token_ids", "loss"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        now, part, turns, size = None, 0, [], 0
        for conv, role, text in _turns(batches):
            if turns and (conv != now or size >= PART_CHARS):
                yield formatted(now, part, turns)
                part, turns, size = part + 1, [], 0
            if conv != now:
                now, part = conv, 0
            turns.append((role, text))
            size += len(text)
        if turns:
            yield formatted(now, part, turns)

    return run


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Formatted text, tokens and loss mask of every conversation, in one row or more.

    `conversations` has conv_id, turn, role and text; turns are ordered by
    `turn`, repeated ones then by role and text, and all are kept. A null role or
    text is empty. Rows with a null conv_id form one conversation. Other columns
    are ignored. `tokenizer_file` is a byte-level tokenizer that knows the mark.
    """
    order = ["conv_id", "turn", "role", "text"]
    return conversations.select(order).repartition("conv_id").sortWithinPartitions(order).mapInArrow(_format(read_vocabulary(tokenizer_file)), FORMATTED)


def learned_text(tokenizer: Tokenizer, token_ids: np.ndarray, loss: np.ndarray) -> str:
    """What the tokens under the loss mask say, unescaped."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], loss.astype(np.int8), [0]))))
    runs = [token_ids[a:b].tolist() for a, b in edges.reshape(-1, 2)]
    return "".join(map(unescape, tokenizer.decode_batch(runs, skip_special_tokens=False)))


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of the turns of a formatted text."""
    fields = [unescape(x) for x in formatted.split(MARK)[1:]]
    return list(zip(fields[::2], fields[1::2], strict=True))


def _digest(vocabulary: str):
    kinds = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(vocabulary)
        now, state = None, None

        def result() -> dict:
            turns, whole, chars, learned, size = state
            return {"conv_id": now, "n_turns": turns, "turns_sha256": whole.hexdigest(), "loss_chars": chars, "loss_sha256": learned.hexdigest(), "formatted_chars": size}

        for batch in batches:
            ended = []
            for conv, text, ids, loss in zip(*(batch[c] for c in ("conv_id", "formatted", "token_ids", "loss")), strict=True):
                conv, text = conv.as_py(), text.as_py()
                if state is None or conv != now:
                    if state is not None:
                        ended.append(result())
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                # Ids and mask stay arrays: as lists they would be a Python object for every token.
                learned = learned_text(tokenizer, ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False))
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_pylist(ended, kinds)
        if state is not None:
            yield pa.RecordBatch.from_pylist([result()], kinds)

    return run


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation, read back from its formatted text, tokens and mask alone.

    n_turns and turns_sha256 (role, newline, text, newline of each turn) show that
    formatting lost nothing; loss_chars and loss_sha256 show what is learned.
    """
    order = ["conv_id", "part"]
    return formatted.repartition("conv_id").sortWithinPartitions(order).mapInArrow(_digest(read_vocabulary(tokenizer_file)), DIGESTS)
