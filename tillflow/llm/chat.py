"""Chat formatting at token level, with a loss mask, and reading it back.

A turn is the reserved id TURN, the role's tokens, TEXT, the text's tokens and END. As
text these read ``### role: text</turn>`` and a line feed. Control strings inside a role
or text are escaped by a backslash, and backslashes by another, so a turn can be read
back from the ids as well as from the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The template's strings, for the reserved ids after the vocabulary in this order.
TURN, TEXT, END = "### ", ": ", "</turn>\n"
CONTROL = re.compile(r"\\|###|</turn>")
COLON = re.compile(r":")


def escape(text: str, more: re.Pattern | None = None) -> str:
    """Puts a backslash before control strings and backslashes."""
    text = CONTROL.sub(lambda m: "\\" + m[0], text)
    return more.sub(r"\\:", text) if more else text


def restore(text: str) -> str:
    """Undoes :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


@lru_cache(2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    t = Tokenizer.from_file(path)
    t.encode_special_tokens = True  # their strings in a text are ordinary text
    return t


def format_turns(turns: DataFrame, vocabulary: str, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn, ``conv_id, ids, loss_mask``, each conversation's in order.

    ``loss_mask`` is 1 for the tokens of an assistant's text. Null roles and texts are
    empty. Turns of equal number follow each other by role and text, so repeated rows
    stay. A conversation lies in one partition but is never held as a whole.
    ``vocabulary`` is a lossless ``tokenizers`` file on every machine.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        first = tokenizer.get_vocab_size()
        for batch in batches:
            roles, texts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            parts = [x for r, t in zip(roles, texts, strict=True) for x in (escape(r, COLON), escape(t))]
            coded = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            ids, masks = [], []
            for role, r, t in zip(roles, coded[::2], coded[1::2], strict=True):
                ids.append([first, *r, first + 1, *t, first + 2])
                edges = np.zeros(len(ids[-1]), np.int8)
                if role == "assistant" and t:
                    edges[len(r) + 2] = 1
                    edges[-1] = -1
                masks.append(np.cumsum(edges, dtype=np.int8))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int8()))],
                ["conv_id", "ids", "loss_mask"])

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, ids array<int>, loss_mask array<tinyint>"))


def read_turns(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of conversations read back from :func:`format_turns`.

    ``conv_id, n_turns, turns_sha256`` (of role, text and line feeds), ``loss_chars,
    loss_sha256`` (all text under the mask) and ``formatted_chars``.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        first = tokenizer.get_vocab_size()
        now = None
        for batch in batches:
            done = []
            for conv, ids, mask in zip(*batch.columns, strict=True):
                conv, ids, mask = conv.as_py(), ids.values.to_numpy(), mask.values.to_numpy()
                if now is None or now[0] != conv:
                    if now:
                        done.append(now)
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                middle = int(np.flatnonzero(ids == first + 1)[0])
                role, text, loss = tokenizer.decode_batch(
                    [ids[1:middle].tolist(), ids[middle + 1:-1].tolist(), ids[mask == 1].tolist()],
                    skip_special_tokens=False)
                now[1] += 1
                now[2].update(f"{restore(role)}\n{restore(text)}\n".encode())
                now[3] += len(restore(loss))
                now[4].update(restore(loss).encode())
                now[5] += len(TURN) + len(role) + len(TEXT) + len(text) + len(END)
            yield table(done, batch.column(0).type)
        if now:
            yield table([now], batch.column(0).type)

    def table(rows: list[list], id_type: pa.DataType) -> pa.RecordBatch:
        columns = [[r[i].hexdigest() if i in (2, 4) else r[i] for r in rows] for i in range(6)]
        kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
