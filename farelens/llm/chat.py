"""Formatting conversations as training windows within a token budget.

A conversation is cut where turns end. Each window starts with the system
turn and with some of the latest turns of the window before, both masked from
the loss, and then takes new turns as long as they fit. So every assistant
turn is a target once, with context before it.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
PIECE = re.compile(r"\w{1,6}|[^\w\s]")
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """Puts a backslash between < and | (and one more where there are some), so no text holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def count_pieces(text: str) -> int:
    """An estimate of a text's tokens: word pieces of up to six characters and single marks."""
    return sum(1 for _ in PIECE.finditer(text))


class Windows:
    """Builds one conversation's windows turn by turn; it holds one window at a time."""

    def __init__(self, budget: int, history: int, longest_system: int, count):
        self.budget, self.history, self.longest_system, self.count = budget, history, longest_system, count
        self.system, self.past, self.new, self.number = None, deque(), [], 0
        self.used = 0

    def add(self, role: str, text: str) -> dict | None:
        """Takes a turn; returns the window that had to be closed before it, if any."""
        turn = (role, text, self.count(text) + 4)
        done = None
        if self.new and self.used + turn[2] > self.budget:
            done = self.close()
        if not self.new:
            # Older history makes room for the first new turn.
            while self.past and self.used + turn[2] > self.budget:
                self.used -= self.past.popleft()[2]
        self.new.append(turn)
        self.used += turn[2]
        return done

    def close(self) -> dict:
        text, at, masks = [], 0, []
        repeated = ([self.system] if self.system else []) + list(self.past)
        for i, (role, body, _) in enumerate(repeated + self.new):
            head, body = f"{START}{escape_role(role)}\n", escape(body)
            if role == "assistant" and i >= len(repeated):
                masks.append({"start": at + len(head), "end": at + len(head) + len(body)})
            text.append(f"{head}{body}{END}\n")
            at += len(text[-1])
        window = {"window": self.number, "repeated": len(repeated), "turns": len(self.new), "formatted": "".join(text),
                  "loss": masks}
        if self.number == 0 and self.new[0][0] == "system" and self.new[0][2] <= self.longest_system:
            self.system = self.new.pop(0)
        # The latest turns that fit into the history's share are repeated.
        kept, size = deque(), 0
        for turn in reversed([*self.past, *self.new]):
            if size + turn[2] > self.history:
                break
            kept.appendleft(turn)
            size += turn[2]
        self.past, self.new, self.number = kept, [], self.number + 1
        self.used = size + (self.system[2] if self.system else 0)
        return window


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
WINDOW = [T.StructField("window", T.LongType()), T.StructField("repeated", T.LongType()), T.StructField("turns", T.LongType()),
          T.StructField("formatted", T.StringType()), T.StructField("loss", T.ArrayType(SPAN))]
ARROW_WINDOW = [pa.field("window", pa.int64()), pa.field("repeated", pa.int64()), pa.field("turns", pa.int64()),
                pa.field("formatted", pa.string()),
                pa.field("loss", pa.list_(pa.struct([pa.field("start", pa.int64()), pa.field("end", pa.int64())])))]


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         budget: int = 2048, history: int = 512, longest_system: int = 1024,
                         tokenizer_json: str | None = None) -> DataFrame:
    """One row per window: key, `window`, `repeated`, `turns`, `formatted` and `loss`.

    `repeated` leading turns of a window were in earlier ones; `loss` lists the
    stretches of `formatted` that are targets. A turn that alone exceeds the
    budget has a window of its own and stays whole. Every window begins with the
    system turn, unless that has more than `longest_system` tokens; then only the
    first does. NULL roles and texts are
    empty; a NULL key is a conversation; equal turn numbers are ordered by role
    and text. Tokens are counted by `count_pieces`, or by the tokenizer whose
    JSON definition is given.

    Rows are sorted, not gathered, so a conversation may be longer than a
    task's memory. Its windows follow each other in one partition.
    """
    plain = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    ordered = plain.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "role", "text")
    schema = T.StructType([T.StructField(key, turns.schema[key].dataType), *WINDOW])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = count_pieces
        if tokenizer_json:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(tokenizer_json)
            count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
        now, maker, kind, out, held = None, None, None, [], 0

        def flush():
            return pa.RecordBatch.from_pylist(out, schema=pa.schema([pa.field(key, kind), *ARROW_WINDOW]))

        for batch in batches:
            kind = batch.schema.field("key").type
            for name, who, said in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if maker is None or name != now:
                    if maker:
                        out.append({key: now} | maker.close())
                    now, maker = name, Windows(budget, history, longest_system, count)
                if closed := maker.add(who, said):
                    out.append({key: now} | closed)
                    held += len(closed["formatted"])
                if len(out) >= 2000 or held >= 1 << 23:
                    yield flush()
                    out, held = [], 0
        if maker:
            out.append({key: now} | maker.close())
            yield flush()

    return ordered.mapInArrow(run, schema)


def read_conversations(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read conversations back from their windows: size and digest of all turns and of all targets.

    Expects the windows of a conversation one after the other in a partition,
    as `format_conversations` returns them.
    """
    schema = T.StructType([T.StructField(key, windows.schema[key].dataType), *[
        T.StructField(n, T.StringType() if n.endswith("sha256") else T.LongType())
        for n in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, row, kind = False, None, None
        turns = targets = None

        def finish():
            done = row | {"turns_sha256": turns.hexdigest(), "loss_sha256": targets.hexdigest()}
            fields = [pa.field(f.name, kind if f.name == key else pa.string() if f.name.endswith("sha256") else pa.int64())
                      for f in schema]
            return done, pa.schema(fields)

        for batch in batches:
            kind, out = batch.schema.field(key).type, []
            for window in batch.to_pylist():
                if not open_ or window[key] != row[key]:
                    if open_:
                        out.append(finish()[0])
                    row = {key: window[key], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, targets, open_ = hashlib.sha256(), hashlib.sha256(), True
                said = [m.groups() for m in TURN.finditer(window["formatted"])][window["repeated"]:]
                for who, text in said:
                    turns.update(f"{unescape_role(who)}\n{unescape(text)}\n".encode())
                for span in window["loss"]:
                    text = unescape(window["formatted"][span["start"]:span["end"]])
                    targets.update(text.encode())
                    row["loss_chars"] += len(text)
                row["n_turns"] += len(said)
                row["formatted_chars"] += len(window["formatted"])
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=finish()[1])
        if open_:
            done, fields = finish()
            yield pa.RecordBatch.from_pylist([done], schema=fields)

    return windows.mapInArrow(run, schema)
