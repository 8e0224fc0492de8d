"""Conversations as training sequences in which shared first turns stand once.

Conversations that begin alike form a prefix tree.  A tree becomes one sequence: its turns depth
first, each written once.  A turn keeps the position it has in its conversation and the intervals
of the sequence that hold the turns before it, which are all it may attend to.  Leaving out every
other turn, each conversation reads as if it stood alone.

Turns are marked with control strings.  Control strings inside a text are escaped, so they cannot
end a turn, and reading restores them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
SPAN = "array<struct<start: long, end: long>>"
#: text: the sequence; turns: place, first position and visible intervals of each; loss: intervals
#: of assistant text; conversations: by id its last turn.
SEQUENCE = (f"text string, turns array<struct<start: long, end: long, position: long, attend: {SPAN}>>, "
            f"loss {SPAN}, conversations array<struct<conv_id: long, turn: int>>")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


class PrefixTree:
    """One sequence under construction; conversations come in the order of their turns."""

    def __init__(self):
        self.parts, self.size = [], 0
        self.turns, self.loss, self.conversations = [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shares(self, turns: list[tuple[str, str]]) -> bool:
        return bool(self.path) and self.path[0][0] == turns[0]

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        same = 0
        while same < min(len(turns), len(self.path)) and self.path[same][0] == turns[same]:
            same += 1
        del self.path[same:]
        for role, text in turns[same:]:
            before = self.turns[self.path[-1][1]] if self.path else None
            attend = [*before["attend"], {"start": before["start"], "end": before["end"]}] if before else []
            if len(attend) > 1 and attend[-2]["end"] == attend[-1]["start"]:
                attend[-2:] = [{"start": attend[-2]["start"], "end": attend[-1]["end"]}]
            head, body = START + escape(role).replace("\n", "\\n") + "\n", escape(text)
            written = head + body + END + "\n"
            self.turns.append({"start": self.size, "end": self.size + len(written), "attend": attend,
                               "position": before["position"] + before["end"] - before["start"] if before else 0})
            if role == "assistant":
                self.loss.append({"start": self.size + len(head), "end": self.size + len(head) + len(body)})
            self.parts.append(written)
            self.size += len(written)
            self.path.append(((role, text), len(self.turns) - 1))
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1]})

    def row(self) -> dict:
        return {"text": "".join(self.parts), "turns": self.turns, "loss": self.loss, "conversations": self.conversations}


def format_conversations(turns: DataFrame, max_chars: int = 1 << 20) -> DataFrame:
    """Sequences of all conversations in ``turns``: conv_id, turn, role and text.

    Rows are taken by turn, ties by role and text, so repeated rows repeat their turn; a null role
    or text is empty, and rows without a conv_id are one conversation.  A tree that has reached
    ``max_chars`` goes on in a new sequence, which repeats the turns it still needs; so one very
    common first turn neither makes an endless sequence nor has to stay in one task.
    """
    schema = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, done = PrefixTree(), []
        for batch in batches:
            for row in batch.to_pylist():
                own = [(t["role"], t["text"]) for t in row["turns"]]
                if tree.conversations and (tree.size >= max_chars or not tree.shares(own)):
                    done.append(tree.row())
                    tree = PrefixTree()
                tree.add(row["conv_id"], own)
                if len(done) >= 500:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
        if tree.conversations:
            done.append(tree.row())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    schema = pa.schema({
        "text": pa.string(), "turns": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "position": pa.int64(), "attend": span})),
        "loss": span, "conversations": pa.list_(pa.struct({"conv_id": pa.int64(), "turn": pa.int32()}))})
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t.role, t.text)))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(run, SEQUENCE)


def read_conversation(sequence: dict, turn: int) -> tuple[str, list[tuple[str, str]], str]:
    """The conversation that ends with ``turn``: its whole formatted text, its turns, and what
    the loss is taken on."""
    last, loss, text = sequence["turns"][turn], sequence["loss"], sequence["text"]
    spans = [(s["start"], s["end"]) for s in last["attend"]] + [(last["start"], last["end"])]
    formatted = "".join(text[a:b] for a, b in spans)
    learned = []
    for a, b in spans:
        i = bisect_left(loss, a, key=lambda s: s["start"])
        while i < len(loss) and loss[i]["end"] <= b:
            learned.append(unescape(text[loss[i]["start"]:loss[i]["end"]]))
            i += 1
    return formatted, [(unescape(r), unescape(t)) for r, t in TURN.findall(formatted)], "".join(learned)


def conversation_digests(sequences: DataFrame) -> DataFrame:
    """Read every conversation back from its sequence and return sizes and digests of what it holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                out = []
                for sequence in batch.slice(start, 100).to_pylist():
                    known: dict[int, dict] = {}
                    for one in sequence["conversations"]:
                        if one["turn"] not in known:
                            formatted, turns, learned = read_conversation(sequence, one["turn"])
                            said = "".join(f"{role}\n{text}\n" for role, text in turns)
                            known[one["turn"]] = {
                                "n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                                "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                                "formatted_chars": len(formatted)}
                        out.append({"conv_id": one["conv_id"]} | known[one["turn"]])
                yield pa.RecordBatch.from_pylist(out, schema)
    schema = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
                        "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})
    return sequences.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
