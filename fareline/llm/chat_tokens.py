"""Chat formatting at token level.

Each turn becomes <|im_start|> role <|im_sep|> text <|im_end|>.  Role and text
are encoded on their own, and the three marks are spliced in as reserved ids
that no text can produce.  Control strings inside texts are escaped, so the
decoded string is unambiguous too.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import map_batches, strings

# Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

# Control strings of common chat templates; none starts again inside another.
CONTROLS = (*MARKS, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>",
            "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def _pattern(slashes: str) -> re.Pattern:
    rests = {}
    for c in CONTROLS:
        rests.setdefault(c[0], []).append(re.escape(c[1:]))
    return re.compile("|".join(rf"{re.escape(first)}(?={slashes}(?:{'|'.join(rest)}))"
                               for first, rest in rests.items()))


PLAIN, ESCAPED = _pattern(r"\\*"), _pattern(r"\\+")


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string.

    Strings that already look escaped get one more, so unescape() restores
    any text exactly.
    """
    return PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    out, at = [], 0
    for m in ESCAPED.finditer(text):
        out.append(text[at:m.end()])
        at = m.end() + 1
    return "".join(out) + text[at:]


# Longer runs of one kind of character would overrun the encoder's stack.
LONG_RUN = 4096
CUT_RUNS = re.compile(rf"(\s{{{LONG_RUN}}}|\S{{{LONG_RUN}}})")


def vocabulary(spark, path: str | None = None):
    """The rank file's bytes (under 2 MB), sent to each executor once."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def tokenizer(data: bytes):
    """The encoder and the first of three free ids, which stand for MARKS."""
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines()) if a}
    encoder = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoder, max(ranks.values()) + 2


def encode_text(encoder, text: str) -> list[int]:
    """Token ids of a text; very long runs of white space or of other characters, which the encoder can't take, are cut."""
    if len(text) < LONG_RUN:
        return encoder.encode_ordinary(text)
    return [i for part in CUT_RUNS.split(text) if part for i in encoder.encode_ordinary(part)]


def encode_turns(turns: DataFrame, vocab, trained_role: str = "assistant") -> DataFrame:
    """One row per turn: its token ids, and where its trained text begins and ends.

    No shuffle; a conversation that holds most rows is encoded by all tasks.
    """
    source = turns.select("conv_id", "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"),
                          F.coalesce(F.col("text"), F.lit("")).alias("text"))

    def encode(batches):
        encoder, mark = tokenizer(vocab.value)
        for batch in batches:
            ids, begin, end = [], [], []
            for role, text in zip(strings(batch, "role"), strings(batch, "text")):
                head = [mark, *encode_text(encoder, escape(role)), mark + 1]
                body = encode_text(encoder, escape(text))
                ids.append(head + body + [mark + 2])
                begin.append(len(head))
                end.append(len(head) + len(body) if role == trained_role else len(head))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), batch.column("role"),
                 pa.array(ids, pa.list_(pa.int32())), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
                names=["conv_id", "turn", "role", "ids", "begin", "end"])

    kinds = dict(source.dtypes)
    return map_batches(source, encode, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, "
                                       "ids array<int>, begin int, end int")


def format_chats(turns: DataFrame, vocab, trained_role: str = "assistant",
                 row_tokens: int = 65_536) -> DataFrame:
    """Token ids and loss mask of every conversation.

    Returns conv_id, part, input_ids and loss_mask (0 or 1 per token).  Turns
    stand in order (NULL first; equal turns by role, then by tokens; repeated
    rows repeat).  A NULL text or role is empty.  A conversation of more than
    row_tokens tokens goes over several rows, cut between turns, so memory is
    bounded by one turn and one row.
    """
    encoded = encode_turns(turns, vocab, trained_role)
    order = ["conv_id", "turn", "role", "ids"]
    kind = dict(encoded.dtypes)["conv_id"]

    def assemble(batches):
        conv, part, held, size = None, 0, [], 0

        def row():
            lengths = np.array([len(i) for i, _, _ in held])
            starts = np.cumsum(lengths) - lengths
            step = np.zeros(lengths.sum() + 1, np.int8)
            # +1 where trained text begins, -1 where it ends; the running sum is the mask.
            np.add.at(step, starts + [b for _, b, _ in held], 1)
            np.add.at(step, starts + [e for _, _, e in held], -1)
            return conv, part, np.concatenate([i for i, _, _ in held]), np.cumsum(step[:-1], dtype=np.int8)

        def batch(rows):
            c, p, i, m = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, conv_type), pa.array(p, pa.int32()), pa.array(i, pa.list_(pa.int32())),
                 pa.array(m, pa.list_(pa.int8()))], names=["conv_id", "part", "input_ids", "loss_mask"])

        first = True
        for b in batches:
            conv_type, rows = b.column("conv_id").type, []
            flat, offsets = b.column("ids").flatten().to_numpy(), None
            offsets = np.cumsum([0, *(b.column("ids").value_lengths().to_pylist())])
            for n, (c, begin, end) in enumerate(zip(*(b.column(x).to_pylist() for x in ("conv_id", "begin", "end")))):
                ids = flat[offsets[n]:offsets[n + 1]]
                if held and (c != conv or size + len(ids) > row_tokens):
                    rows.append(row())
                    part, held, size = (part + 1 if c == conv else 0), [], 0
                conv, first = c, False
                held.append((ids, begin, end))
                size += len(ids)
            if rows:
                yield batch(rows)
        if not first:
            yield batch([row()])

    dealt = encoded.repartition("conv_id").sortWithinPartitions(*order)
    return map_batches(dealt, assemble,
                       f"conv_id {kind}, part int, input_ids array<int>, loss_mask array<tinyint>")


def read_chats(chats: DataFrame, vocab) -> DataFrame:
    """Turn counts and digests of formatted conversations, read back from their tokens.

    turns_sha256 covers role, newline, text, newline of every turn; loss_sha256
    the text under the loss mask; both after unescaping.  formatted_chars is the
    length of the formatted string, marks included.  Rows are streamed, so a
    conversation of any length needs the memory of one row.
    """
    kind = dict(chats.dtypes)["conv_id"]

    def read(batches):
        encoder, mark = tokenizer(vocab.value)

        def plain(ids):
            return encoder.decode_bytes(ids.tolist()).decode()

        def fresh(c):
            return [c, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]

        def result(states):
            cols = zip(*((s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]) for s in states))
            types = (conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names=names)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state = None
        for b in batches:
            conv_type, done = b.column("conv_id").type, []
            for c, ids, mask in zip(*(b.column(x) for x in ("conv_id", "input_ids", "loss_mask"))):
                c, ids, mask = c.as_py(), ids.values.to_numpy(), mask.values.to_numpy()
                if state is None or state[0] != c:
                    if state is not None:
                        done.append(state)
                    state = fresh(c)
                for start, middle, end in zip(*(np.flatnonzero(ids == mark + k) for k in range(3))):
                    role, text = plain(ids[start + 1:middle]), plain(ids[middle + 1:end])
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    state[5] += len(role) + len(text) + sum(map(len, MARKS))
                    trained = unescape(plain(ids[middle + 1:end][mask[middle + 1:end] == 1]))
                    state[3] += len(trained)
                    state[4].update(trained.encode())
            if done:
                yield result(done)
        if state is not None:
            yield result([state])

    dealt = chats.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(dealt, read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
