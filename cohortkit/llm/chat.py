"""Conversations as training text that can be read back exactly.

The template puts each turn between an opening and a closing mark for its role.  A turn is
parsed again after rendering; where its text reads as a mark, and the parser so finds
something else than the source, backslashes go in front of marks and backslashes until the
turn comes back identical.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening and closing marks by role.  Any other role is named in its opening mark.
MARKS = {
    "user": ("<s>[INST] ", " [/INST]"),
    "assistant": ("[ANSWER] ", " </s>"),
    "system": ("<<SYS>> ", " <</SYS>>"),
}
OTHER = ("[ROLE] ", " [TEXT] ", " [/ROLE]")
_CONTROL = "|".join(sorted({re.escape(m.strip()) for pair in (*MARKS.values(), OTHER) for m in pair}, key=len, reverse=True))
_TOKEN = re.compile(rf"\\(?:\\|{_CONTROL})| ?(?:{_CONTROL}) ?")
_ESCAPED = re.compile(rf"\\(\\|{_CONTROL})")
_SPECIAL = re.compile(rf"\\|{_CONTROL}")
FORMATTED = "conv_id long, turn long, role string, formatted string, text_start long, text_end long, loss boolean"


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text; raises ValueError where it breaks the grammar."""
    turns, at = [], 0
    openings = {opening: role for role, (opening, _) in MARKS.items()}

    def until(mark: str, at: int) -> tuple[str, int]:
        """The text up to ``mark``, unescaped, and where it goes on behind the mark."""
        found, begin = [], at
        while token := _TOKEN.search(formatted, at):
            if token[0].startswith("\\"):
                found += [formatted[begin : token.start()], token[0][1:]]
                begin = at = token.end()
            elif formatted.startswith(mark, token.start()):
                return "".join(found) + formatted[begin : token.start()], token.start() + len(mark)
            else:
                raise ValueError(f"unexpected {token[0]!r} at {token.start()}")
        raise ValueError(f"no {mark!r} after {begin}")

    while at < len(formatted):
        opening = next((o for o in (*openings, OTHER[0]) if formatted.startswith(o, at)), None)
        if opening is None:
            raise ValueError(f"no turn begins at {at}")
        at += len(opening)
        if role := openings.get(opening):
            text, at = until(MARKS[role][1], at)
        else:
            role, at = until(OTHER[1], at)
            text, at = until(OTHER[2], at)
        turns.append((role, text))
    return turns


def unescape(content: str) -> str:
    """A turn's text as it was before marks in it were escaped."""
    return _ESCAPED.sub(r"\1", content)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as text, and where in it the turn's own text starts and ends."""
    escaped = _SPECIAL.sub(r"\\\g<0>", role) if role not in MARKS else role
    opening, closing = MARKS.get(role, (OTHER[0] + escaped + OTHER[1], OTHER[2]))
    for content in (text, _SPECIAL.sub(r"\\\g<0>", text)):
        formatted = opening + content + closing
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, len(opening), len(opening) + len(content)
        except ValueError:
            pass
    raise AssertionError("an escaped turn can always be read back")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Every turn of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as text.

    A conversation's text is its turns' ``formatted`` in the order of ``turn``.
    ``text_start`` and ``text_end`` (code points, end exclusive) bound the turn's own text
    there, and ``loss`` marks the turns to learn from, those of the assistant.  A NULL role
    or text counts as empty.  Repeated rows are formatted each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = [role or "" for role in batch.column(2).to_pylist()]
            turns = [render(role, text or "") for role, text in zip(roles, batch.column(3).to_pylist())]
            formatted, start, end = zip(*turns) if turns else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(roles, pa.string()), pa.array(formatted, pa.string()), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64()), pa.array([role == "assistant" for role in roles])],
                [field.split()[0] for field in FORMATTED.split(", ")])

    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                                F.col("text").cast("string")).mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations finds, one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line break, text, line
    break of each turn), ``loss_chars`` and ``loss_sha256`` (over what lies between
    ``text_start`` and ``text_end`` of the turns to learn from, unescaped) and ``formatted_chars``.  Turns with equal ``turn`` come in the order of role and
    text.  Turns stream past in order, so a conversation of any length takes little memory;
    a digest of one conversation is sequential and stays in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now, seen = [], None, False
        for batch in batches:
            for conv_id, text, loss, start, end in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if not seen or conv_id != now[0]:
                    if seen:
                        done.append(now)
                    now, seen = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0], True
                for role, content in parse(text):
                    now[1] += 1
                    now[2].update(f"{role}\n{content}\n".encode())
                if loss:
                    learnt = unescape(text[start:end])
                    now[3] += len(learnt)
                    now[4].update(learnt.encode())
                now[5] += len(text)
            if len(done) > 1000:
                yield result(done)
                done = []
        yield result(done + [now] if seen else done)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    def result(rows: list) -> pa.RecordBatch:
        values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v[k] for v in values], kind) for k, kind in enumerate(kinds)], names)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted").select(
        "conv_id", "formatted", "loss", "text_start", "text_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
