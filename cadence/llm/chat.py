"""Chat transcripts from event logs: fold edits and streamed parts into messages, then render them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

EVENTS = "conv_id long, turn int, seq long, kind string, role string, text string"
RENDERED = "conv_id long, turn int, number long, formatted string, loss_start int, loss_stop int"

_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_ESCAPED = re.compile(r"\\([\\|:])")
_TURN = re.compile(r"### ((?:\\.|[^:\\])*): (.*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Double each backslash, and break up the template's control strings with a backslash and a bar."""
    return _CONTROL.sub(lambda m: m[0] * 2 if m[0] == "\\" else m[0] + "\\|", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(lambda m: "" if m[1] == "|" else m[1], text)


def render(role: str, text: str) -> tuple[str, int]:
    """One turn as `### role: text</turn>`, and where its text starts."""
    head = "### " + escape(role).replace(":", "\\:") + ": "
    return f"{head}{escape(text)}</turn>\n", len(head)


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Messages of events that come sorted by conversation, turn and sequence; one is held at a time."""
    message = None

    def closed() -> tuple:
        conv, turn, number, role, parts = message
        formatted, start = render(role, "".join(parts))
        own = role == "assistant"
        return conv, turn, number, formatted, start if own else None, len(formatted) - len("</turn>\n") if own else None

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in RENDERED.split(", ")])
        return out.astype({"conv_id": "Int64", "turn": "Int32", "number": "Int64", "loss_start": "Int32", "loss_stop": "Int32"})

    for batch in batches:
        done = []
        columns = (batch[c].astype(object).where(batch[c].notna(), None) for c in ("conv_id", "turn", "kind", "role", "text"))
        for conv, turn, kind, role, text in zip(*columns, strict=True):
            same = message is not None and message[:2] == (conv, turn)
            if not same or kind == "start":
                if message is not None:
                    done.append(closed())
                message = (conv, turn, message[2] + 1 if same else 0, role or "", [])
            if kind in ("edit", "regenerate"):
                message[4].clear()
            message[4].append(text or "")
        yield frame(done)
    if message is not None:
        yield frame([closed()])


def render_conversations(events: DataFrame) -> DataFrame:
    """Final messages of event logs, rendered: `conv_id`, `turn`, `number`, `formatted`, `loss_start`
    and `loss_stop`.

    Takes `conv_id`, `turn`, `seq`, `kind`, `role` and `text`. In the order of `seq`, `start` begins a
    message, `delta` adds to it, `edit` replaces it and `regenerate` begins its text anew; an event of
    any other kind adds its text, and one without a `start` before it begins a message. A second
    `start` of a turn is a further message of that turn, counted by `number`. Null roles and texts are
    empty; null turns come first.

    Each row is one turn as `### role: text</turn>`; a conversation is its rows' text in order. The loss
    covers the characters from `loss_start` to `loss_stop`, the texts of `assistant` turns. Turns are
    folded apart from each other and one at a time, so a conversation may have any number of them.
    """
    events = events.select("conv_id", "turn", "seq", "kind", "role", "text")
    ordered = events.repartition("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "seq", F.col("kind") != "start", "role", "text")
    return ordered.mapInPandas(_fold, RENDERED)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation of turns that come in order; only running digests are held."""
    now = None

    def closed() -> dict:
        return {**now, "turns_sha256": now["turns_sha256"].hexdigest(), "loss_sha256": now["loss_sha256"].hexdigest()}

    names = [c.split()[0] for c in SUMMARY.split(", ")]
    for batch in batches:
        done = []
        columns = (batch[c].astype(object).where(batch[c].notna(), None) for c in ("conv_id", "formatted", "loss_start", "loss_stop"))
        for conv, formatted, start, stop in zip(*columns, strict=True):
            if now is None or now["conv_id"] != conv:
                if now is not None:
                    done.append(closed())
                now = {"conv_id": conv, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
            role, text = parse(formatted)
            now["n_turns"] += 1
            now["turns_sha256"].update(f"{role}\n{text}\n".encode())
            now["formatted_chars"] += len(formatted)
            if start is not None:
                learned = unescape(formatted[int(start) : int(stop)])
                now["loss_chars"] += len(learned)
                now["loss_sha256"].update(learned.encode())
        yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
    if now is not None:
        yield pd.DataFrame([closed()], columns=names).astype({"conv_id": "Int64"})


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def summarise_conversations(rendered: DataFrame) -> DataFrame:
    """Read rendered turns back: per conversation the number of turns, the SHA-256 of all roles and
    texts (each followed by a line feed), the characters and SHA-256 of the text under the loss, and
    the length of the whole formatted text."""
    ordered = rendered.select("conv_id", "turn", "number", "formatted", "loss_start", "loss_stop").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "number")
    return ordered.mapInPandas(_summaries, SUMMARY)
