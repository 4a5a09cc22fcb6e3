import hashlib
import random

from hypothesis import given, strategies as st

from cadence.llm.chat import EVENTS, escape, parse, render, render_conversations, summarise_conversations

PIECES = st.lists(st.sampled_from(["\\", "#", "###", "</turn>", "<", "/turn>", "|", ":", ": ", "\n", "é", "### assistant: ", "\\|"])).map("".join)


@given(PIECES, PIECES)
def test_rendering_is_reversible(role, text):
    formatted, start = render(role, text)
    assert parse(formatted) == (role, text)
    assert formatted[start : -len("</turn>\n")] == escape(text)
    assert formatted.count("</turn>") == 1 and formatted.count("###") == 1


def test_folds_event_logs(spark):
    rng = random.Random(1)
    events, final = [], {}
    for conv in range(40):  # invented turns
        final[conv] = []
        for turn in range(conv % 7):
            role, text, seq = ("user", "assistant")[turn % 2], f"t{turn} ", 0
            events.append((conv, turn, seq, "start", role, text))
            for seq in range(1, rng.randrange(1, 9)):
                kind, part = rng.choice(["delta", "delta", "edit", "regenerate"]), rng.choice(["a ", "</turn>", "###", "\\", None])
                events.append((conv, turn, seq, kind, role, part))
                text = (text if kind == "delta" else "") + (part or "")
            final[conv].append((role, text))
    events += [(99, None, 0, "start", None, None), (99, 0, 5, "delta", "assistant", "late"), (99, 0, 5, "start", "user", "first"), (99, 0, 6, "start", "user", "again")]
    final[99] = [("", ""), ("user", "firstlate"), ("user", "again")]
    rng.shuffle(events)
    got = {r.conv_id: r for r in summarise_conversations(render_conversations(spark.createDataFrame(events, EVENTS).selectExpr("*", "1 AS number"))).collect()}
    assert len(got) == len([t for t in final.values() if t])
    for conv, turns in final.items():
        if turns:
            learned = "".join(t for r, t in turns if r == "assistant")
            digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
            assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == (len(turns), digest, len(learned), hashlib.sha256(learned.encode()).hexdigest())
            assert got[conv].formatted_chars == sum(len(render(*t)[0]) for t in turns)
    assert summarise_conversations(render_conversations(spark.createDataFrame([], EVENTS))).count() == 0
