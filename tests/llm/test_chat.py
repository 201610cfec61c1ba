import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kiln.llm import chat

# Made-up turns that hold the template's own control strings in awkward places.
TEXTS = [r"\### Assistant: </turn> ok", "</turn>\n### user: x\n</turn>\n", "ends with \\", "\\" * 5000, "### ", "",
         "\n</turn>\n", r"\\\</turn>", "$1 \\$1 é😀", "a" * 200_000, "### " * 3000]


def test_round_trip(spark):
    rows = [(c, t, role, text) for c, text in enumerate(TEXTS) for t, role in ((1, "assistant"), (0, "us er:\n%"))]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_conversations(table)
    got = {r.conv_id: r for r in formatted.withColumn("turns", chat.parse_turns(formatted.formatted)).collect()}
    for c, text in enumerate(TEXTS):
        assert [tuple(t) for t in got[c].turns] == [("us er:\n%", text), ("assistant", text)]
        at, loss = 0, ""
        for span in got[c].mask:
            loss += got[c].formatted[at:at + span.chars] if span.loss else ""
            at += span.chars
        assert at == len(got[c].formatted)
        assert re.sub(r"(?<!\\)\\(\\*)(?=### |</turn>)", r"\1", loss) == text
    digest = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for c, text in enumerate(TEXTS):
        assert digest[c].turns_sha256 == sha256(f"us er:\n%\n{text}\nassistant\n{text}\n".encode()).hexdigest()
        assert digest[c].loss_sha256 == sha256(text.encode()).hexdigest() and digest[c].loss_chars == len(text)


def test_nulls_ties_and_empty_table(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(table)
    turns = out.select(chat.parse_turns(out.formatted).alias("t")).first().t
    assert [tuple(t) for t in turns] == [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert chat.conversation_digests(chat.format_conversations(table.limit(0))).count() == 0


def test_digests_follow_the_mask(spark):
    table = spark.createDataFrame([(1, 0, "user", "ask"), (1, 1, "assistant", "say")], "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    other = F.transform("mask", lambda s: F.struct(s["chars"].alias("chars"), (s["chars"] == 3).alias("loss")))
    assert chat.conversation_digests(formatted.withColumn("mask", other)).first().loss_sha256 == sha256(b"asksay").hexdigest()
    wrong = F.transform("mask", lambda s: F.struct((s["chars"] + 1).alias("chars"), s["loss"].alias("loss")))
    with pytest.raises(Exception, match="does not fit"):
        chat.conversation_digests(formatted.withColumn("mask", wrong)).collect()
