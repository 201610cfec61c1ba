r"""Chat formatting: conversations as marked-up text that a deterministic parser reads back.

A turn is written as ``### role: text``, a new line and ``</turn>``. Each turn is first
written as it is, parsed again and compared with its source. Where the two differ, because
the text holds control strings of the template, these are escaped with a backslash and the
turn is written and parsed anew. Everything is built from SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = r"(?s)### ([^:\n]*): (.*?)\n</turn>\n"
# A run of backslashes before a control string, from its first one.
_RUN = r"(?<!\\)(\\*+)(?=### |</turn>)"
_ESCAPED = r"(?<!\\)\\(\\*+)(?=### |</turn>)"


def escape(text: Column) -> Column:
    """Put one more backslash before every control string."""
    return F.regexp_replace(text, _RUN, r"\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, "$1")


def _write(role: Column, body: Column) -> Column:
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(": "), body, F.lit("\n</turn>\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))
    return F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")),
                       lambda t: F.struct(F.url_decode(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def _returns(role: Column, text: Column, body: Column) -> Column:
    turns = parse_turns(_write(role, body))
    return (F.size(turns) == 1) & (turns[0]["role"] == role) & (turns[0]["text"] == text)


def format_conversations(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format the conversations of ``rows`` (key, turn, role, text).

    Returns key, ``formatted`` and ``mask``: an array of (chars, loss) that covers the
    formatted text from start to end; ``loss`` is true over the assistant's words alone.
    Turns stand by ``turn``, those of equal number by role and text; repeated rows are
    repeated turns. A null role or text counts as empty, a null turn comes first. An empty
    table gives no rows; further columns are left out.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = (rows.select(F.col(key), F.col("turn"), role.alias("role"), text.alias("text"))
             .withColumn("body", F.when(_returns(F.col("role"), F.col("text"), F.col("text")), F.col("text"))
                         .when(_returns(F.col("role"), F.col("text"), escape(F.col("text"))), escape(F.col("text")))
                         .otherwise(F.raise_error(F.lit("a turn could not be read back from its formatted text"))))
             .withColumn("written", _write(F.col("role"), F.col("body"))))
    listed = (turns.groupBy(key)
              .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "written",
                                                        F.char_length("body").alias("chars")))).alias("turns")))
    end = len("\n</turn>\n")
    mask = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct((F.char_length(t["written"]) - t["chars"] - end).alias("chars"), F.lit(False).alias("loss")),
        F.struct(t["chars"].alias("chars"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(end).alias("chars"), F.lit(False).alias("loss")))))
    return listed.select(key, F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
                         mask.alias("mask"))


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the formatted texts hold when parsed again: turns and trained-on text, counted and hashed.

    ``turns_sha256`` covers role, new line, text and new line of every turn; ``loss_sha256``
    what the mask marks for the loss, unescaped, with nothing between. A mask that doesn't fit
    the formatted text is an error.
    """
    bodies = F.regexp_extract_all("formatted", F.lit(TURN), F.lit(2))
    read = formatted.select(key, "formatted", "mask", parse_turns(F.col("formatted")).alias("turns"), bodies.alias("bodies"))
    # The mask has three spans for each turn: its head, its text and its end.
    fits = F.forall(F.transform("bodies", lambda b, i: F.char_length(b) == F.get("mask", 3 * i + 1)["chars"]), lambda same: same) & (
        F.aggregate("mask", F.lit(0), lambda n, span: n + span["chars"]) == F.char_length("formatted"))
    marked = F.filter("bodies", lambda b, i: F.get("mask", 3 * i + 1)["loss"])
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.when(fits, F.array_join(F.transform(marked, unescape), "")).otherwise(
        F.raise_error(F.lit("a mask does not fit its formatted text")).cast("string"))
    return read.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
