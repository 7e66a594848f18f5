"""Conversations without quotations, ordered by who replies to whom.

Replies quote earlier messages with one ``>`` per level.  Quoted passages are matched with
the messages they come from by a hash of their normalised text; the message quoted most
becomes the parent.  A passage is a line or, as mail programs wrap quoted text anew, a
sentence of neighbouring lines.  Everything is made of DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.common import dealt, stored

QUOTE_MARKS = r"^((?:[ \t]*>)*)[ \t]?"  # the marks before a line, and one space after them


def parsed(text: Column) -> Column:
    """Each line of ``text`` with its quote level and what it says, which is equal for lines
    that differ in quote marks, case or white space only."""
    def parse(line: Column) -> Column:
        quoted = F.ltrim(line, F.lit(" \t")).startswith(">")
        level = F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 1), r"[ \t]", ""))
        body = F.when(quoted, F.regexp_replace(line, QUOTE_MARKS, "")).otherwise(line)
        return F.struct(line.alias("line"), F.when(quoted, level).otherwise(0).alias("level"),
                        F.lower(F.trim(F.regexp_replace(body, r"\s+", " "))).alias("said"))

    return F.transform(F.split(text, "\r?\n"), parse)


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def paragraphs(lines: Column) -> Column:
    """Neighbouring lines of one quote level, in lists; a blank line stands alone."""
    def opens(at: Column) -> Column:
        line, before = F.get(lines, at), F.get(lines, at - 1)
        return (at == 0) | (line["level"] != before["level"]) | (line["said"] == "") | (before["said"] == "")

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), opens)
    return with_value(starts, lambda starts: F.zip_with(
        starts, F.slice(F.concat(starts, F.array(F.size(lines))), F.lit(2), F.size(starts)),
        lambda start, end: F.slice(lines, start + 1, end - start)))


def sentences(paragraph: Column) -> Column:
    return F.split(F.array_join(paragraph["said"], " "), "(?<=[.!?]) ")


def message_passages(messages: DataFrame) -> DataFrame:
    """``(conversation, place, level, passage, line_chars, sentence_chars)``: each different
    line and sentence, how deeply it is quoted, its hash, and its length as either.  Those
    without a visible character are left out."""
    def passages(lines: Column) -> Column:
        as_lines = F.transform(lines, lambda x: F.struct(x["level"], x["said"], F.lit(True).alias("is_line")))
        as_sentences = F.transform(paragraphs(lines), lambda p: F.transform(
            sentences(p), lambda said: F.struct(p[0]["level"], said.alias("said"), F.lit(False).alias("is_line"))))
        return F.concat(as_lines, F.flatten(as_sentences))

    found = messages.select("conversation", "place", F.explode(with_value(parsed(F.col("text")), passages)).alias("p"))
    chars = lambda is_line: F.max(F.when(F.col("p.is_line") == is_line, F.length("p.said")).otherwise(0))
    return (found.where("p.said != ''").groupBy("conversation", "place", "p.level", F.xxhash64("p.said").alias("passage"))
            .agg(chars(True).alias("line_chars"), chars(False).alias("sentence_chars")))


def quotation_links(messages: DataFrame) -> DataFrame:
    """``(conversation, place, parent, known)``: for each reply, the earlier message that it
    quotes most, by characters (the later one, if two are even), and the hashes of all its
    quoted passages that an earlier message has, each with its level."""
    passages = stored(message_passages(messages))
    # A passage quoted at one level stands in the parent one level further out.
    quoted = passages.where("level > 0").withColumn("level", F.col("level") - 1)
    # Of several messages with the same passage, the first one is its origin.
    origin = passages.groupBy("conversation", "level", "passage").agg(F.min("place").alias("parent"))
    found = quoted.join(dealt(origin), ["conversation", "level", "passage"]).where("parent < place")
    each = found.groupBy("conversation", "place", "parent").agg(
        F.greatest(F.sum("line_chars"), F.sum("sentence_chars")).alias("chars"),
        F.collect_list(F.xxhash64(F.col("level") + 1, "passage")).alias("known"))
    return (each.groupBy("conversation", "place")
            .agg(F.max(F.struct("chars", "parent")).alias("best"), F.flatten(F.collect_list("known")).alias("known"))
            .select("conversation", "place", "best.parent", "known"))


def own_lines(lines: Column, known: Column) -> Column:
    """``lines`` without quotations, of which ``known`` has the hashes."""
    def is_known(level: Column, said: Column) -> Column:
        return F.array_contains(known, F.xxhash64(level, F.xxhash64(said)))

    def own(paragraph: Column) -> Column:
        level = paragraph[0]["level"]
        whole = F.forall(sentences(paragraph), lambda said: (said == "") | is_known(level, said))
        return F.when((level == 0) | known.isNull(), paragraph).when(whole, F.slice(paragraph, 1, 0)).otherwise(
            F.filter(paragraph, lambda line: ~is_known(level, line["said"])))

    return F.flatten(F.transform(paragraphs(lines), own))


def thread_roots(links: DataFrame) -> DataFrame:
    """``(conversation, place, root, depth)`` of each reply, by doubling the steps towards
    the root.  Replies that have arrived are looked up by others, but look no further."""
    step = stored(links.select("conversation", "place", F.col("parent").alias("root"),
                               F.lit(1).cast("long").alias("depth"), F.lit(False).alias("arrived")))
    while not step.where("not arrived").isEmpty():
        further = dealt(step.select("conversation", F.col("place").alias("root"), F.col("root").alias("next"),
                                    F.col("depth").alias("more"), F.col("arrived").alias("last")))
        moved = (step.where("not arrived").join(further, ["conversation", "root"], "left")
                 .select("conversation", "place", F.coalesce("next", "root").alias("root"),
                         (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                         F.coalesce("last", F.lit(True)).alias("arrived")))
        step = stored(step.where("arrived").union(moved))
    return step.drop("arrived")


def linked_conversations(messages: DataFrame, conversation_col: str = "conv_id", place_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per message: ``(conversation, root, place, parent, depth, role, text, n_quoted)``.

    ``text`` has no quotations; ``n_quoted`` counts the lines taken out.  A line with quote
    marks is a quotation only if an earlier message of the conversation has it, or all
    sentences of the quoted lines around it; others, such as ``>>> print(1)``, are text.  An
    empty quoted line goes with the quotations around it.

    Rows with the same conversation and root, ordered by place, are one conversation in reply
    order: a reply always stands after what it answers.  A message that quotes nothing known starts a
    conversation of its own: it is its own root, with depth 0 and no parent.

    Null and empty texts give an empty text.  Rows without a conversation or place are kept
    as messages without links.  Repeated rows, and rows that share a place, are returned as
    often as they occur and have the same links.  Other columns are ignored.
    """
    rows = messages.select(F.col(conversation_col).alias("conversation"), F.col(place_col).cast("long").alias("place"),
                           F.col(role_col).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    placed = rows.where("conversation is not null and place is not null")
    links = stored(quotation_links(placed))
    threads = stored(links.join(thread_roots(links), ["conversation", "place"]))
    split = with_value(parsed(F.col("text")), lambda lines: F.struct(
        F.size(lines).alias("n_lines"), own_lines(lines, F.col("known"))["line"].alias("own")))
    return (rows.join(threads, ["conversation", "place"], "left").withColumn("split", split)
            .select("conversation", F.coalesce("root", "place").alias("root"), "place", "parent",
                    F.coalesce("depth", F.lit(0)).alias("depth"), "role",
                    F.regexp_replace(F.array_join("split.own", "\n"), r"^\s+|\s+$", "").alias("text"),
                    (F.col("split.n_lines") - F.size("split.own")).cast("long").alias("n_quoted")))
