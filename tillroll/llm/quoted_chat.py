"""Conversations from messages that quote what they reply to.

A reply quotes earlier messages the way mail and forums do: lines start with
one ``>`` per message that has passed since.  Each quote level of a message is
one passage.  A hash of the normalised passages finds the original message,
whose own text and quotes hash the same.  The original's quotes lead on to the
message that it answers in turn, back to the first of the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.session import stored

_MARKS = r"^((?:>[\x20\t]?)*+)"


def quote_lines(text: Column) -> Column:
    """The lines of a text as (level, line), without their quote marks."""
    lines = F.split(text, r"\r\n|\r|\n", -1)
    return F.transform(
        lines,
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", "")).alias("level"),
            F.regexp_replace(line, _MARKS, "").alias("line"),
        ),
    )


def passage(lines: Column, level: Column) -> Column:
    """The text at one quote level, without the blank lines around it."""
    own = F.filter(lines, lambda x: x["level"] == level)
    return F.regexp_replace(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), r"^\s++|(?<!\s)\s++$", "")


def passage_key(text: Column) -> Column:
    """Hash of a passage in lower case and with runs of white space as one space."""
    return F.sha2(F.trim(F.regexp_replace(F.lower(text), r"\s++", " ")), 256)


def _stack(text: Column) -> Column:
    """A text's passages that aren't blank, from its own (level 0) to the deepest quote."""
    def passages(lines: Column) -> Column:
        levels = F.array_sort(F.array_distinct(F.transform(lines, lambda x: x["level"])))
        return F.transform(levels, lambda level: F.struct(level.alias("level"), passage(lines, level).alias("text")))

    # As the element of an array, the lines are split once and not again for each level.
    found = F.flatten(F.transform(F.array(quote_lines(F.coalesce(text, F.lit("")))), passages))
    return F.filter(found, lambda x: x["text"] != "")


def _chained(keys: Column) -> Column:
    """A hash of the first key, of the first two, and so on."""
    start = F.array().cast("array<string>")
    return F.aggregate(keys, start, lambda done, key: F.concat(done, F.array(F.sha2(F.concat(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit("")), key), 256))))


def _links(written: DataFrame) -> DataFrame:
    """The message that each message answers: message_id, original and step.

    ``step`` is the place of the quote in its message, 1 unless the messages
    quoted before it are unknown.  A quote and all deeper ones must be what the
    original and its own quotes begin with, so equal texts of different
    conversations are told apart.  Originals that quote no more than that go
    first.  Those that are still alike are dealt out one to each answer."""
    keys = F.transform("stack", lambda x: passage_key(x["text"]))
    known = stored(written.select("message_id", keys.alias("keys")), "passage_keys")
    depth = F.size("keys")
    quotes = known.where(depth > 1).select("message_id", "keys", F.explode(F.sequence(F.lit(1), depth - 1)).alias("step"))
    quotes = quotes.select("message_id", "step", F.element_at(_chained(F.slice("keys", F.col("step") + 1, F.size("keys"))), -1).alias("context"))
    quotes = stored(quotes, "quoted_contexts")
    offers = known.select("message_id", depth.alias("depth"), F.posexplode(_chained(F.col("keys"))).alias("at", "context"))
    offers = offers.join(quotes.select("context").distinct(), "context", "left_semi")
    alike = W.partitionBy("context")
    offers = (
        offers.withColumn("more", F.col("depth") - F.col("at"))
        .withColumn("least", F.min("more").over(alike))
        .where("more = least")
        .withColumn("place", F.row_number().over(alike.orderBy("message_id")) - 1)
    )
    offers = stored(offers.select("context", "place", F.col("message_id").alias("original")), "quoted_originals")
    sizes = offers.groupBy("context").agg(F.count("*").alias("originals"), F.max("original").alias("last"))
    # A message isn't the original of its own quote.
    nearest = (
        quotes.join(sizes, "context")
        .where("originals > 1 OR last != message_id")
        .groupBy("message_id")
        .agg(F.min_by(F.struct("step", "context", "originals"), "step").alias("quote"))
        .select("message_id", "quote.*")
    )
    dealt = nearest.withColumn("place", (F.row_number().over(alike.orderBy("message_id")) - 1) % F.col("originals"))
    return stored(
        dealt.join(offers, ["context", "place"]).where("original != message_id").select("message_id", "original", "step"), "message_links"
    )


def _leaps(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The links over 1, 2, 4, ... messages, and those that never end."""
    leaps, before = [], None
    while (count := links.count()) and count != before:
        leaps.append(links)
        onward = links.select(F.col("message_id").alias("original"), F.col("original").alias("next"), F.col("step").alias("more"))
        onward = links.join(onward, "original").select("message_id", F.col("next").alias("original"), (F.col("step") + F.col("more")).alias("step"))
        before, links = count, stored(onward, "message_leaps")
    return leaps, links


def link_quotes(messages: DataFrame) -> DataFrame:
    """Builds the conversation behind every message that is not quoted itself.

    ``messages`` has ``message_id``, ``role`` and ``text``.  Returns
    ``message_id`` (the last message), ``turns``, an array of (level,
    message_id, role, text) in reply order, and ``n_unmatched``.

    Each message is followed to the one it answers, and from there on by that
    message's own quotes, so a conversation is whole even if each message
    quotes only a few before it.  A quoted passage that no message has written
    stays as a turn without id and role.  Messages without own text (null,
    empty or only quotes) or without an id add nothing and quote nothing."""
    parsed = messages.where(F.col("message_id").isNotNull()).dropDuplicates(["message_id"])
    stacks = stored(parsed.select("message_id", "role", _stack(F.col("text")).alias("stack")), "message_passages")
    written = stacks.where(F.get("stack", F.lit(0))["level"] == 0)
    links = _links(written)
    leaps, endless = _leaps(links)
    if endless.count():  # texts that quote each other in a circle; each has a link to a larger id
        links = stored(links.join(endless.select("message_id"), "message_id", "left_anti").unionByName(
            links.where("original < message_id").join(endless.select("message_id"), "message_id", "left_semi")
        ), "message_links")
        leaps, _ = _leaps(links)

    # Quotes before the answered message, and all if there is none, are known only from their text.
    parts = written.join(links, "message_id", "left").select(
        "message_id", "role", F.slice("stack", 1, F.coalesce("step", F.size("stack"))).alias("stack")
    )
    plain = written.where(F.size("stack") == 1).select("message_id", "role", passage_key(F.col("stack")[0]["text"]).alias("key"))
    parts = parts.select("message_id", "role", F.posexplode("stack").alias("at", "passage"))
    unlinked = parts.where("at > 0").withColumn("key", passage_key(F.col("passage.text")))
    plain = plain.join(unlinked.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.min_by(F.struct("message_id", "role"), "message_id").alias("original"))
    named = unlinked.join(plain, "key", "left").select("message_id", "at", F.col("original.message_id").alias("turn_id"), F.col("original.role").alias("role"), "passage.text")
    own = parts.where("at = 0").select("message_id", "at", F.col("message_id").alias("turn_id"), "role", "passage.text")
    named = stored(named, "unlinked_quotes")

    quoted = links.select(F.col("original").alias("message_id")).unionByName(named.where("turn_id IS NOT NULL").select(F.col("turn_id").alias("message_id")))
    reached = written.join(quoted.distinct(), "message_id", "left_anti").select(F.col("message_id").alias("last"), "message_id", F.lit(0).alias("depth"))
    for leap in leaps:
        further = reached.join(leap, "message_id").select("last", F.col("original").alias("message_id"), (F.col("depth") + F.col("step")).alias("depth"))
        reached = stored(reached.unionByName(further), "conversation_messages")
    turn = F.struct((F.col("depth") + F.col("at")).alias("level"), F.col("turn_id").alias("message_id"), "role", "text")
    turns = F.reverse(F.array_sort(F.collect_list("turn")))
    missing = F.count_if(F.col("turn.message_id").isNull())
    found = reached.join(own.unionByName(named), "message_id").select(F.col("last").alias("message_id"), turn.alias("turn"))
    return found.groupBy("message_id").agg(turns.alias("turns"), missing.alias("n_unmatched"))


def chat_text(turns: Column) -> Column:
    """Turns as training text: each with its role's marker line and an end marker."""
    return F.array_join(
        F.transform(
            turns,
            lambda x: F.concat(F.lit("<|"), F.coalesce(x["role"], F.lit("unknown")), F.lit("|>\n"), x["text"], F.lit("\n<|end|>")),
        ),
        "\n",
    )
