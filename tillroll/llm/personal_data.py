r"""Personal data in texts: fixed formats, and identifiers that their context gives away.

Emails, IP addresses, card and phone numbers are found by their format.  They
seed a search for identifiers in other formats:

1. The words around a known identifier are its contexts: the one before
   ("phone: ..."), the one after ("... (home)") and both ("call ... today").
2. A context is trusted for a kind by the share of all its occurrences in the
   corpus that hold identifiers believed to be of that kind.
3. An unknown identifier-like word or row of digit groups is believed to be of
   a kind by the trust of the contexts it stands in.  Beliefs then update the
   contexts, and so on.

All steps are DataFrame expressions.  Formats are matched inside each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

KINDS = ("email", "ip", "card", "phone")

# Look-behinds let a match start only where a run of its characters starts or
# the last match ended, which keeps long runs linear without changing matches.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A word with at least this many digits or at signs may be an identifier.
_LEAST_SIGNS = 4
_SIGNED_WORD = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Groups of digits with single spaces between them are one identifier up to this
#: many digits.  Of longer rows, each group is looked at on its own.
_MOST_DIGITS = 19
_GROUP = r"[(]?[0-9]++(?:[()./-]++[0-9]++)*+[)]?(?![^\s.,;:!?])"
_NUMBER_RUN = rf"(?<!\S){_GROUP}(?:\x20{_GROUP})++"
_NEXT_WORD = r"^[.,;:!?)]*+\s(\S++)"

_SPAN = "start int, rank int, end int, kind string, value string, before string, after string"
_SPANS = f"array<struct<{_SPAN}>>"
_BLOCK = 128  # items whose results are gathered before they join the others


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _scan(items: Column, first: Column, after: Callable, result: Callable, kind: str) -> Column:
    """``result(state, item)`` of each item, where ``after(state, item)`` is the next one's state.

    Appending to an array copies it, so results are gathered in blocks; else the
    work would grow with the square of the number of items."""

    def step(state: Column, item: Column) -> Column:
        done = F.concat(state["done"], F.array(result(state["carry"], item)))
        return F.struct(after(state["carry"], item).alias("carry"), done.alias("done"))

    def blocks(bound: Column) -> Column:
        def add(state: Column, at: Column) -> Column:
            start = F.struct(F.element_at(state, -1)["carry"].alias("carry"), F.array().cast(kind).alias("done"))
            places = F.sequence(at, F.least(at + _BLOCK, F.size(bound)) - 1)
            return F.concat(state, F.array(F.aggregate(places, start, lambda done, place: step(done, F.get(bound, place)))))

        nothing = F.array(F.struct(first.alias("carry"), F.array().cast(kind).alias("done")))
        starts = F.when(F.size(bound) > 0, F.sequence(F.lit(0), F.size(bound) - 1, F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.aggregate(starts, nothing, add, lambda state: F.flatten(F.transform(state, lambda x: x["done"])))

    # As the element of an array, the items are computed once and not again for each block.
    return F.transform(F.array(items), blocks)[0]


def _spans(text: Column, pattern: str, rank: int, kind: str | None) -> Column:
    """All matches of a pattern with their places in code points and the words around them."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def matches(gaps: Column) -> Column:
        around = F.zip_with(gaps, F.slice(gaps, F.lit(2), F.size(gaps)), lambda gap, rest: F.struct(gap.alias("gap"), rest.alias("rest")))
        both = F.zip_with(around, hits, lambda x, hit: F.struct(x["gap"].alias("gap"), x["rest"].alias("rest"), hit.alias("hit")))
        return F.filter(both, lambda x: x["hit"].isNotNull())

    found = F.transform(F.array(F.split(text, pattern, -1)), matches)[0]

    def span(place: Column, x: Column) -> Column:
        start = place + F.length(x["gap"])
        before = F.reverse(F.regexp_extract(F.reverse(x["gap"]), r"^\s(\S++)", 1))
        after = F.regexp_extract(x["rest"], _NEXT_WORD, 1)
        fields = (start, F.lit(rank), start + F.length(x["hit"]), F.lit(kind).cast("string"), x["hit"], F.lower(before), F.lower(after))
        return F.struct(*fields).cast(f"struct<{_SPAN}>")

    return _scan(found, F.lit(0), lambda place, x: place + F.length(x["gap"]) + F.length(x["hit"]), span, _SPANS)


def _apart(found: Column, taken: Column) -> Column:
    """The found spans that overlap no taken one, by one pass in each direction."""
    item = f"struct<start int, end int, taken boolean, span struct<{_SPAN}>>"
    mark = lambda taken: lambda x: F.struct(x["start"], x["end"], F.lit(taken), x).cast(item)
    free = lambda clear: lambda edge, x: F.when(x["taken"] | clear(edge, x), x)
    ordered = F.array_sort(F.concat(F.transform(found, mark(False)), F.transform(taken, mark(True))))
    onward = _scan(
        ordered, F.lit(0), lambda edge, x: F.when(x["taken"], F.greatest(edge, x["end"])).otherwise(edge),
        free(lambda edge, x: x["start"] >= edge), f"array<{item}>",
    )
    back = _scan(
        F.reverse(F.filter(onward, lambda x: x.isNotNull())), F.lit(2**31 - 1),
        lambda edge, x: F.when(x["taken"], x["start"]).otherwise(edge),
        free(lambda edge, x: x["end"] <= edge), f"array<{item}>",
    )
    left = F.transform(F.reverse(F.filter(back, lambda x: ~x["taken"])), lambda x: x["span"])
    return F.when(F.size(taken) == 0, found).otherwise(left)


def format_spans(text: Column) -> Column:
    """Spans of all fixed formats, by start and then by kind."""
    none = F.array().cast(_SPANS)
    valid = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": lambda x: F.call_function("luhn_check", _digits(x["value"])),
        "phone": lambda x: F.length(_digits(x["value"])).between(9, 15),
    }
    present = {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
        "card": text.rlike(_CARD),
        "phone": text.rlike(r"\+[0-9]"),
    }
    patterns = dict(zip(KINDS, (_EMAIL, _IP, _CARD, _PHONE), strict=True))
    found = [
        F.when(present[k], F.filter(_spans(text, patterns[k], i, k), valid[k])).otherwise(none) for i, k in enumerate(KINDS)
    ]
    return F.array_sort(F.concat(*found))


def _contexts(before: Column, after: Column) -> Column:
    """Words before and after a place as its contexts; a space stands for the place."""
    known = lambda word, context: F.when(word, context)
    left, right = before != "", after != ""
    return F.array_compact(
        F.array(
            known(left, F.concat(before, F.lit(" "))),
            known(right, F.concat(F.lit(" "), after)),
            known(left & right, F.concat(before, F.lit(" "), after)),
        )
    )


def _shape(context: Column) -> Column:
    return F.when(F.endswith(context, F.lit(" ")), "before").when(F.startswith(context, F.lit(" ")), "after").otherwise("both")


def _believed(edges: DataFrame, seeds: DataFrame, contexts: DataFrame, rounds: int, support: int) -> DataFrame:
    """Beliefs that unknown values are of a kind: value, kind, belief.

    Different contexts of one shape add up.  Of the three shapes, which share
    their words, only the strongest counts."""
    beliefs = seeds.withColumn("belief", F.lit(1.0))
    for _ in range(rounds):
        trust = (
            edges.join(beliefs, "value")
            .groupBy("context", "kind")
            .agg(F.sum("belief").alias("support"), F.sum(F.col("belief") * F.col("mentions")).alias("believed"))
            .where(F.col("support") >= support)
            .join(contexts, "context")
            .select("context", "kind", F.least(F.col("believed") / F.col("occurrences"), F.lit(0.999)).alias("trust"))
        )
        unknown = edges.join(seeds, "value", "left_anti").join(trust, "context")
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        found = stored(
            unknown.groupBy("value", "kind", _shape(F.col("context")).alias("shape"))
            .agg((1 - doubt).alias("belief"))
            .groupBy("value")
            .agg(F.max_by(F.struct("kind", "belief"), F.struct("belief", "kind")).alias("best"))
            .select("value", "best.kind", "best.belief"),
            "identifier_beliefs",
        )
        beliefs = seeds.withColumn("belief", F.lit(1.0)).unionByName(found)
    return found


def find_personal_data(
    documents: DataFrame, rounds: int = 3, support: int = 3, least_belief: float = 0.8
) -> DataFrame:
    """``doc_id``, ``format_spans`` and ``context_spans`` of every row.

    Spans are arrays of (start, rank, end, kind, value, before, after) in order of
    start and kind, in code points with the end exclusive.  ``format_spans``
    has the fixed formats.  ``context_spans`` has other identifiers whose
    belief reaches ``least_belief``, found after ``rounds`` rounds from
    contexts that at least ``support`` different identifiers share; they never
    overlap the former.  Null counts as empty text.  Repeated rows get the
    same spans each."""
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"))
    spans = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text", format_spans(F.col("text")).alias("format_spans"))
    none = F.array().cast(_SPANS)

    def unknown(pattern: str, most: int | None, taken: Column) -> Column:
        """Matches with enough digits or at signs that overlap no taken span."""
        signs = lambda x: F.length(F.regexp_replace(x["value"], "[^0-9@]", ""))
        enough = lambda x: (signs(x) >= _LEAST_SIGNS) & (signs(x) <= most if most else F.lit(True))
        found = F.transform(F.array(F.filter(_spans(F.col("text"), pattern, len(KINDS), None), enough)), lambda x: _apart(x, taken))
        return found[0]

    runs = F.when(F.col("text").rlike(r"[0-9)]\x20[(]?[0-9]"), unknown(_NUMBER_RUN, _MOST_DIGITS, F.col("format_spans"))).otherwise(none)
    # As the element of an array, the runs are found once and not again for each word.
    others = F.flatten(
        F.transform(F.array(runs), lambda x: F.concat(x, unknown(_SIGNED_WORD, None, F.concat("format_spans", x))))
    )
    marked = stored(
        spans.select("doc_id", "text_key", "format_spans", F.when(F.col("text").rlike("[0-9@]"), others).otherwise(none).alias("others")),
        "identifier_spans",
    )

    mentions = marked.select(F.explode(F.concat("format_spans", "others")).alias("span")).select("span.*")
    placed = mentions.select("value", F.explode(_contexts(F.col("before"), F.col("after"))).alias("context"))
    pairs = placed.groupBy("context", "value").agg(F.count("*").alias("mentions"))
    shared = stored(pairs.groupBy("context").count().where(F.col("count") >= support).select("context"), "identifier_contexts")
    words = texts.select(F.split(F.lower("text"), r"\s").alias("words"))
    around = F.zip_with("words", F.slice("words", F.lit(3), F.size("words")), lambda x, y: F.when((x != "") & (y != ""), F.concat(x, F.lit(" "), y)))
    ends = F.flatten(F.transform("words", lambda x: F.array(F.concat(x, F.lit(" ")), F.concat(F.lit(" "), x))))
    # Identifiers of several words stand between words that are further apart.
    wide = placed.where(F.col("value").rlike(r"\s") & (_shape(F.col("context")) == "both")).select("context")
    contexts = stored(
        words.select(F.explode(F.concat(ends, around)).alias("context"))
        .unionByName(wide)
        .join(shared, "context")
        .groupBy("context")
        .agg(F.count("*").alias("occurrences")),
        "context_occurrences",
    )
    edges = stored(pairs.join(shared, "context", "left_semi"), "identifier_pairs")
    seeds = stored(
        mentions.where(F.col("kind").isNotNull()).select("value", "kind").distinct().join(edges, "value", "left_semi"),
        "identifier_seeds",
    )
    believed = _believed(edges, seeds, contexts, rounds, support).where(F.col("belief") >= least_belief)

    found = (
        marked.where(F.size("others") > 0)
        .select("doc_id", "text_key", F.explode("others").alias("span"))
        .withColumn("value", F.col("span.value"))
        .join(believed.withColumnRenamed("kind", "found_kind"), "value")
        .withColumn("rank", sum(F.when(F.col("found_kind") == k, i).otherwise(0) for i, k in enumerate(KINDS)))
        .select("doc_id", "text_key", F.struct("span.start", "rank", "span.end", F.col("found_kind").alias("kind"), "value", "span.before", "span.after").alias("span"))
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(F.array_sort(F.collect_set("span")).alias("context_spans"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return marked.join(found, same, "left").select(
        "doc_id", "format_spans", F.coalesce("context_spans", none).alias("context_spans")
    )


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
