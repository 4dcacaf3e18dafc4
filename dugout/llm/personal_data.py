"""Personal data by fixed patterns, and by the contexts that those finds teach.

E-mail addresses, IP addresses, card numbers and phone numbers that fixed
patterns find are the seeds. A context pattern is the word before or after an
identifier with the identifier's shape: its exact one, or just whether it has an
at sign and about how many digits. Patterns and the strings they hold
score each other in turns: a pattern is as good as the strings it holds on
average, a string as good as its best pattern. Strings that only trusted
patterns hold are identifiers that the fixed patterns missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.arrays import blocks_of, bound, running
from dugout.llm.storage import written

#: In the order in which spans at one place are listed. Long runs are entered at their start only, or where the last
#: match ended, so that no text takes more than linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Neighbouring words that hold a digit or an at sign.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+"
MARK, STAND_IN = "\ue000", "\ue001"


def matches(text: Column, pattern: str, place: int = 0) -> Column:
    """All matches as (start, place, stop, value), in characters from 0."""
    marked = F.regexp_replace(F.translate(text, MARK, STAND_IN), pattern, f"{MARK}$0{MARK}")

    def placed(parts: Column) -> Column:
        starts = running(F.transform(parts, F.length), lambda at, size: at + size)
        spans = F.zip_with(parts, starts, lambda part, at: F.struct(
            at.cast("int").alias("start"), F.lit(place).alias("place"), (at + F.length(part)).cast("int").alias("stop"),
            part.alias("value")))
        # Texts between matches and matches take turns.
        return F.filter(spans, lambda span, i: i % 2 == 1)

    return bound(F.split(marked, MARK, -1), placed)


def luhn(digits: Column) -> Column:
    """Whether the digits' check sum, every second one from the right doubled, ends in 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))
        .otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.coalesce(F.concat(F.lit("0"), F.ltrim(p, F.lit("0"))).try_cast("int") <= 255, F.lit(False))
        return F.forall(F.split(value, r"\."), part)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def fixed_spans(text: Column) -> Column:
    """The fixed patterns' valid finds of all kinds, by start and kind."""
    def found(place: int, kind: str) -> Column:
        return F.filter(matches(text, PATTERNS[kind], place), lambda s: valid(kind, s["value"]))

    return F.array_sort(F.concat(*[found(i, kind) for i, kind in enumerate(PATTERNS)]))


def with_context(text: Column) -> Column:
    """Strings that look like identifiers: start, stop, value, before, after."""
    flat = F.translate(text, "\n\t\r", "   ")
    parts = F.split(F.regexp_replace(F.translate(flat, MARK, STAND_IN), IDENTIFIER, f"{MARK}$0{MARK}"), MARK, -1)
    word = lambda gap, side: F.lower(F.substring_index(F.trim(gap), " ", side))
    ends = F.lit(".,;:!?\"'")

    def item(span: Column, i: Column) -> Column:
        value = F.rtrim(F.ltrim(span["value"], ends), ends)
        start = span["start"] + F.length(span["value"]) - F.length(F.ltrim(span["value"], ends))
        return F.struct(start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value"),
                        word(F.get("parts", 2 * i), -1).alias("before"), word(F.get("parts", 2 * i + 2), 1).alias("after"))

    return parts, lambda spans: F.transform(spans, item)


def kind_at(base: Column, items: Column) -> Column:
    """``items`` with ``place``: that of the first span in ``base`` that each overlaps, else null."""
    def placed(groups: Column) -> Column:
        overlaps = lambda o: lambda b: (b["start"] < o["stop"]) & (b["stop"] > o["start"])
        hits = lambda o: F.flatten(F.transform(F.filter(groups, overlaps(o)), lambda g: F.filter(g["spans"], overlaps(o))))
        return F.transform(items, lambda o: o.withField("place", F.get(hits(o), F.lit(0))["place"]))

    # Only the blocks of spans that reach an item are searched.
    return bound(F.transform(F.filter(bound(base, blocks_of), lambda spans: F.size(spans) > 0), lambda spans: F.struct(
        F.get(spans, F.lit(0))["start"].alias("start"), F.array_max(F.transform(spans, lambda s: s["stop"])).alias("stop"),
        spans.alias("spans"))), placed)


def scanned(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """kept (the ``keep`` columns), row (a number), base (fixed spans), others (identifier-like strings, also those in spans)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts, items = with_context(text)
    flat = F.translate(text, "\n\t\r", "   ")
    rows = docs.select(F.struct(*keep).alias("kept"), fixed_spans(text).alias("base"), parts.alias("parts"),
                       matches(flat, IDENTIFIER).alias("spans"))
    return rows.select("kept", F.monotonically_increasing_id().alias("row"), "base",
                       kind_at(F.col("base"), items(F.col("spans"))).alias("others"))


def discovered(scan: DataFrame, least_seeds: int = 5, trust: float = 0.9, rounds: int = 3) -> DataFrame:
    """Strings that trusted contexts hold and the fixed patterns miss: value, place (of the kind).

    ``scan`` comes from ``scanned``. A pattern counts once it holds ``least_seeds`` different seeds.
    """
    rows = scan.select(F.explode("others").alias("o")).where("o.value <> ''").select("o.*")
    exact = F.regexp_replace(F.regexp_replace("value", "[0-9]+", "9"), r"\p{L}+", "a")
    # Numbers of digits are alike from one power of two to the next, so a phone number may lack its country code.
    digits = F.length(F.bin(F.length(F.regexp_replace("value", "[^0-9]", ""))))
    rough = F.concat_ws(" ", F.lit("rough"), F.contains("value", F.lit("@")).cast("string"), digits.cast("string"))
    edges = written(rows.select("value", "place", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("before").alias("word")),
        F.struct(F.lit(1).alias("side"), F.col("after").alias("word")))).alias("c"), F.array(exact, rough).alias("shapes")).where(
        "c.word <> ''").select("value", "place", "c", F.explode("shapes").alias("shape")).groupBy(F.xxhash64("c", "shape").alias("pattern"), "value").agg(F.max("place").alias("place")),
        "contexts")
    scores = edges.select("value", F.col("place").isNotNull().cast("double").alias("score")).groupBy("value").agg(
        F.max("score").alias("score"))
    for _ in range(rounds):
        patterns = edges.join(scores, "value").groupBy("pattern").agg(
            F.avg("score").alias("score"), F.count("place").alias("seeds"), F.mode("place").alias("kind")).where(
            F.col("seeds") >= least_seeds)
        held = edges.join(patterns, "pattern").groupBy("value").agg(
            F.max(F.col("place").isNotNull()).alias("seed"), F.max(F.struct("score", "kind")).alias("best"))
        scores = written(held.select("value", "seed", F.col("best.kind").alias("kind"), F.when(F.col("seed"), 1.0)
                                     .otherwise(F.col("best.score")).alias("score")), "scores")
    return scores.where(~F.col("seed") & (F.col("score") >= trust)).select("value", F.col("kind").alias("place"))


def personal_spans(docs: DataFrame, keep: list[str], text_col: str = "text", least_seeds: int = 5,
                   trust: float = 0.9) -> DataFrame:
    """The ``keep`` columns of every row with base and spans: arrays of (start, place, stop), in characters from 0.

    ``place`` is the kind's place in ``PATTERNS``. ``base`` has what the fixed
    patterns find, ``spans`` also what contexts reveal. Null and empty texts have
    none, and an empty table gives an empty one. Repeated rows are all returned.
    Kept columns called ``base`` or ``spans`` give way to these.
    """
    scan = written(scanned(docs, keep, text_col), "identifiers")
    more = scan.select("row", F.explode("others").alias("o")).select("row", "o.start", "o.stop", "o.value").join(
        discovered(scan, least_seeds, trust), "value").groupBy("row").agg(
        F.collect_list(F.struct("start", "place", "stop")).alias("more"))
    bare = F.transform("base", lambda s: F.struct(s["start"], s["place"], s["stop"]))
    none = F.array().cast("array<struct<start:int,place:int,stop:int>>")
    return scan.join(more, "row", "left").select(
        *[F.col("kept")[c].alias(c) for c in keep if c not in ("base", "spans")], bare.alias("base"), F.array_sort(F.concat(bare, F.coalesce("more", none))).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["place"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    kinds = F.array(*map(F.lit, PATTERNS))
    # A span that starts before the end of an earlier one belongs to that one's run.
    ends = running(F.transform(spans, lambda s: s["stop"]), lambda at, stop: F.greatest(at, stop))
    runs = F.filter(F.zip_with(spans, ends, lambda s, end: F.struct(
        end.cast("int").alias("after"), s["start"].alias("start"), F.get(kinds, s["place"]).alias("kind"))),
        lambda r: r["start"] >= r["after"])

    def block(items: Column) -> Column:
        """The texts before some runs, each with its run's kind; cut from the stretch that they span, not the whole text."""
        first, last = F.get(items, F.lit(0))["after"], F.element_at(items, -1)["start"]
        return bound(F.struct(first.alias("at"), F.substring(text, first + 1, last - first).alias("text")), lambda stretch: F.array_join(
            F.transform(items, lambda r: F.concat(
                F.substring(stretch["text"], r["after"] - stretch["at"] + 1, r["start"] - r["after"]),
                F.lit("<"), r["kind"], F.lit(">"))), ""))

    full = F.filter(bound(runs, blocks_of), lambda items: F.size(items) > 0)
    tail = F.substring(text, F.array_max(F.transform(spans, lambda s: s["stop"])) + 1, F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(F.transform(full, block), ""), tail))
