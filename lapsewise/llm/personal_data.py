"""Personal data in texts: known forms, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers are matched by
form and checked.  They also seed a bootstrap.  The two words before an
identifier are a pattern.  Patterns score by how many of their
instances are known identifiers, instances by the patterns they occur in, in
turns.  Patterns with a high score mark their other instances as identifiers of a
form that no rule knows, and these in turn support further patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.llm.spans import listed, matches
from lapsewise.llm.tables import read, saved

KINDS = ["email", "ip", "card", "phone", "context"]
# Matches begin where a run of an item's characters begins, or where the last match ended,
# and give nothing back: the same matches as without these guards, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
# Numbers and codes that could identify a person.
CANDIDATE = r"(?<![A-Za-z0-9.@+_-])[A-Za-z]{0,3}+-?[0-9][A-Za-z0-9-]{5,}+"
ROUNDS = 4
LEAST_SEEDS, LEAST_SCORE = 5, 0.6  # different known identifiers of a trusted pattern, and its score


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))


CHECKS = [
    (EMAIL, "@", lambda v: F.lit(True)),
    (IP, ".", lambda v: v.rlike(IP_PARTS)),
    (CARD, None, _is_card),
    (PHONE, "+", lambda v: F.length(_digits(v)).between(9, 15)),
]


def _with_context(found: Column) -> Column:
    """Adds ``instance`` and ``pattern``, hashes of what is matched and of the two words before it, and ``placed``,
    whether there are two.

    The words are read from the gaps around the last three matches, so each piece of a text is read three times at
    most.  What stands there without any space is no word."""
    def piece(matches: Column, i: Column) -> Column:
        earlier = [F.when(i >= k, F.concat(F.get(matches, i - k)["gap"], F.get(matches, i - k)["value"])) for k in (3, 2, 1)]
        before = F.concat_ws("", *earlier, F.get(matches, i)["gap"])
        # Read backwards, the search ends after two words; the first piece of a text begins with a whole word.
        before = F.concat(F.reverse(before), F.when(i <= 3, F.lit(" ")).otherwise(F.lit("")))
        return F.regexp_extract(before, r"^\s*+(\S++\s++\S++)\s", 1)

    def add(matches: Column) -> Column:
        words = F.transform(matches, lambda m, i: F.struct(m.alias("m"), piece(matches, i).alias("before")))
        return F.transform(words, lambda w: F.struct(
            w["m"]["start"].alias("start"), w["m"]["end"].alias("end"), w["m"]["value"].alias("value"),
            F.xxhash64(w["m"]["value"]).alias("instance"), F.xxhash64(F.lower(w["before"])).alias("pattern"),
            (w["before"] != "").alias("placed")))

    return F.transform(F.array(found), lambda m: F.when(m.isNotNull(), add(m)))[0]  # the matches are found once


def discovered(mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The patterns that identify persons, and the instances found by them, from ``pattern``, ``instance``, ``known``.

    An identifier's score is 1 if it is known, otherwise half the mean score of its patterns; a pattern's score is
    the mean of its instances, with one worthless instance added, so that rare patterns prove nothing.  Instances of
    trusted patterns count as known from the next round on.  This ends once several rounds trust no new pattern."""
    edges = saved(mentions.groupBy("pattern", "instance").agg(F.max("known").alias("known")))
    scored = edges.withColumn("score", F.col("known").cast("double"))
    trusted, unchanged = None, 0
    while unchanged < ROUNDS:
        patterns = saved(scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("score"), F.count_if("known").alias("seeds")))
        now = patterns.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEAST_SCORE)).select("pattern")
        now = saved(now.union(trusted).distinct() if trusted is not None else now)
        unchanged = unchanged + 1 if trusted is not None and now.count() == trusted.count() else 0
        trusted = now
        instances = edges.join(patterns, "pattern").join(trusted.withColumn("trusted", F.lit(True)), "pattern", "left").groupBy(
            "instance").agg(F.avg("score").alias("score"), F.coalesce(F.bool_or("trusted"), F.lit(False)).alias("trusted"))
        scored = edges.join(saved(instances), "instance").select(
            "pattern", "instance", (F.col("known") | F.col("trusted")).alias("known"),
            F.when(F.col("known") | F.col("trusted"), 1.0).otherwise(F.col("score") / 2).alias("score"))
    return trusted, edges.join(trusted, "pattern").select("instance").distinct()


def personal_data(documents: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The ``columns`` of ``documents`` (all of them by default) and ``personal_spans`` (``order``, ``start``, ``end``, ``kind``).

    Spans are ordered by kind (``email``, ``ip``, ``card``, ``phone``,
    ``context``), then start; positions count characters, ends exclusive.  Null
    and empty texts have no spans, repeated rows are searched each time, and an
    input column ``personal_spans`` is replaced."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kind = "struct<order:int,start:bigint,end:bigint,kind:string"
    no_mentions = F.array().cast(f"array<{kind},instance:bigint,pattern:bigint,placed:boolean>>")

    def mentions_of(order: int, pattern: str, guard: str | None, check) -> Column:
        found = F.filter(_with_context(matches(text, pattern)), lambda m: check(m["value"]))
        found = F.transform(found, lambda m: F.struct(
            F.lit(order).alias("order"), m["start"], m["end"], F.lit(KINDS[order]).alias("kind"), m["instance"], m["pattern"], m["placed"]))
        return F.coalesce(F.when(text.contains(guard), found) if guard else found, no_mentions)

    returned = [c for c in columns or documents.columns if c.lower() != "personal_spans"]
    forms = [*CHECKS, (CANDIDATE, None, lambda v: F.lit(True))]
    searched = documents.select(*returned, F.concat(*[mentions_of(i, *form) for i, form in enumerate(forms)]).alias("_mentions"))
    # The saved rows keep their order, so a row's number is the same in every read.
    rows = saved(searched).withColumn("_row", F.monotonically_increasing_id())
    mentions = rows.select("_row", F.explode("_mentions").alias("m")).select("_row", "m.*")
    patterns, instances = discovered(mentions.where("placed").withColumn("known", F.col("order") < 4))

    # A candidate counts in a trusted context, or if its like was found in one; known forms around it go first.
    candidates = mentions.join(patterns.withColumn("_context", F.lit(True)), "pattern", "left").join(
        instances.withColumn("_like", F.lit(True)), "instance", "left")
    known, forward = F.col("order") < 4, Window.partitionBy("_row").orderBy("start", "end", "order")
    backward = Window.partitionBy("_row").orderBy(F.desc("start"), F.desc("end"), F.desc("order"))
    candidates = candidates.withColumn("_last", F.max(F.when(known, F.col("end"))).over(forward)).withColumn(
        "_next", F.min(F.when(known, F.col("start"))).over(backward))
    free = F.coalesce(F.col("_last") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("_next") >= F.col("end"), F.lit(True))
    new = candidates.where(~known & ((F.col("_context") & F.col("placed")) | F.col("_like")) & free)
    new = new.groupBy("_row").agg(F.collect_list(F.struct("order", "start", "end", "kind")).alias("_new"))

    spans = F.transform(F.filter("_mentions", lambda m: m["order"] < 4), lambda m: F.struct(m["order"], m["start"], m["end"], m["kind"]))
    spans = F.array_sort(F.when(F.col("_new").isNull(), spans).otherwise(F.concat(spans, "_new")))
    return rows.join(new, "_row", "left").withColumn("personal_spans", spans).select(*returned, "personal_spans")


def redacted(found: DataFrame) -> DataFrame:
    """The result of ``personal_data`` with each span in ``text`` replaced by its kind in angle brackets."""
    # Of spans that overlap, the text that no earlier span covers goes as well.
    spans = F.array_sort(F.transform("personal_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("at"))
    piece = lambda low, high: F.substring("text", (low + 1).cast("int"), (high - low).cast("int"))
    text = F.aggregate(spans, start, lambda a, s: F.struct(
        F.when(s["start"] >= a["at"], F.concat(a["parts"], F.array(piece(a["at"], s["start"]), F.concat(F.lit("<"), s["kind"], F.lit(">")))))
        .otherwise(a["parts"]).alias("parts"), F.greatest(a["at"], s["end"]).alias("at")),
        lambda a: F.concat(F.array_join(a["parts"], ""), piece(a["at"], F.length("text"))))
    return found.withColumn("text", F.when(F.size("personal_spans") > 0, text).otherwise(F.col("text"))).drop("personal_spans")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in ``documents``: counts, a digest of the known forms, and all spans."""
    found = personal_data(read(spark, folder, "documents"), ["doc_id"])
    spans = F.col("personal_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(F.filter(spans, lambda s: s["order"] < 4)), 256).alias("base_sha256"),
                        listed(spans).alias("spans"), count("context"))
