"""Secrets in texts: known forms, and tokens that pass tests of randomness.

A long token of mixed characters is either random, and so likely a key, or
structured, like a path or an identifier.  Its encoding is inferred from its
characters.  Three tests measure how well it fits random draws from that
alphabet: chi-squared over parts of the alphabet, runs above and below its
middle, and correlation of neighbours.  Letters are sorted by how common they are
in text, so that words stand out in each test.  The least of the three p-values
counts, corrected for three tries.

Random tokens have evenly spread p-values.  Among tokens of similar length, what
exceeds an even spread is structured text that resembles a key.  The least p-value
of a reported token rises until that excess is a small share of all reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.spans import listed, matches
from lapsewise.llm.tables import read, saved

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{24,}+"
# A run of key characters with no assignment before it, which is reported already.
TOKEN = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})"
         r"""(?<!(?i:password|passwd|secret|token|api_?key)["']?\x20{0,4}[:=]\x20{0,4}["']?)[A-Za-z0-9+/_=-]++""")
FALSE_SHARE = 0.05  # of the reported tokens, at most so many are structured text
LEAST_P = [0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5]  # tried in turn; the first loses one random token in a hundred
KINDS = ["assign", "access", "hex", "random"]
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"  # the most common ones in text first
# Alphabets by inferred encoding; a token belongs to the first that fits.
ENCODINGS = [
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", LETTERS.upper() + "234567"),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", LETTERS.upper() + "0123456789"),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", LETTERS + "0123456789"),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+=*$", LETTERS + "0123456789+/" + LETTERS.upper()),
    (r"^(?=.*[A-Z])(?=.*[a-z])[A-Za-z]+$", LETTERS + LETTERS.upper()),
    (r"^[a-z]+$", LETTERS),
    (r"^[A-Z]+$", LETTERS.upper()),
]


def _tail(z: Column) -> Column:
    """The share of a normal distribution above ``z``."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0))))


def randomness(codes: Column, letters: int) -> Column:
    """The p-value of an array of codes (0 to ``letters`` - 1) as random draws."""
    n = F.size(codes).cast("double")

    def surplus(low: int, high: int) -> Column:
        due = n * (high - low) / letters
        seen = F.size(F.filter(codes, lambda c: (c >= low) & (c < high)))
        return (seen - due) * (seen - due) / due

    borders = [-(-part * letters // 8) for part in range(9)]
    chi = sum(surplus(low, high) for low, high in zip(borders, borders[1:]))
    uneven = _tail((F.pow(chi / 7, 1 / 3) - (1 - 2 / 63)) / (2 / 63) ** 0.5)
    high = F.size(F.filter(codes, lambda c: c >= letters / 2)).cast("double")
    pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
    middle, spread = (letters - 1) / 2, (letters * letters - 1) / 12
    # Runs and neighbour products are summed in one pass.
    sums = F.aggregate(pairs, F.struct(F.lit(1.0).alias("runs"), F.lit(0.0).alias("products")), lambda s, p: F.struct(
        (s["runs"] + ((p["a"] >= letters / 2) != (p["b"] >= letters / 2)).cast("double")).alias("runs"),
        (s["products"] + (p["a"] - middle) * (p["b"] - middle)).alias("products")))
    expected = 1 + 2 * high * (n - high) / n
    runs_z = F.abs(sums["runs"] - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    serial_z = F.abs(sums["products"]) / (spread * F.sqrt(n - 1))
    least = F.least(uneven, 2 * _tail(runs_z), 2 * _tail(serial_z))
    return 1 - F.pow(1 - least, 3)


def _judged(token: Column) -> Column:
    """The p-value of a token under its inferred encoding; null if it has none."""
    bare = F.regexp_replace(F.translate(token, "-_", "+/"), "=+$", "")

    def judged(alphabet: str) -> Column:
        codes = F.transform(F.split(bare, ""), lambda c: F.position(c, F.lit(alphabet)) - 1)
        return F.transform(F.array(codes), lambda c: randomness(c, len(alphabet)))[0]

    return F.coalesce(*[F.when(token.rlike(form), judged(alphabet)) for form, alphabet in ENCODINGS])


def _cuts(tokens: DataFrame) -> dict[int, float]:
    """The least p-value of a reported token, by length class (powers of two)."""
    above = [F.count_if(F.col("p") > p).alias(f"above_{i}") for i, p in enumerate(LEAST_P)]
    cuts = {}
    for size, *counts in tokens.groupBy("size").agg(*above).collect():
        for p, reported in zip(LEAST_P, counts):
            excess = reported - counts[-1] * (1 - p) / (1 - LEAST_P[-1])
            cuts[size] = p
            if excess <= FALSE_SHARE * reported + 2 * reported**0.5:  # chance alone explains two deviations
                break
    return cuts


def secrets(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and ``spans`` (``start``, ``kind``, ``end``), ordered by start, then kind.

    Kinds are ``assign`` (a value after a word like "password"), ``access``
    (access key ids), ``hex`` and ``random``.  Positions count characters, ends
    exclusive.  Null and empty texts have no spans, repeated rows are searched
    each time, and other columns are ignored."""
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def kept(pattern: str, order: int, test=None, guard=None) -> Column:
        found = matches(F.col("text"), pattern)
        found = F.filter(found, test) if test else found
        found = F.transform(found, lambda m: F.struct(m["start"], F.lit(order).alias("order"), m["end"], F.lit(KINDS[order]).alias("kind")))
        return F.coalesce(F.when(F.col("text").contains(guard), found) if guard else found, none)

    long_value = lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 1)) >= 6
    tokens = F.filter(matches(F.col("text"), TOKEN), lambda m: ~m["value"].rlike("AKIA[A-Z0-9]{16}|[0-9a-f]{24}"))
    tokens = F.transform(tokens, lambda m: F.struct(
        m["start"], F.lit(3).alias("order"), m["end"], F.floor(F.log2(m["end"] - m["start"])).cast("int").alias("size"), _judged(m["value"]).alias("p")))
    no_tokens = F.array().cast("array<struct<start:bigint,order:int,end:bigint,size:int,p:double>>")
    found = saved(rows.select(
        "doc_id", kept(ASSIGNED, 0, long_value).alias("assigned"), kept(ACCESS_KEY, 1, guard="AKIA").alias("access"),
        kept(HEX_KEY, 2).alias("hex"), F.coalesce(F.filter(tokens, lambda t: t["p"].isNotNull()), no_tokens).alias("tokens")))
    cuts = _cuts(found.select(F.explode("tokens").alias("t")).select("t.size", "t.p"))
    by_size = F.create_map(*[x for size, value in cuts.items() for x in (F.lit(size), F.lit(value))]) if cuts else None
    random = F.filter("tokens", lambda t: t["p"] > F.coalesce(by_size[t["size"]], F.lit(-1.0))) if cuts else F.col("tokens")
    random = F.transform(random, lambda t: F.struct(t["start"], t["order"], t["end"], F.lit("random").alias("kind")))
    return found.select("doc_id", F.array_sort(F.concat("assigned", "access", "hex", random)).alias("spans"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in ``documents``: counts, a digest of the known forms, and all spans."""
    found = secrets(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("random"))
