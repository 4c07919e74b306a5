"""Secrets in whole texts: known forms, and strings that look random.

Known forms are credentials assigned to a telling name (``assign``), cloud access
keys (``access``) and long hexadecimal digests (``hex``).  Other unbroken strings
of 20 characters or more are tested for randomness.  Their characters tell the
likely encoding (digits, hexadecimal, one-case letters, base 32, 36 or 64), and
three tests follow:

* chi-squared: the encoding's symbols occur more evenly than in words and names;
* runs: the string breaks more often than an ordinary one of its encoding.  With both
  cases, and in hexadecimal, letters, capitals and digits alternate more often than in
  names; with letters of one case (alone, base 32, base 36), two neighbours that hardly
  occur in words count too; digits change more often between low and high ones;
* serial correlation: the symbols don't follow each other in order, as in
  ``abcdefgh...``; a string that fails this is no secret.  Nor is one of one-case letters
  or digits that uses its symbols far less evenly than chance, as a gene sequence does,
  or a number that begins with a date.

The first two give the probability that an ordinary string looks as even and as
broken up.  Within each document a Benjamini-Hochberg step holds the expected
share of false discoveries below ``FALSE_SHARE``, with weights that favour longer
strings, on which the tests can tell more.  Accepted strings are ``random`` spans.

All of it is column expressions.  Offsets are code points, ends exclusive.  Null
and empty texts have no spans; repeated rows are scanned as they come.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm import tables

NAMED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind, pattern, group whose length counts, least length
KNOWN = [("assign", NAMED, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
#: finds texts that can hold a match of each kind at all
POSSIBLE = {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
            "access": "AKIA[A-Z0-9]{16}", "hex": "(?<![0-9a-f])[0-9a-f]{24}"}
#: what to search for in such texts, where it finds the same as the pattern without its failing matches
SEARCHED = {"assign": NAMED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
KINDS = ["assign", "access", "hex", "random"]

STRING = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
CHANGES = "(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
#: letters that often follow each letter in English, French, German and Spanish words
FOLLOWING = {
    "a": "bcdgiklmnprstuvyz", "b": "aeilorsu", "c": "aehiklortu", "d": "aeiorsu", "e": "abcdefghilmnprstuvwx",
    "f": "aefilortu", "g": "aehilnorsu", "h": "aeilnortu", "i": "abcdefglmnoprstvz", "j": "aeou", "k": "aeilnorst",
    "l": "adegilostuy", "m": "abeimopsu", "n": "acdefgiknostuvz", "o": "bcdfgilmnoprstuvw", "p": "aefhiloprstu",
    "q": "u", "r": "abcdefgiklmnorstuvy", "s": "acehiklmopstuvw", "t": "aehiorstuwyz", "u": "abcdefgilmnprst",
    "v": "aeio", "w": "aehinor", "x": "aceipt", "y": "elmnopst", "z": "aeiotuw"}
UNUSUAL = "(?i)" + "|".join(f"{a}(?=[a-z])(?![{b}])" for a, b in FOLLOWING.items()) + "|[a-z](?=[0-9])|[0-9](?=[a-z])"
HALVES = "[0-4](?=[5-9])|[5-9](?=[0-4])"
DATED = "^(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])[0-9]*$"
#: how often two characters of an ordinary string are equal, and how often a capital or number begins or ends
ORDINARY_EQUAL, ORDINARY_CHANGES = 0.066, 0.15
#: the same for numbers, and how often ordinary strings of one case break
NUMBER_EQUAL, NUMBER_CHANGES, ORDINARY_UNUSUAL = 0.2, 0.2, 0.2
FALSE_SHARE = 0.001

SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """Where ``pattern`` matches: the pieces between the matches give the offsets."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(pieces.alias("piece"), found.alias("found"), counted.alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, row: Column) -> Column:
        begin = done["at"] + F.length(row["piece"])
        end = begin + F.coalesce(F.length(row["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        keep = F.coalesce(F.length(row["counted"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))
    return F.aggregate(rows, start, add, lambda done: done["spans"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (one half below 0)."""
    z = F.greatest(z, F.lit(0.0))
    return 0.5 * F.exp(-0.717 * z - 0.416 * z * z)


def ordinary_probability(string: Column) -> Column:
    """How likely an ordinary string of this length and encoding looks as random as ``string``."""
    n = F.length(string).cast("double")
    symbols = (F.when(string.rlike("^[0-9]+$"), 10).when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
               .when(string.rlike("^([a-z]+|[A-Z]+)$"), 26).when(string.rlike("^[A-Z2-7]+=*$"), 32)
               .when(string.rlike("^([a-z0-9]+|[A-Z0-9]+)$"), 36).otherwise(64))
    squares = F.aggregate(F.array_distinct(F.split(string, "")), F.lit(0.0),
                          lambda total, c: total + F.pow(n - F.length(F.replace(string, c, F.lit(""))), F.lit(2.0)))
    number, one_case = symbols == 10, symbols.isin(26, 32, 36)
    equal = F.when(number, NUMBER_EQUAL).otherwise(F.greatest(F.lit(ORDINARY_EQUAL), 1.35 / symbols))
    mean = n + n * (n - 1) * equal
    spread = F.sqrt(2 * n * (n - 1) * equal * (1 - equal) + n * n * n * equal * equal)
    even = _tail((mean - squares) / spread)

    rate = F.when(number, NUMBER_CHANGES).when(one_case, ORDINARY_UNUSUAL).otherwise(ORDINARY_CHANGES)
    changes = (F.when(number, F.regexp_count(string, F.lit(HALVES)))
               .when(one_case, F.regexp_count(string, F.lit(UNUSUAL)))
               .otherwise(F.regexp_count(string, F.lit(CHANGES))))
    broken = _tail((changes - 0.5 - (n - 1) * rate) / F.sqrt((n - 1) * rate * (1 - rate)))

    # more equal pairs than four standard deviations above those of random symbols
    chance = n * (n - 1) / symbols
    uneven = (number | one_case) & (squares > n + chance + 4 * F.sqrt(2 * chance * (1 - 1 / symbols)))

    zero, first = F.lit(0.0), F.ascii(string).cast("double")
    ordered = F.aggregate(
        F.split(string, ""), F.struct(first.alias("last"), zero.alias("sum"), zero.alias("square"), zero.alias("next")),
        lambda s, c: F.struct(F.ascii(c).cast("double").alias("last"), (s["sum"] + F.ascii(c)).alias("sum"),
                              (s["square"] + F.ascii(c) * F.ascii(c)).alias("square"),
                              (s["next"] + s["last"] * F.ascii(c)).alias("next")),
        # the correlation of each symbol with the next, times the root of the length
        lambda s: F.abs(F.try_divide(n * (s["next"] + s["last"] * first - first * first) - s["sum"] * s["sum"],
                                     n * s["square"] - s["sum"] * s["sum"])) * F.sqrt(n))
    possible = (ordered <= 3.5) & ~uneven & ~string.rlike(DATED)
    return F.when(possible, _once(even * broken, lambda both: both * (1 - F.log(both)))).otherwise(F.lit(1.0))


def _random_spans(text: Column) -> Column:
    """Strings of ``text`` that pass the randomness tests, false discoveries held down."""
    def size(span: Column) -> Column:
        return span["end"] - span["start"]

    def test(span: Column) -> Column:
        string = F.substring(text, span["start"] + 1, size(span))
        return F.struct(_once(string, ordinary_probability).alias("p"), span.alias("span"))

    def accept(tested: Column) -> Column:
        mean = F.aggregate(tested, F.lit(0.0), lambda total, x: total + size(x["span"])) / F.size(tested)
        return _once(_once(mean, lambda m: F.array_sort(F.transform(
            tested, lambda x: F.struct((x["p"] * m / size(x["span"])).alias("p"), x["span"].alias("span"))))), step_up)

    def step_up(weighed: Column) -> Column:
        passing = _once(F.size(weighed), lambda n: F.transform(
            weighed, lambda x, k: F.when(x["p"] <= FALSE_SHARE * (k + 1) / n, k + 1)))
        return F.transform(F.slice(weighed, F.lit(1), F.coalesce(F.array_max(passing), F.lit(0))), lambda x: x["span"])

    return _once(F.transform(_spans(text, STRING, "random"), test), accept)


def secret_spans(text: Column) -> tuple[Column, Column]:
    """Spans of known forms, and random strings that overlap none of them, each by start and kind."""
    none = F.array().cast(f"array<{SPAN}>")
    known = F.array_sort(reduce(F.concat, (
        F.when(text.rlike(POSSIBLE[kind]), _spans(text, SEARCHED[kind], kind, group, least)).otherwise(none)
        for kind, _, group, least in KNOWN)))
    return known, F.when(text.rlike(STRING), _random_spans(text)).otherwise(none)


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``known_spans`` and ``random_spans``, arrays of (start, kind, end)."""
    known, random = secret_spans(F.coalesce("text", F.lit("")))
    found = docs.withColumn("known_spans", known).withColumn("random_spans", random)
    apart = F.filter("random_spans", lambda r: ~F.exists(
        "known_spans", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return found.withColumn("random_spans", apart)


def written(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and ``n_chars``, if there, set anew."""
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        between = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(apart, between).otherwise(done["out"]).alias("out"))

    spans = F.array_sort(F.concat("known_spans", "random_spans"))
    clean = F.aggregate(spans, start, replace,
                        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    # names of our own, so that no column of the documents clashes with the spans
    names = ["text" if name == "text" else f"column_{k}" for k, name in enumerate(docs.columns)]
    found = scan(docs.toDF(*names))
    changed = found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        size, count = F.length("text").cast(dict(docs.dtypes)["n_chars"]), names[docs.columns.index("n_chars")]
        changed = changed.withColumn(count, F.when(F.size(spans) > 0, size).otherwise(F.col(count)))
    return changed.select(*names).toDF(*docs.columns)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, with counts by kind and a digest of the known spans."""
    found = scan(tables.read(spark, root, "documents").select("doc_id", "text")).drop("text")

    def count(kind: str) -> Column:
        return F.size(F.filter("known_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.size("random_spans").cast("long").alias("n_random"),
        F.sha2(written(F.col("known_spans")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("known_spans", "random_spans"))).alias("spans"))
