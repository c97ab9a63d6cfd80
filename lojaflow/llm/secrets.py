"""Secrets in documents: stated formats, and tokens that character statistics take for random strings."""

from __future__ import annotations

from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The stated formats in the order in which equal starts are listed: kind, pattern, and a test of a match.
_ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = [
    ("assign", _ASSIGNED, lambda found: F.length(F.regexp_extract(found, _ASSIGNED, 2)) >= 12),
    ("access", r"AKIA[A-Z0-9]{14,}", lambda found: F.lit(True)),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", lambda found: F.lit(True)),
]
#: Tokens that may be random strings.
TOKENS = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
#: The states of the character chains: letters, one for all digits and one for everything else.
_STATES = ascii_lowercase + ascii_uppercase + "0-"
_MATCHES = "array<struct<start:int,end:int,rank:int,kind:string>>"


def _states(token: Column) -> Column:
    return F.translate(token, "123456789+/_=.", "000000000-----")


def fit_random_strings(samples: DataFrame) -> list[float]:
    """Log likelihood ratios of character pairs, random strings against identifiers, from labelled samples.

    ``samples`` has the columns token and label: 1 for random strings, 0 for ordinary identifiers. Spark counts the
    pairs and at most 2 x 54 x 54 sums come to the driver. No samples at all make every ratio 0.
    """
    states = samples.select("label", _states(F.col("token")).alias("token")).where(F.length("token") > 1)
    pairs = states.select("label", F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, 2))).alias("pair"))
    counts = {(row.label, row.pair): row["count"] for row in pairs.groupBy("label", "pair").count().collect()}

    def chances(label: int) -> list[float]:
        """The chance of each state after each other one, which leans on that of the state alone where pairs are few."""
        n = {(a, b): counts.get((label, a + b), 0) for a in _STATES for b in _STATES}
        alone = {b: (1 + sum(n[a, b] for a in _STATES)) / (len(_STATES) + sum(n.values())) for b in _STATES}
        after = {a: sum(n[a, b] for b in _STATES) for a in _STATES}
        return [(n[a, b] + 5 * alone[b]) / (after[a] + 5) for a in _STATES for b in _STATES]

    return [round(log(random / ordinary), 3) for ordinary, random in zip(chances(0), chances(1))]


def randomness(token: Column, ratios: list[float]) -> Column:
    """How much likelier a token is as a random string than as an identifier, as a log likelihood ratio."""
    state = lambda i: F.instr(F.lit(_STATES), F.substring(_states(token), i, 1))
    table = F.lit(ratios)
    return F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda total, i: total + F.coalesce(F.get(table, (state(i) - 1) * len(_STATES) + state(i + 1) - 1), F.lit(0.0))
    )


def _matches(text: Column, kind: str, rank: int, pattern: str, test) -> Column:
    """The places of a pattern's matches that pass a test, in code points.

    Splitting a text by the pattern gives what lies between the matches, so summed lengths give their places.
    """
    nothing = F.array().cast(_MATCHES)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        place = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
        kept = F.when(part["found"].isNotNull() & test(part["found"]), F.concat(state["places"], F.array(place).cast(_MATCHES))).otherwise(state["places"])
        return F.struct(end.alias("at"), kept.alias("places"))

    walk = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("places")), step, lambda state: state["places"])
    return F.when(text.rlike(pattern), walk).otherwise(nothing)


def find_secrets(docs: DataFrame, ratios: list[float], least: float = 12.0) -> DataFrame:
    """The documents with columns base_spans and spans: (start, end, rank, kind) in code points, ordered by start.

    base_spans has the matches of FORMATS. spans also has, as kind random, tokens outside those whose log likelihood
    ratio is ``least`` or more. Both are empty for a null or empty text. Columns of those names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.array_sort(F.concat(*(_matches(text, kind, rank, pattern, test) for rank, (kind, pattern, test) in enumerate(FORMATS))))
    random = _matches(text, "random", len(FORMATS), TOKENS, lambda token: randomness(token, ratios) >= least)
    apart = F.filter(F.col("random_spans"), lambda r: ~F.exists(F.col("base_spans"), lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return (
        docs.withColumns({"base_spans": base, "random_spans": random})
        .withColumn("spans", F.array_sort(F.concat("base_spans", apart)))
        .drop("random_spans")
    )


def secret_samples(docs: DataFrame, documents: int = 5_000) -> DataFrame:
    """Labelled samples for fit_random_strings: what the stated formats find is random, other long tokens are not.

    At most so many documents are sampled for each label, in the order of a hash of their text; copies count one by one.
    Only hashes are put in order. The texts are read again where a hash was chosen, so that they are never shuffled.
    """
    stated = [pattern for _, pattern, _ in FORMATS[1:]]
    texts = docs.where(F.length("text") <= 50_000).select("text", F.xxhash64("text").alias("order"))
    # Both labels are taken from this one aggregation, whose shuffle Spark then reuses: texts are searched once.
    has_secret = F.col("text").rlike("|".join(stated))
    hashes = texts.groupBy("order").agg(F.max(has_secret.cast("int")).alias("label"), F.count("*").alias("copies"))
    first = hashes.where("label = 1").orderBy("order").limit(documents).unionByName(hashes.where("label = 0").orderBy("order").limit(documents))
    before = F.sum("copies").over(Window.partitionBy("label").orderBy("order")) - F.col("copies")
    chosen = first.withColumn("copies", F.least("copies", F.lit(documents) - before)).where("copies > 0")
    secret = F.regexp_extract_all("text", F.lit("|".join(f"(?:{pattern})" for pattern in stated)), F.lit(0))
    long_tokens = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0))
    tokens = F.when(F.col("label") == 1, secret).otherwise(long_tokens)
    sample = texts.join(F.broadcast(chosen), "order").select("order", "label", "copies", tokens.alias("tokens")).distinct()
    copied = sample.select("label", "tokens", F.explode(F.sequence(F.lit(1), "copies")))
    return copied.select("label", F.explode("tokens").alias("token"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace what column spans covers in each text by a mark; overlapping spans get one. A text without spans stays."""
    step = lambda state, span: F.when(
        span["end"] > state["at"],
        F.struct(
            span["end"].alias("at"),
            F.concat(state["text"], F.when(span["start"] >= state["at"], F.concat(F.substring("text", state["at"] + 1, span["start"] - state["at"]), F.lit(mark))).otherwise(F.lit(""))).alias("text"),
        ),
    ).otherwise(state)
    rest = lambda state: F.concat(state["text"], F.substring("text", state["at"] + 1, F.length("text")))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)
    return docs.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))
