"""Find secrets in texts: credentials of known form, and strings that pass for random.

A battery of tests measures how well a long token fits the uniform use of its
encoding's alphabet: chi-squared over the letters, runs, and serial correlation.
Short tokens pass such tests easily, so the level a token must reach is set for
each encoding and length class such that few of those accepted are expected
not to be random, over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.columns import let, normal_cdf

# Kind, pattern, group whose length counts, and its least length; failing matches are dropped after matching.
KNOWN_FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# An equals sign belongs to a token only as padding at its end; elsewhere it divides a name from its value.
LONG_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?"
# Encodings in the order of inference: name, pattern and alphabet. A token of letters in one case alone is a word.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("hex", "^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+=*$", f"{DIGITS}abcdef"),
    ("upper hex", "^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+=*$", f"{DIGITS}ABCDEF"),
    ("base32", "^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", f"{UPPER}234567"),
    ("lower base32", "^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+=*$", f"{LOWER}234567"),
    ("capitals and digits", "^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+=*$", f"{UPPER}{DIGITS}"),
    ("lower case and digits", "^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+=*$", f"{LOWER}{DIGITS}"),
    ("base64", "^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/]+=*$", f"{UPPER}{LOWER}{DIGITS}+/"),
    ("url base64", "^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_-]+=*$", f"{UPPER}{LOWER}{DIGITS}-_"),
)
# Levels that a token's p-value may have to exceed, and the share of accepted tokens that may be no secret.
LEVELS = (0.001, 0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)
FALSE_DISCOVERIES = 0.05
# Classes with fewer distinct tokens above the lowest level share one estimate. From 1000 random tokens, 99 % are accepted on average.
LEAST_TOKENS = 1000
LENGTH_CLASSES = 16
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _add(x: Column, y: Column) -> Column:
    return x + y


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Each leftmost match with its place: start, end, whole and the group's text. ``text`` must be a plain column or bound."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found

    kind = "array<struct<start:int,end:int,value:string>>"

    def placed(parts: Column) -> Column:
        def following(state: Column, m: Column) -> Column:
            # Between and before the matches stands what splitting at them leaves.
            start = state["at"] + m["gaps"]
            own = F.struct(start.alias("start"), (start + m["sizes"]).alias("end"), m["values"].alias("value"))
            return F.struct(own["end"].alias("at"), F.concat(state["out"], F.array(own)).alias("out"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out"))
        matches = F.slice(F.arrays_zip(parts["gaps"], parts["sizes"], parts["values"]), 1, F.size(parts["sizes"]))
        return F.aggregate(matches, first, following, lambda state: state["out"])

    parts = F.struct(
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"), F.transform(found, F.length).alias("sizes"), values.alias("values")
    )
    return F.when(text.rlike(pattern), let(parts, placed)).otherwise(F.array().cast(kind))


def _known(text: Column, rank: int) -> Column:
    kind, pattern, group, least = KNOWN_FORMS[rank]
    long_enough = F.filter(_matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return _as_spans(long_enough, rank, kind)


def _as_spans(matches: Column, rank: int, kind: str) -> Column:
    return F.transform(
        matches, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    ).cast(SPANS)


def known_spans(text: Column) -> Column:
    """Secrets of known form in ``text``, by start and then kind; start and end (exclusive) count code points."""
    return F.array_sort(F.concat(*(_known(text, rank) for rank in range(len(KNOWN_FORMS)))))


def randomness(token: Column, alphabet: Column) -> Column:
    """The p-value of ``token`` as a uniform random string over ``alphabet``: three times the least of three tests' values."""

    def uneven(v: Column, n: Column, k: Column) -> Column:
        squares = F.aggregate(F.transform(F.sequence(F.lit(0), k - 1), lambda c: F.pow(F.size(F.filter(v, lambda x: x == c)), F.lit(2.0))), F.lit(0.0), _add)
        return (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    def over_neighbours(v: Column, value: Callable[[Column, Column], Column], start: float) -> Column:
        """``start`` and the sum of ``value`` over neighbouring letters."""
        return F.aggregate(F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v)), value), F.lit(start), _add)

    def runs(v: Column, n: Column) -> Column:
        turns = over_neighbours(v, lambda a, b: ((a > 0) != (b > 0)).cast("double"), 1.0)
        high = F.size(F.filter(v, lambda x: x > 0)).cast("double")
        return let(
            let(high, lambda h: 2 * h * (n - h)),
            lambda both: F.when(both > n, (turns - 1 - both / n) / F.sqrt(both * (both - n) / (n * n * (n - 1)))).otherwise(99.0),
        )

    def tests(v: Column, n: Column, k: Column) -> Column:
        centred = F.transform(v, lambda x: x - (k - 1) / 2)
        serial = over_neighbours(centred, lambda a, b: a * b, 0.0) / ((k * k - 1) / 12 * F.sqrt(n - 1))
        # One-sided for the letters' counts, two-sided for the others.
        values = F.array(1 - normal_cdf(uneven(v, n, k)), *(2 - 2 * normal_cdf(F.abs(z)) for z in (let(centred, lambda c: runs(c, n)), serial)))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 3 * F.array_min(values)))

    letters = F.split(F.rtrim(token, F.lit("=")), "")
    return let(
        F.transform(letters, lambda c: F.call_function("instr", alphabet, c) - 1),
        lambda v: let(F.size(v).cast("double"), lambda n: let(F.length(alphabet), lambda k: tests(v, n, k))),
    )


def random_tokens(text: Column) -> Column:
    """Long tokens of ``text`` that look encoded: start, end, class (encoding and length), hash and p-value."""

    def encoding(token: Column) -> Column:
        found = F.lit(None).cast("struct<number:int,alphabet:string>")
        for number, (_, pattern, alphabet) in reversed(list(enumerate(ENCODINGS))):
            found = F.when(token.rlike(pattern), F.struct(F.lit(number).alias("number"), F.lit(alphabet).alias("alphabet"))).otherwise(found)
        return found

    def tested(m: Column) -> Column:
        band = F.least(F.floor(F.log2(F.length(m["value"]))), F.lit(LENGTH_CLASSES - 1)).cast("int")
        return let(
            encoding(m["value"]),
            lambda e: F.struct(
                m["start"].alias("start"),
                m["end"].alias("end"),
                (e["number"] * LENGTH_CLASSES + band).alias("class"),
                F.xxhash64(m["value"]).alias("hash"),
                F.when(e.isNotNull(), randomness(m["value"], e["alphabet"])).alias("p"),
            ),
        )

    return F.filter(F.transform(_matches(text, LONG_TOKEN), tested), lambda m: m["p"].isNotNull())


def acceptance_levels(docs: DataFrame) -> dict[int, float]:
    """For each class of tokens in ``docs`` the lowest level at which few accepted tokens are expected not to be random.

    Random tokens spread evenly over the p-values, the others gather near 0.
    So twice the number above a half estimates the random ones, and what a level
    accepts beyond their share is false. Copies of a token count once. Classes
    with too few tokens for an estimate are pooled, with the next larger ones if need be.
    """
    tokens = docs.select(F.explode(random_tokens(F.coalesce("text", F.lit("")))).alias("t")).select("t.class", "t.hash", "t.p").distinct()
    above = [F.count(F.when(F.col("p") > level, 1)).alias(f"above{i}") for i, level in enumerate(LEVELS)]
    # One row for each encoding and length class.
    counts = {row["class"]: row[1:] for row in tokens.groupBy("class").agg(*above).collect()}
    pool = (0,) * len(LEVELS)
    for own in sorted(counts.values()):
        if min(own[0], pool[0]) < LEAST_TOKENS:
            pool = tuple(map(sum, zip(pool, own, strict=True)))
    chosen = {}
    for kind, own in counts.items():
        accepted = own if own[0] >= LEAST_TOKENS else pool
        fits = [
            level
            for level, n in zip(LEVELS, accepted, strict=True)
            if n and n - 2 * accepted[-1] * (1 - level) <= FALSE_DISCOVERIES * n
        ]
        if fits:
            chosen[kind] = fits[0]
    return chosen


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with two more columns: ``known_secrets``, and ``secrets`` with the random strings as well.

    Each is an array of start, rank, end and kind, by start; start and end
    (exclusive) count code points. A null text has none. Every row and column is
    kept, repeated or not; columns of these two names are replaced.
    """
    levels = acceptance_levels(docs)
    text = F.coalesce("text", F.lit(""))
    out = docs.withColumn("known_secrets", known_spans(text))
    if not levels:
        return out.withColumn("secrets", F.col("known_secrets"))

    def accepted(m: Column) -> Column:
        least = F.lit(None).cast("double")
        for kind, value in levels.items():
            least = F.when(m["class"] == kind, value).otherwise(least)
        apart = ~F.exists("known_secrets", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))
        return F.coalesce(m["p"] > least, F.lit(False)) & apart

    more = _as_spans(F.filter(random_tokens(text), accepted), len(KNOWN_FORMS), "random")
    return out.withColumn("secrets", F.array_sort(F.concat("known_secrets", more)))


def hide_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping ones by a single mark. Null texts stay null."""
    text = F.col("text")

    def hide(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        added = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), added.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    hidden = F.aggregate("secrets", start, hide, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    found = find_secrets(docs)
    return found.withColumn("text", F.when(F.size("secrets") > 0, hidden).otherwise(text)).select(*docs.columns)


def scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each known form, a digest of their places, and the places of all secrets."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind, *_ in KNOWN_FORMS), F.sha2(listed("known_secrets"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
