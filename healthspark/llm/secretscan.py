"""Find secrets in texts: assignments, access keys, hexadecimal keys and random strings.

The first three kinds are patterns.  Random strings are found with two character
Markov models, one of random strings and one of ordinary identifiers: a long token
is a secret if the first explains it better by a clear log-likelihood ratio.  Both
are learned from labelled samples.  Everything is a Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.sources.tables import read_table

#: Kinds of spans in their order; those before the last are patterns.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
#: Tokens that the Markov models judge: long enough to tell the two apart.
LONG_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Log-likelihood ratio from which a token counts as random: odds of about 3000 to 1.
RANDOM_RATIO = 8.0

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

SPAN = "array<struct<start:int,kind:int,end:int>>"
MASK = "[secret]"
#: Items of an array that a running fold takes together.
BLOCK = 100

VERBS = "get set load save read write find create update delete parse build check send fetch make open close count sort"
NOUNS = (
    "user account value file path index record table column document message request response session number "
    "name address customer order payment report result status version configuration directory connection"
)


def labelled_strings(spark: SparkSession) -> DataFrame:
    """Samples ``text, random``: digests in several notations, and composed identifiers."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    codes = spark.range(1500).select(
        F.explode(
            F.array(
                F.substring(digest, 1, 40),
                F.regexp_replace(F.base64(F.unhex(digest)), "=", ""),
                F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")),
            )
        ).alias("text"),
        F.lit(True).alias("random"),
    )
    words = spark.range(1).select(
        F.explode(F.split(F.lit(VERBS), " ")).alias("verb"), F.split(F.lit(NOUNS), " ").alias("nouns")
    )
    pairs = words.select("verb", F.explode("nouns").alias("noun"), "nouns").select(
        "verb", "noun", F.element_at("nouns", F.length("verb") + F.length("noun")).alias("other")
    )
    names = pairs.select(
        F.explode(
            F.array(
                F.concat_ws("_", "verb", "noun", "other"),
                F.concat_ws("-", "noun", "other", "verb"),
                F.concat_ws("/", "other", "noun", "verb"),
                F.concat("verb", F.initcap("noun"), F.initcap("other")),
                F.upper(F.concat_ws("_", "noun", "other")),
                F.concat("noun", "other", "verb"),
            )
        ).alias("text"),
        F.lit(False).alias("random"),
    )
    return codes.unionByName(names)


def transition_ratios(labelled: DataFrame) -> list[float]:
    """Log ratio of every character pair's chance in random and in ordinary strings.

    The result has an entry for each pair of alphabet positions; position 0 stands
    for any other character.
    """
    size = len(ALPHABET) + 1
    place = lambda at: F.instr(F.lit(ALPHABET), F.substring("text", at, 1))
    pairs = (
        labelled.where("length(text) > 1")
        .select("random", "text", F.explode(F.sequence(F.lit(1), F.length("text") - 1)).alias("at"))
        .select("random", (place(F.col("at")) * size + place(F.col("at") + 1)).alias("pair"))
        .groupBy("random", "pair").count()
    )
    counts = {(row.random, row.pair): row["count"] for row in pairs.collect()}
    # Half of each chance comes from the kinds of characters alone, so that words of
    # languages outside the samples still look like words.
    kinds = ["other", *("upper" if c.isupper() else "lower" if c.islower() else "digit" if c.isdigit() else "sign" for c in ALPHABET)]
    chances = {}
    for random in (True, False):
        by_kind = {(a, b): 0.5 for a in kinds for b in kinds}
        for (label, pair), n in counts.items():
            if label == random:
                by_kind[kinds[pair // size], kinds[pair % size]] += n
        for first in range(size):
            seen = [counts.get((random, first * size + second), 0) for second in range(size)]
            of_kind = [by_kind[kinds[first], k] / kinds.count(k) for k in kinds]
            chances[random, first] = [
                0.5 * n / max(sum(seen), 1) + 0.5 * k / sum(of_kind) for n, k in zip(seen, of_kind)
            ]
    return [math.log(r / o) for f in range(size) for r, o in zip(chances[True, f], chances[False, f])]


def _states(items: Column, advance: Callable[[Column, Column], Column]) -> Column:
    """The state of a running fold before each item of an array; states are integers, from 0.

    Appending to an array copies it, so states are gathered in blocks: the time stays in
    proportion to the number of items, even for hundreds of thousands.
    """
    empty = F.array().cast("array<int>")

    def block(done: Column, number: Column) -> Column:
        return F.aggregate(
            F.slice(items, number * BLOCK + 1, F.lit(BLOCK)),
            F.struct(done["state"].alias("state"), empty.alias("states")),
            lambda seen, item: F.struct(
                advance(seen["state"], item).alias("state"), F.array_append(seen["states"], seen["state"]).alias("states")
            ),
            lambda seen: F.struct(
                seen["state"].alias("state"), F.array_append(done["blocks"], seen["states"]).alias("blocks")
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")),
        F.struct(F.lit(0).alias("state"), F.array().cast("array<array<int>>").alias("blocks")),
        block,
        lambda done: F.flatten(done["blocks"]),
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, pattern: str, kind: str, keep: Column | None = None) -> Column:
    """Code-point spans of a pattern's matches, from the pieces between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    flags = keep if keep is not None else F.transform(matches, lambda _: F.lit(True))
    # The piece after the last match has no match of its own.
    items = F.transform(
        F.filter(
            F.arrays_zip(F.split(text, pattern, -1).alias("piece"), matches.alias("match"), flags.alias("keep")),
            lambda item: item["match"].isNotNull(),
        ),
        lambda item: F.struct(
            F.length(item["piece"]).alias("gap"), F.length(item["match"]).alias("size"), item["keep"].alias("keep")
        ),
    )

    def placed(items: Column) -> Column:
        ends = _states(items, lambda at, item: at + item["gap"] + item["size"])
        kept = F.filter(F.arrays_zip(items.alias("item"), ends.alias("at")), lambda both: both["item"]["keep"])
        begin = lambda both: both["at"] + both["item"]["gap"]
        return F.transform(
            kept,
            lambda both: F.struct(
                begin(both).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                (begin(both) + both["item"]["size"]).alias("end"),
            ),
        )

    return F.when(text.rlike(pattern), _with(items, placed)).otherwise(F.array()).cast(SPAN)


def _without_overlaps(base: Column, random: Column) -> Column:
    """All spans in order, but for random strings that overlap a span of another kind.

    Random strings don't overlap each other.  In order, one overlaps a span before it if
    any of these ends after its start, and one behind it only if the very next does.
    """
    is_random = lambda span: span["kind"] == KINDS.index("random")

    def free(spans: Column) -> Column:
        reached = _states(spans, lambda end, span: F.when(is_random(span), end).otherwise(F.greatest(end, span["end"])))
        following = F.slice(spans, F.lit(2), F.size(spans))
        both = F.arrays_zip(spans.alias("span"), reached.alias("reached"), following.alias("next"))
        apart = lambda b: (b["reached"] <= b["span"]["start"]) & (
            b["next"].isNull() | (b["next"]["start"] >= b["span"]["end"])
        )
        return F.transform(F.filter(both, lambda b: ~is_random(b["span"]) | apart(b)), lambda b: b["span"])

    return F.when(F.size(random) == 0, base).otherwise(_with(F.array_sort(F.concat(base, random)), free))


def _randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token: random string against ordinary identifier."""
    size = len(ALPHABET) + 1
    # The first character follows none; its row of zeros comes last.
    weights = F.lit(np.array([*ratios, *[0.0] * size]))
    place = lambda character: F.instr(F.lit(ALPHABET), character)
    return F.aggregate(
        F.split(token, ""),
        F.struct(F.lit(size).alias("last"), F.lit(0.0).alias("total")),
        lambda seen, character: F.struct(
            place(character).alias("last"), (seen["total"] + weights[seen["last"] * size + place(character)]).alias("total")
        ),
        lambda seen: seen["total"],
    )


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``base_spans`` and ``secret_spans`` to every row, from the whole ``text``.

    Spans are ``(start, kind, end)`` in code points, end exclusive, sorted; ``kind``
    is a position in ``KINDS``.  ``base_spans`` holds what the patterns find, and
    ``secret_spans`` also the random strings that overlap none of these.  A null or
    empty text has no spans.  Other columns are kept, but for earlier ones with
    these two names.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))
    tokens = F.regexp_extract_all(text, F.lit(LONG_TOKEN), F.lit(0))
    random = _spans(text, LONG_TOKEN, "random", F.transform(tokens, lambda t: _randomness(t, ratios) >= RANDOM_RATIO))
    base = F.concat(
        _spans(text, ASSIGNMENT, "assign", F.transform(values, lambda v: F.length(v) >= ASSIGNED_LENGTH)),
        _spans(text, ACCESS_KEY, "access"),
        _spans(text, HEX_KEY, "hex"),
    )
    return documents.withColumn("base_spans", F.array_sort(base)).withColumn(
        "secret_spans", _without_overlaps(F.col("base_spans"), random)
    )


def mask_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """Replace every secret in ``text`` by ``[secret]``; rows, columns and other texts stay.

    Of spans that overlap, each later one that starts inside an earlier one only lengthens
    what is cut out.
    """
    found = find_secrets(documents.select(F.struct("*").alias("row"), "text"), ratios)

    def masked(characters: Column) -> Column:
        def pieces(spans: Column) -> Column:
            reached = _states(spans, lambda at, span: F.greatest(at, span["end"]))
            part = lambda both: F.when(
                both["span"]["start"] >= both["at"],
                F.concat(
                    F.array_join(F.slice(characters, both["at"] + 1, both["span"]["start"] - both["at"]), ""), F.lit(MASK)
                ),
            ).otherwise("")
            return F.array_join(F.transform(F.arrays_zip(spans.alias("span"), reached.alias("at")), part), "")

        end = F.array_max(F.transform("secret_spans", lambda span: span["end"]))
        rest = F.array_join(F.slice(characters, end + 1, F.size(characters)), "")
        return F.concat(pieces(F.col("secret_spans")), rest)

    text = F.when(F.size("secret_spans") > 0, _with(F.split("text", ""), masked)).otherwise(F.col("text"))
    found = found.select("row", text.alias("masked"))
    return found.select([F.col("masked" if name == "text" else f"row.`{name}`").alias(name) for name in documents.columns])


def _listed(spans: str) -> Column:
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every row of ``documents``."""
    found = find_secrets(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), transition_ratios(labelled_strings(spark))
    )
    kinds = F.transform("base_spans", lambda span: span["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{KINDS[kind]}") for kind in range(3)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("secret_spans").alias("spans")
    )
