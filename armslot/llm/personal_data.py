"""Personal data by weak supervision.

Exact patterns find e-mail and IP addresses, payment cards and international
phone numbers; these spans always stand.  Credentials and local phone numbers
have no exact pattern, so broader patterns propose candidates and three
labelers (the value's form, a gazetteer of known beginnings, the words before
it) vote on each.  Expectation-maximisation estimates from all votes how
reliable every labeler is, and the resulting probabilities train the classifier
that decides on each candidate.

Votes are counted over the whole corpus, but a candidate's votes and features
take few values: at most ``MOST_PATTERNS`` counted rows reach the program that
fits the model.  Everything else is column expressions on single rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.llm.columns import documents, let

# The patterns start only where a run of their characters does, or where the
# last match ended, and never give back characters: same matches, linear time.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

SECRET = r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
LOCAL_PHONE = r"(?<![0-9+().-])(?<![0-9+)]\x20)\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9.-])"

SPAN = "struct<start:int,end:int,value:string,before:string>"
CONTEXT_CHARS = 32


def find_spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern, leftmost first, without overlap.

    Each has start and end in code points (end exclusive), its value and up to
    32 characters before it.
    """

    def placed(values: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            start = state["at"] + F.length(x["gap"])
            end = start + F.length(x["value"])
            before = F.substring(x["gap"], -CONTEXT_CHARS, CONTEXT_CHARS)
            span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        gaps = F.split(text, pattern, -1)
        pairs = let(gaps, lambda g: F.transform(values, lambda v, i: F.struct(F.get(g, i).alias("gap"), v.alias("value"))))
        none = F.array().cast(f"array<{SPAN}>")
        found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
        return F.when(F.size(values) > 0, found).otherwise(none)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def added(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), added) % 10 == 0


def _valid_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")


def _valid_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)


# Exact kinds in the order in which spans are listed: pattern, a character that
# every match has, and the test that a match must pass.
EXACT: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (EMAIL, "@", lambda value: F.lit(True)),
    "ip": (IP, ".", _valid_ip),
    "card": (CARD, "", _valid_card),
    "phone": (PHONE, "+", lambda value: F.length(_digits(value)).between(9, 15)),
}


@dataclass(frozen=True)
class Candidates:
    """A kind without an exact pattern, and what its labelers look for.

    Each labeler votes 1 on its first pattern, -1 on its second, else 0: ``form``
    on the value, ``known`` on the value's beginning, ``cue`` on the text before.
    """

    pattern: str
    form: tuple[str, str]
    known: tuple[str, str]
    cue: tuple[str, str]


CANDIDATES = {
    "secret": Candidates(
        SECRET,
        form=(r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$|[0-9].*[0-9].*[0-9].*[A-Z].*[a-z]", r"^[A-Za-z]+[-_/]?[0-9]{1,4}$|/.*/"),
        known=(r"^(?:sk-|pk-|ghp_|gho_|AKIA|AIza|xox[a-z]-|eyJ)", r"^(?i:example|test|sample|dummy|x{4,}|www|isbn)"),
        cue=(
            r"(?i)(?:token|key|secret|password|passwd|pwd|bearer|credential)s?[^A-Za-z0-9]{0,6}$",
            r"(?i)(?:commit|sha[0-9-]*|md5|checksum|hash|digest|uuid|revision)[^A-Za-z0-9]{0,6}$",
        ),
    ),
    "local_phone": Candidates(
        LOCAL_PHONE,
        form=(r"^\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}$", r"^(?:19|20)[0-9]{2}[^0-9]|^[0-9]{5}"),
        known=(r"^\(?(?:800|833|844|855|866|877|888)[^0-9]", r"^\(?(?:000|123|999)[^0-9]"),
        cue=(
            r"(?i)(?:tel|phone|call|mobile|cell|fax|telefon|handy|téléphone|teléfono)[^0-9]{0,12}$",
            r"(?i)(?:isbn|order|invoice|page|no|nr|art|version)[^A-Za-z0-9]{0,4}$",
        ),
    ),
}
LABELERS = ("form", "known", "cue")
FEATURES = (*LABELERS, "long", "assigned")
# Kinds, votes of three labelers, two yes-or-no features.
MOST_PATTERNS = len(CANDIDATES) * 3**3 * 2**2


def _features(kind: str, span: Column) -> dict[str, Column]:
    rules = CANDIDATES[kind]

    def vote(value: Column, patterns: tuple[str, str]) -> Column:
        return F.when(value.rlike(patterns[0]), 1).when(value.rlike(patterns[1]), -1).otherwise(0)

    return {
        "form": vote(span["value"], rules.form),
        "known": vote(span["value"], rules.known),
        "cue": vote(span["before"], rules.cue),
        "long": (F.length(span["value"]) >= 24).cast("int"),
        "assigned": span["before"].rlike(r"[=:]\s*[\"']?$").cast("int"),
    }


def _posteriors(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that candidates of each pattern are real, by EM over votes.

    ``patterns`` holds features and counts.  Every labeler has its own chance of
    each vote for real and for false candidates; one imagined candidate for each
    starting chance keeps estimates away from 0 and 1.
    """
    start = {1: {1: 0.6, 0: 0.35, -1: 0.05}, 0: {1: 0.05, 0: 0.35, -1: 0.6}}
    chance = {(k, real): dict(start[real]) for k in range(len(LABELERS)) for real in (0, 1)}
    prior, found = 0.5, [0.5] * len(patterns)
    for _ in range(rounds):
        for i, (features, _count) in enumerate(patterns):
            odds = {1: prior, 0: 1 - prior}
            for k in range(len(LABELERS)):
                odds = {real: odds[real] * chance[k, real][features[k]] for real in odds}
            found[i] = odds[1] / (odds[1] + odds[0])
        total = sum(count for _, count in patterns)
        prior = (1 + sum(p * count for p, (_, count) in zip(found, patterns))) / (2 + total)
        for (k, real), table in chance.items():
            weights = dict(start[real])
            for p, (features, count) in zip(found, patterns):
                weights[features[k]] += count * (p if real else 1 - p)
            total_weight = sum(weights.values())
            chance[k, real] = {vote: weight / total_weight for vote, weight in weights.items()}
    return found


def _fit(patterns: list[tuple[tuple[int, ...], int]], labels: list[float], rounds: int = 300) -> list[float]:
    """Logistic regression on soft labels: an intercept and one weight per feature."""
    weights = [0.0] + [1.0] * len(LABELERS) + [0.0] * (len(FEATURES) - len(LABELERS))
    total = sum(count for _, count in patterns)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for (features, count), label in zip(patterns, labels):
            row = (1, *features)
            score = sum(w * x for w, x in zip(weights, row))
            error = (1 / (1 + math.exp(-max(-30.0, min(30.0, score)))) - label) * count / total
            slope = [s + error * x for s, x in zip(slope, row)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def train(docs: DataFrame) -> dict[str, list[float]]:
    """Classifier weights of each candidate kind, from all texts of ``docs``.

    A kind without candidates gets the plain sum of votes.
    """
    counted = []
    for kind, rules in CANDIDATES.items():
        found = docs.select(F.explode(find_spans(F.coalesce("text", F.lit("")), rules.pattern)).alias("span"))
        features = _features(kind, F.col("span"))
        counted.append(found.select(F.lit(kind).alias("kind"), *[c.alias(name) for name, c in features.items()]))
    votes = counted[0]
    for more in counted[1:]:
        votes = votes.union(more)
    rows = votes.groupBy("kind", *FEATURES).count().orderBy("kind", *FEATURES).limit(MOST_PATTERNS).collect()
    weights = {}
    for kind in CANDIDATES:
        patterns = [(tuple(row[f] for f in FEATURES), row["count"]) for row in rows if row["kind"] == kind]
        weights[kind] = _fit(patterns, _posteriors(patterns)) if patterns else [0.0, 1.0, 1.0, 1.0, 0.0, 0.0]
    return weights


def exact_spans(text: Column) -> Column:
    """Struct with one array of spans for each exact kind."""
    fields = []
    for kind, (pattern, needed, valid) in EXACT.items():
        found = F.filter(find_spans(text, pattern), lambda span: valid(span["value"]))
        if needed:
            found = F.when(text.contains(needed), found).otherwise(F.array().cast(f"array<{SPAN}>"))
        fields.append(found.alias(kind))
    return F.struct(*fields)


def _accepted(kind: str, weights: list[float], text: Column, exact: Column) -> Column:
    def real(span: Column) -> Column:
        score = F.lit(weights[0])
        for weight, value in zip(weights[1:], _features(kind, span).values()):
            score = score + weight * value
        return score > 0

    def apart(span: Column) -> Column:
        return ~F.exists(exact, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))

    return F.filter(F.filter(find_spans(text, CANDIDATES[kind].pattern), real), apart)


def personal_spans(text: Column, weights: dict[str, list[float]]) -> Column:
    """Struct with one array of spans for each kind, exact kinds first.

    A null text counts as empty.  Accepted candidates never overlap exact spans.
    """

    def with_accepted(exact: Column) -> Column:
        every = F.flatten(F.array(*[exact[kind] for kind in EXACT]))
        more = [
            let(every, lambda spans: _accepted(kind, weights[kind], text, spans)).alias(kind)
            for kind in CANDIDATES
        ]
        return F.struct(*[exact[kind].alias(kind) for kind in EXACT], *more)

    text = F.coalesce(text, F.lit(""))
    return let(exact_spans(text), with_accepted)


def masked(text: Column, weights: dict[str, list[float]]) -> Column:
    """The text with each span replaced by its kind, as in ``[EMAIL]``.

    Where spans overlap, the one that starts first is replaced as a whole.
    """

    def replace(spans: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
            parts = F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
            replaced = F.struct(span["end"].alias("at"), parts.alias("parts"))
            return F.when(span["start"] >= state["at"], replaced).otherwise(state)

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        rest = lambda state: F.concat(
            F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))
        )
        return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)

    def listed(found: Column) -> Column:
        kinds = [
            F.transform(
                found[kind],
                lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind")),
            )
            for kind in (*EXACT, *CANDIDATES)
        ]
        return let(F.sort_array(F.flatten(F.array(*kinds))), replace)

    return let(personal_spans(text, weights), listed)


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts stay null."""
    return docs.withColumn("text", masked(F.col("text"), train(docs)))


def _written(found: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    parts = [
        F.transform(found[kind], lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))
        for kind in kinds
    ]
    return F.array_join(F.flatten(F.array(*parts)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: exact spans counted and digested, and all
    spans listed."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", personal_spans(F.col("text"), train(docs)).alias("found"))
    return found.select(
        "doc_id",
        *[F.size(f"found.{kind}").cast("long").alias(f"n_{kind}") for kind in EXACT],
        F.sha2(_written(F.col("found"), list(EXACT)), 256).alias("base_sha256"),
        _written(F.col("found"), [*EXACT, *CANDIDATES]).alias("spans"),
    )
