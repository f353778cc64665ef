"""Personal data in texts: fixed patterns, and a classifier trained without hand labels.

Four kinds (email, ip, card, phone) have exact patterns and checks. Looser
patterns propose further spans of the same kinds, such as a card number with a
wrong digit or a phone number without its plus sign. Three labelers vote on every
span: the exact pattern, a gazetteer of words and endings that go with a kind,
and the context in the same sentence. Expectation-maximisation estimates how
reliable each labeler is and how likely each pattern of votes is personal data.
These chances train the final span classifier, a logistic regression on the
span's own shape and surroundings. All work on texts is done by SQL functions;
only counts of vote patterns, whose number is fixed, reach the driver.
"""

from __future__ import annotations

from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.session import run_dir
from barwise.sources.tables import materialize

KINDS = ("email", "ip", "card", "phone")

#: Exact patterns. Possessive repeats and the look-behinds keep long runs linear without changing any match.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser patterns that propose further spans.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z.])[3-6][0-9]{3}(?:[\x20-]?[0-9]{4}){3}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+.(])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
}
#: Words near a span that speak for its kind.
CONTEXT = {
    "ip": r"(?i)\b(?:ip|host|server|address|login|adresse|direcci[óo]n)\b",
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)\b",
}
#: Beginnings and endings of a span that are in use for its kind: common domains, issuer numbers, area codes.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^\(?[2-9][0-8][0-9]",
}
#: Characters around a span in which context counts.
WINDOW = 40
#: kind is the place in KINDS; exact marks spans of the fixed patterns; the rest are the votes and features.
SPAN = "struct<kind:int,start:int,stop:int,exact:boolean,listed:boolean,context:boolean,plain:boolean,alone:boolean>"
FEATURES = ("listed", "context", "plain", "alone")
LABELERS = ("exact", "listed", "context")


def _luhn(number: Column) -> Column:
    """True if the digits of a card number have a right check digit."""
    digits = F.reverse(F.regexp_replace(number, "[ -]", ""))
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(at % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(places, F.lit(0), lambda total, at: total + worth(at)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    """True if an exact match also passes the check of its kind."""
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))

    def part_fits(part: Column) -> Column:
        part = F.regexp_replace(part, "^0+", "")
        return (F.length(part) < 3) | (F.length(part) == 3) & (part <= "255")

    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(found, r"\."), part_fits),
        "card": F.when(digits.between(16, 19), _luhn(found)).otherwise(False),
        "phone": digits.between(8, 15),
    }[kind]


#: Stands before and after each match while a text is cut there; texts have another control character in its place.
MARK, OTHER = "\x01", "\x02"


def _parts(pattern: str, hint: Column) -> Column:
    """The column text cut at the matches of a pattern: each even part is a match, the others lie between them."""
    marked = F.regexp_replace(F.translate("text", MARK, OTHER), F.lit(f"({pattern})"), F.lit(f"{MARK}$1{MARK}"))
    return F.when(hint, F.split(marked, MARK, -1)).otherwise(F.expr("cast(array() as array<string>)"))


def _found(kind: str, parts: str, exact: bool) -> Column:
    """Spans of the matches in a column of `_parts`, in order, with votes and features.

    Places are sums of the lengths of parts, so a text is walked through once.
    """
    begin = F.struct(F.lit(0).alias("next"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))
    numbers = F.when(F.size(parts) > 2, F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2))).otherwise(F.expr("cast(array() as array<int>)"))

    def part(i: Column) -> Column:
        return F.coalesce(F.get(parts, i), F.lit(""))

    def placed(state: Column, i: Column) -> Column:
        value, start = part(i), state["next"] + F.length(part(i - 1))
        stop = start + F.length(value)
        before = F.substring(F.concat(part(i - 2), part(i - 1)), -WINDOW, WINDOW)
        after = F.substring(F.concat(part(i + 1), part(i + 2)), 1, WINDOW)
        span = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), stop.alias("stop"), F.lit(exact).alias("exact"),
            value.rlike(GAZETTEER[kind]).alias("listed") if kind in GAZETTEER else F.lit(False).alias("listed"),
            F.concat(before, F.lit(" "), after).rlike(CONTEXT[kind]).alias("context"),
            (~value.rlike(r"[\s().\[\]-]")).alias("plain"),
            (before.rlike(r"(^|[\s:;,(])$") & after.rlike(r"^([\s.,;:)!?]|$)")).alias("alone"),
        )
        keep = _valid(kind, value) if exact else F.lit(True)
        return F.struct(stop.alias("next"), F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(numbers, begin, placed, lambda state: state["spans"])


def with_candidates(docs: DataFrame) -> DataFrame:
    """`docs` (with a column text) and a column spans: exact ones, and looser ones that touch none of them."""
    text, digit = F.col("text"), F.coalesce(F.col("text").rlike("[0-9]"), F.lit(False))
    hints = {"email": F.coalesce(text.contains("@"), F.lit(False)), "ip": digit, "card": digit, "phone": digit & text.contains("+")}
    bracket = F.coalesce(text.contains("at]") | text.contains("at)"), F.lit(False))
    patterns = {(kind, True): (EXACT[kind], hints[kind]) for kind in KINDS}
    patterns |= {(kind, False): (pattern, bracket if kind == "email" else digit) for kind, pattern in LOOSE.items()}
    names = {key: f"_parts_{key[0]}_{key[1]}" for key in patterns}
    cut = docs.withColumns({names[key]: _parts(*one) for key, one in patterns.items()})
    found = {key: _found(key[0], name, key[1]) for key, name in names.items()}
    loose = cut.withColumns({name: F.concat(*[x for key, x in found.items() if key[1] == exact]) for name, exact in (("spans", True), ("_loose", False))})
    loose = loose.drop(*names.values())
    apart = F.filter("_loose", lambda new: ~F.exists("spans", lambda old: (old["start"] < new["stop"]) & (new["start"] < old["stop"])))
    return loose.withColumn("spans", F.array_sort(F.concat("spans", apart))).drop("_loose")


def vote_reliability(counts: dict[tuple[bool, ...], int], rounds: int = 100) -> dict[tuple[bool, ...], float]:
    """The chance that spans with each pattern of votes are personal data, by expectation-maximisation.

    Labelers are taken to err independently; each starts as right four times in
    five. One imagined right and wrong vote of each keeps chances off 0 and 1.
    """
    size, prior = len(LABELERS), 0.5
    hit, false = [0.8] * size, [0.2] * size
    chance: dict[tuple[bool, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = prior, 1 - prior
            for vote, h, f in zip(votes, hit, false, strict=True):
                yes, no = yes * (h if vote else 1 - h), no * (f if vote else 1 - f)
            chance[votes] = yes / (yes + no)
        real, other = sum(n * chance[v] for v, n in counts.items()), sum(n * (1 - chance[v]) for v, n in counts.items())
        prior = (real + 1) / (real + other + 2)
        hit = [(sum(n * chance[v] for v, n in counts.items() if v[i]) + 0.8) / (real + 1) for i in range(size)]
        false = [(sum(n * (1 - chance[v]) for v, n in counts.items() if v[i]) + 0.2) / (other + 1) for i in range(size)]
    return chance


def fit_span_classifier(candidates: DataFrame, steps: int = 2000, rate: float = 0.5) -> list[float]:
    """Weights of a logistic regression on FEATURES, kinds and a constant, learned from the labelers' votes.

    `candidates` has the column spans. Only the counts of vote and feature
    patterns, at most a few hundred, are collected.
    """
    spans = candidates.select(F.explode("spans").alias("s"))
    names = list(dict.fromkeys(["kind", *LABELERS, *FEATURES]))
    rows = spans.groupBy(*[F.col(f"s.{name}").alias(name) for name in names]).agg(F.count(F.lit(1)).alias("n")).collect()
    rows = sorted(rows, key=lambda row: tuple(row))
    counts: dict[tuple[bool, ...], int] = {}
    for row in rows:
        votes = tuple(row[name] for name in LABELERS)
        counts[votes] = counts.get(votes, 0) + row["n"]
    chance = vote_reliability(counts) if counts else {}
    inputs = [[*(float(row[f]) for f in FEATURES), *(float(row["kind"] == k) for k in range(len(KINDS))), 1.0] for row in rows]
    targets, total = [chance[tuple(row[name] for name in LABELERS)] for row in rows], sum(counts.values())
    weights = [0.0] * (len(FEATURES) + len(KINDS) + 1)
    for _ in range(steps if rows else 0):
        slope = [0.001 * w for w in weights]
        for x, target, row in zip(inputs, targets, rows, strict=True):
            error = 1 / (1 + exp(-sum(w * v for w, v in zip(weights, x, strict=True)))) - target
            slope = [s + error * v * row["n"] / total for s, v in zip(slope, x, strict=True)]
        weights = [w - rate * s for w, s in zip(weights, slope, strict=True)]
    return weights


def accepted_spans(weights: list[float], least: float = 0.5) -> Column:
    """The exact spans of the column spans, and those others that the classifier finds likelier than `least`."""

    def likely(span: Column) -> Column:
        score = F.lit(weights[-1])
        for name, weight in zip(FEATURES, weights, strict=False):
            score += span[name].cast("int") * F.lit(weight)
        for kind, weight in enumerate(weights[len(FEATURES) : -1]):
            score += F.when(span["kind"] == kind, F.lit(weight)).otherwise(0.0)
        return span["exact"] | (score > log(least / (1 - least)))

    return F.filter("spans", likely)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans, all accepted spans by kind and start, for every row of `docs`.

    start and stop count code points, stop exclusive. Null and empty texts have
    none; repeated rows are treated alike.
    """
    folder = run_dir(docs.sparkSession, "personal-data")
    candidates = materialize(with_candidates(docs.select("doc_id", "text")).select("doc_id", "spans"), f"{folder}/candidates")
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    return candidates.select("doc_id", F.coalesce(accepted_spans(fit_span_classifier(candidates)), none).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with every accepted span of text replaced by its kind in square brackets; other columns stay.

    Spans that overlap are replaced once, by the kind of the first. Null texts stay null.
    """
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text")
    found = materialize(with_candidates(whole), f"{run_dir(docs.sparkSession, 'personal-data')}/candidates")
    found = found.withColumn("spans", accepted_spans(fit_span_classifier(found)))
    marks = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    begin = F.struct(F.lit(1).alias("next"), F.lit("").alias("out"))

    def replaced(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["next"], span["start"] + 1 - state["next"])
        out = F.concat(state["out"], gap, F.element_at(marks, span["kind"] + 1))
        inside = span["start"] + 1 < state["next"]
        return F.struct(F.greatest(state["next"], span["stop"] + 1).alias("next"), F.when(inside, state["out"]).otherwise(out).alias("out"))

    by_start = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["stop"] - a["stop"]))
    rest = F.aggregate(by_start, begin, replaced, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["next"], F.length("text"))))
    cleaned = F.when(F.size("spans") > 0, rest).otherwise(F.col("text"))
    return found.select(*[cleaned.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
