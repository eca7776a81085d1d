"""Personal data in texts, found by rules and by weakly supervised spans.

Fixed patterns with their checks find e-mail addresses, IP addresses, card and
phone numbers. Access credentials have no fixed form, so several labelers vote on
every candidate string: its shape, a gazetteer of key prefixes, the words before
it and signs against. Expectation-maximisation weighs the labelers by how they
agree, without labels, and its posteriors train a classifier over span features
that takes the final decision. All work on texts is in DataFrame operations; the
driver sees vote patterns and feature counts, whose number is fixed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxedges.session import Workspace

#: Kind to pattern. Possessive repeats and the look-behinds leave the matches as they are and keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "secret"]
#: Strings that could be a credential: at least twelve key characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"
#: Public prefixes of cloud, code host and chat access keys.
KEY_PREFIXES = ["AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "xoxb-", "xoxp-"]
KEY_WORDS = r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential)s?[\"'\x20]*[:=][\"'\x20]*$"

#: Items of an array that are folded together.
STRETCH = 256
#: The largest share of spans for which a labeler may be assumed to speak up wrongly.
MOST_WRONG = 0.1


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_stretches(items: Column) -> Column:
    """An array's items in arrays of STRETCH. Growing an array item by item copies it each time, so it is kept short."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / STRETCH).cast("int")),
                       lambda i: F.slice(items, i * STRETCH + 1, F.lit(STRETCH)))


def spans_of(text: Column, pattern: str) -> Column:
    """Array of (start, end, match) of the pattern's matches, leftmost first, in code points."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def step(so_far, pair):
        begin = so_far["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), pair["match"].alias("match")))).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)),
                       lambda m, g: F.struct(m.alias("match"), g.alias("gap")))

    def located(stretches):
        """Where each stretch of matches begins, then the matches within it."""
        lengths = F.transform(stretches, lambda s: F.aggregate(s, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["match"])))
        begins = F.aggregate(lengths, F.array(F.lit(0)), lambda b, n: F.concat(b, F.array(F.element_at(b, -1) + n)))
        return _let(begins, lambda b: F.flatten(F.transform(stretches, lambda s, i: F.aggregate(
            s, F.struct(F.get(b, i).alias("at"), none.alias("spans")), step, lambda x: x["spans"]))))

    return F.when(F.size(found) > 0, _let(pairs, lambda p: _let(_in_stretches(p), located))).otherwise(F.when(text.isNotNull(), none))


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        value = F.transform(F.sequence(F.lit(1), F.length(digits)),
                            lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2))
        luhn = F.aggregate(value, F.lit(0), lambda s, x: s + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0
        return F.when(F.length(digits).between(16, 19), luhn).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def with_rule_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, an array of (kind, start, end) in the order of PATTERNS, then by start."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    needs = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    digit = F.coalesce(F.col("text").rlike("[0-9]"), F.lit(False))
    out = docs.withColumn("has_digit", digit)
    for kind, pattern in PATTERNS.items():
        spans = F.transform(F.filter(spans_of(F.col("text"), pattern), lambda s: _valid(kind, s["match"])),
                            lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        out = out.withColumn(f"{kind}_spans", F.when(needs.get(kind, F.col("has_digit")), spans).otherwise(none))
    return out.withColumn("spans", F.concat(*[F.coalesce(f"{kind}_spans", none) for kind in PATTERNS])).drop(
        *[f"{kind}_spans" for kind in PATTERNS])


def with_candidates(docs: DataFrame) -> DataFrame:
    """``with_rule_spans`` rows plus ``candidates``: (start, end, votes, features) of possible credentials."""
    def describe(s):
        match, before = s["match"], F.substring(F.col("text"), F.greatest(s["start"] - 23, F.lit(1)),
                                                F.least(s["start"], F.lit(24)))
        digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
        share = F.floor(4 * digits / F.length(match)).cast("string")
        case = (F.when(match.rlike("[a-z]"), "a").otherwise(""), F.when(match.rlike("[A-Z]"), "A").otherwise(""),
                F.when(match.rlike("[_/+-]"), "-").otherwise(""))
        votes = [
            F.when(match.rlike("^(?:[0-9a-f]{16,128}|[0-9A-Z]{16,128}|[0-9A-Za-z_-]{24,128})$") & match.rlike("[A-Za-z]"), "1").otherwise("0"),
            F.when(match.rlike("^(?:" + "|".join(KEY_PREFIXES) + ")"), "1").otherwise("0"),
            F.when(before.rlike(KEY_WORDS), "1").otherwise("0"),
            F.when(match.rlike("^[0-9/+-]+$"), "1").otherwise("0"),
            F.when(match.rlike("^[A-Za-z]+[_/+-]?[0-9]{1,4}$") | match.rlike("[/-][A-Za-z]+[/-]"), "1").otherwise("0")]
        features = [F.concat(F.lit("length "), F.least(F.length(match) / 4, F.lit(10)).cast("int").cast("string")),
                    F.concat(F.lit("digits "), share), F.concat(F.lit("characters "), *case),
                    F.concat(F.lit("before "), F.regexp_replace(F.substring(before, -1, 1), r"[^=:\"'\x20]", "."))]
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(*votes).alias("votes"),
                        F.concat(F.array(*features), F.transform(F.array(*votes), lambda v, i: F.concat(
                            F.lit("labeler "), i.cast("string"), F.lit(" "), v))).alias("features"))

    free = F.filter(spans_of(F.col("text"), CANDIDATE), lambda s: ~F.exists(
        "spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return with_rule_spans(docs).withColumn("candidates", F.when(F.col("has_digit"), F.transform(free, describe)))


@dataclass
class SpanClassifier:
    """Log-odds per feature value; a span is a credential if prior and its features sum to more than zero."""

    prior: float
    weights: dict[str, float]
    reliability: list[tuple[float, float]]

    def accepts(self, features: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        table = F.create_map(*[F.lit(x) for pair in self.weights.items() for x in pair])
        return F.aggregate(features, F.lit(self.prior), lambda s, f: s + F.coalesce(table[f], F.lit(0.0))) > 0


def estimate_reliability(patterns: dict[str, int], labelers_for: int = 3,
                         rounds: int = 50) -> tuple[dict[str, float], list[tuple[float, float]]]:
    """Posterior of each vote pattern and each labeler's vote rates (if true, if not), by expectation-maximisation.

    The first ``labelers_for`` votes speak for a span, the others against it. They
    set the start; the rates are then those that explain best how votes coincide.
    A labeler is taken to speak up wrongly for at most MOST_WRONG of the spans, else
    two kinds of credentials could pass for the two classes.
    """
    posterior = {p: 0.5 + 0.4 * max(-1, min(1, p[:labelers_for].count("1") - p[labelers_for:].count("1") - 0.5))
                 for p in patterns}
    total, rates = sum(patterns.values()), []
    for _ in range(rounds):
        mass = sum(n * posterior[p] for p, n in patterns.items())
        # One imagined vote each way keeps every rate away from 0 and 1.
        rates = [((1 + sum(n * posterior[p] for p, n in patterns.items() if p[k] == "1")) / (2 + mass),
                  (1 + sum(n * (1 - posterior[p]) for p, n in patterns.items() if p[k] == "1")) / (2 + total - mass))
                 for k in range(len(next(iter(patterns), "")))]
        rates = [(a, min(b, MOST_WRONG)) if k < labelers_for else (min(a, MOST_WRONG), b)
                 for k, (a, b) in enumerate(rates)]
        prior = (1 + mass) / (2 + total)
        for p in patterns:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(a / b) if v == "1" else math.log((1 - a) / (1 - b)) for v, (a, b) in zip(p, rates))
            posterior[p] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return posterior, rates


def train(candidates: DataFrame) -> SpanClassifier:
    """Learn from all candidates of a table (column ``candidates`` of ``with_candidates``); no labels are used."""
    kinds = (candidates.select(F.explode("candidates").alias("c"))
             .groupBy("c.votes", "c.features").agg(F.count("*").alias("n")).collect())
    patterns: dict[str, int] = {}
    for r in kinds:
        patterns[r["votes"]] = patterns.get(r["votes"], 0) + r["n"]
    posterior, rates = estimate_reliability(patterns)
    true, false = {}, {}
    for r in kinds:
        for f in r["features"]:
            true[f] = true.get(f, 0.0) + r["n"] * posterior[r["votes"]]
            false[f] = false.get(f, 0.0) + r["n"] * (1 - posterior[r["votes"]])
    mass = sum(n * posterior[p] for p, n in patterns.items())
    rest = sum(patterns.values()) - mass
    weights = {f: math.log((true[f] + 1) / (mass + 2)) - math.log((false[f] + 1) / (rest + 2)) for f in true}
    return SpanClassifier(math.log((mass + 1) / (rest + 1)), weights, rates)


def find(docs: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """Rows (doc_id, base, spans) for every input row: arrays of (kind, start, end).

    Offsets are in code points, ends exclusive. ``base`` has the spans of the fixed
    patterns, ``spans`` those and the credentials. Null and empty texts have none;
    repeated rows come out alike.
    """
    ws = ws or Workspace(docs.sparkSession)
    found = ws.write(with_candidates(docs.select("doc_id", F.col("text").cast("string")))
                     .select("doc_id", F.col("spans").alias("base"), "candidates"), "personal_data")
    model = train(found)
    return found.select("doc_id", "base", F.concat("base", _secrets(model)).alias("spans"))


def _secrets(model: SpanClassifier) -> Column:
    chosen = F.filter(F.coalesce("candidates", F.array().cast("array<struct<start:int,end:int,votes:string,features:array<string>>>")),
                      lambda c: model.accepts(c["features"]))
    return F.transform(chosen, lambda c: F.struct(F.lit("secret").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with its ``spans`` (start, end, kind), sorted, replaced by their kinds."""
    def of_piece(piece, begin, stretch):
        """A piece of the text, which begins at ``begin`` and ends with the last of its spans."""
        def step(so_far, s):
            parts = F.concat(so_far["parts"], F.array(F.substring(piece, so_far["at"] - begin + 1, s["start"] - so_far["at"]),
                                                      F.concat(F.lit("["), s["kind"], F.lit("]"))))
            return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"),
                            F.when(s["start"] >= so_far["at"], parts).otherwise(so_far["parts"]).alias("parts"))
        start = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(stretch, start, step, lambda x: F.array_join(x["parts"], ""))

    def by_piece(stretches):
        ends = F.transform(stretches, lambda s: F.coalesce(F.array_max(F.transform(s, lambda x: x["end"])), F.lit(0)))
        borders = F.aggregate(ends, F.array(F.lit(0)), lambda b, e: F.concat(b, F.array(F.greatest(F.element_at(b, -1), e))))
        return _let(borders, lambda b: F.concat(
            F.array_join(F.transform(stretches, lambda s, i: _let(
                F.substring(text, F.get(b, i) + 1, F.get(b, i + 1) - F.get(b, i)), lambda piece: of_piece(piece, F.get(b, i), s))), ""),
            F.substring(text, F.element_at(b, -1) + 1, F.length(text))))

    return _let(_in_stretches(spans), by_piece)


def mask(docs: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """The input rows with every span in ``text`` replaced by its kind, as in ``[email]``.

    Where spans overlap, the one that starts first names the mask and all are
    covered. Other columns, null texts and texts without spans stay as they are.
    """
    ws = ws or Workspace(docs.sparkSession)
    own = docs.columns
    found = with_candidates(docs.select(F.struct(*own).alias("__row"), "text")).drop("text", "has_digit")
    found = ws.write(found, "found_spans").withColumn("text", F.col("__row.text"))
    model = train(found)

    spans = F.array_sort(F.transform(F.concat("spans", _secrets(model)),
                                     lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.when(F.size("by_start") > 0, _masked(F.col("text"), F.col("by_start"))).otherwise(F.col("text"))
    return found.withColumn("by_start", spans).select(
        *[text.alias(c) if c == "text" else F.col("__row")[c].alias(c) for c in own])
