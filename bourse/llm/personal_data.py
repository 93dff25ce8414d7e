"""Personal data in texts: labelers vote on candidate spans, and their votes train a classifier.

Patterns find e-mail addresses, internet addresses, card numbers and phone
numbers, and text that looks like one.  What passes a pattern and its rules is
personal data.  On the rest, four labelers vote: the rules, the usual shape, a
gazetteer and the words before the span.  Expectation-maximisation estimates
how reliable each of them is, without labelled examples, and the result trains
a naive Bayes classifier that also sees how a span is written.  All of it is
DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.arrays import running_sums
from bourse.llm.staging import Staging

KINDS = ("email", "ip", "card", "phone")

_NAME = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]"
# A match begins where a run of name characters does, or where the last match ended: the text is read once.
_RUN = rf"(?:\G|(?<!{_NAME})){_NAME}++"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Form:
    """One way of writing a kind of personal data."""

    kind: str
    pattern: str
    #: What the match must be to count as personal data without a vote; None: nothing does.
    rule: str | None
    fewest_digits: int = 0
    most_digits: int = 0
    checksum: bool = False


FORMS = (
    Form("email", rf"{_RUN}@{_HOST}++(?:\.{_HOST}++)++", ""),
    Form("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"^{_PART}(?:\.{_PART}){{3}}$"),
    Form("card", r"[0-9](?:[\x20-]?[0-9])++", "", 12, 19, True),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "", 9, 15),
    # Written so that programs overlook it: name (at) host [dot] org.
    Form("email", rf"{_RUN}\x20?[\[({{](?i:at)[\])}}]\x20?{_HOST}++(?:(?:\.|\x20?[\[({{](?i:dot)[\])}}]\x20?){_HOST}++)++", None),
    # Dots in brackets, or eight groups of hexadecimal digits.
    Form("ip", r"(?<![0-9A-Fa-f:.])(?:[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7})(?![0-9A-Fa-f:])", None),
    # Without a country code.
    Form("phone", r"(?<![0-9+.-])(?:\([0-9]{2,5}\)\x20?|0[0-9]{1,4}[\x20/-]|[0-9]{3}[\x20-])[0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9.-])", None),
)

#: How each kind is usually written.
SHAPES = {
    "email": r"^[A-Za-z0-9][^@]{0,63}@?[^@]{4,190}$",
    "ip": r"^(?:(?:0|[1-9][0-9]{0,2})(?:\[?\.\]?|$)){4}$",
    "card": r"^(?:[0-9]{4}[\x20-]?){3}[0-9]{4}$|^3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}$",
    "phone": r"^[+(]?+(?:[0-9]++[\x20().-]{0,2}+)++$",
}
#: Gazetteers: top-level domains, networks that hold no host, card issuers' and countries' first digits.
LISTED = {
    "email": r"(?i)[.\]})]\x20?(?:at|be|biz|br|ca|ch|cn|com|de|edu|es|eu|fr|gov|in|info|io|it|jp|mx|net|nl|org|pl|pt|se|uk|us)$",
    "ip": r"^(?!0+\.|127\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[0-8]|6(?:011|2|4[4-9]|5))",
    "phone": r"^[(0-9]|^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
#: Words before a span that speak for its kind, in English, German, French and Spanish.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|schreib\w*|kontakt|courriel|écri\w+|correo|contacto)\b",
    "ip": r"(?i)\b(?:ip|host|server|client|address|adresse|serveur|servidor|dirección)\b",
    "card": r"(?i)\b(?:card|credit|debit|visa|mastercard|amex|kreditkarte|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|anruf\w*|handy|téléphone|appel\w*|teléfono|móvil|llam\w+)\b",
}
#: Words that speak against all kinds.
OTHER_NUMBERS = r"(?i)\b(?:isbn|order|invoice|version|serial|item|part|sku|bestellung|rechnung|commande|facture|pedido|factura)\b"
CONTEXT = 40

#: Signals about a span: the first is always 0 and carries the class's share, then come the votes.
SIGNALS = ("share", "rules", "shape", "listed", "context", "form", "apart", "digits")
VOTES = 5
ROUNDS = 12
#: Spans by which a labeler counts as right before any is seen, and as wrong: the rules, and the others.
RULES_PRIOR, PRIOR = (9.9, 0.1), (8.0, 2.0)


def _vote(holds: Column) -> Column:
    return F.coalesce(holds.cast("int"), F.lit(-1))


def _judged(number: int, spot: Column) -> Column:
    """The span of one match of a form, with what speaks for and against it."""
    form = FORMS[number]
    match, digits = spot["match"], F.regexp_replace(spot["match"], "[^0-9]", "")
    passes = F.lit(True) if not form.rule else match.rlike(form.rule)
    if form.most_digits:
        passes = passes & F.length(digits).between(form.fewest_digits, form.most_digits)
    if form.checksum:
        passes = passes & F.call_function("luhn_check", digits)
    listed = digits if form.kind == "card" else match
    cue = F.when(spot["before"].rlike(CUES[form.kind]), 1).when(spot["before"].rlike(OTHER_NUMBERS), 0).otherwise(-1)
    signals = [
        F.lit(0),
        F.lit(-1) if form.rule is None else _vote(passes),
        _vote(match.rlike(SHAPES[form.kind])),
        _vote(listed.rlike(LISTED[form.kind])),
        cue,
        F.lit(number),
        _vote(~spot["before"].rlike(r"[\p{L}\p{N}]$") & ~spot["after"].rlike(r"^[\p{L}\p{N}]")),
        F.least(F.length(digits), F.lit(20)),
    ]
    return F.struct(
        (spot["end"] - F.length(match)).alias("start"),
        F.lit(KINDS.index(form.kind)).alias("kind"),
        spot["end"].alias("end"),
        F.lit(number).alias("form"),
        (F.lit(form.rule is not None) & passes).alias("sure"),
        F.array(*signals).alias("signals"),
    )


def candidate_spans(documents: DataFrame) -> DataFrame:
    """``(doc_id, found)``: per row of ``documents`` all candidates, in order of their start.

    Positions count code points.  A pattern's matches follow from the text
    between them: the running sum of both lengths is where a match ends.
    """
    columns, rows = list(enumerate(FORMS)), documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *(F.regexp_extract_all("text", F.lit(f.pattern), F.lit(0)).alias(f"match_{i}") for i, f in columns))
    none = F.array().cast("array<string>")
    between = [F.when(F.size(f"match_{i}") > 0, F.split("text", f.pattern, -1)).otherwise(none) for i, f in columns]
    rows = rows.select("doc_id", *(f"match_{i}" for i, _ in columns), *(b.alias(f"between_{i}") for i, b in enumerate(between)))
    lengths = [
        F.zip_with(f"match_{i}", F.slice(f"between_{i}", 1, F.size(f"match_{i}")), lambda m, b: F.length(m) + F.length(b)) for i, _ in columns
    ]
    rows = rows.select("*", *(n.alias(f"length_{i}") for i, n in enumerate(lengths)))
    found = []
    for i, _ in columns:
        before = F.transform(f"between_{i}", lambda b: F.substring(b, -CONTEXT, CONTEXT))
        after = F.transform(F.slice(f"between_{i}", 2, F.size(f"match_{i}")), lambda b: F.substring(b, 1, 1))
        spots = F.arrays_zip(
            F.col(f"match_{i}").alias("match"), running_sums(f"length_{i}").alias("end"), before.alias("before"), after.alias("after")
        )
        spots = F.slice(spots.cast("array<struct<match:string,end:int,before:string,after:string>>"), 1, F.size(f"match_{i}"))
        found.append(F.transform(spots, partial(_judged, i)))
    return rows.select("doc_id", F.sort_array(F.concat(*found)).alias("found"))


def _score(weights: dict[tuple[int, int, int], float], signals: int, kind: Column, values: Column) -> Column:
    """The log-odds that a span is personal data, from its first ``signals`` signals; unknown values count nothing."""
    if not weights:
        return F.lit(0.0)
    known = F.create_map(*(F.lit(x) for (k, s, v), w in sorted(weights.items()) for x in (f"{k} {s} {v}", w)))
    heard = F.transform(
        F.slice(values, 1, signals), lambda value, i: F.coalesce(F.element_at(known, F.concat_ws(" ", kind, i, value)), F.lit(0.0))
    )
    return F.aggregate(heard, F.lit(0.0), lambda a, b: a + b)


def _weights(spans: DataFrame, chance: Column, signals: int) -> dict[tuple[int, int, int], float]:
    """How much each value of each signal speaks for personal data, by kind.

    ``spans`` has ``(kind, sure, signals, n)`` and ``chance`` is the probability
    that a span is personal data.  The result has at most a few hundred entries.
    """
    value, signal = F.col("value"), F.col("signal")
    right, wrong = (F.when(signal == 1, a).otherwise(b) for a, b in zip(RULES_PRIOR, PRIOR))
    is_vote = (signal > 0) & (signal < VOTES)
    of_signal = Window.partitionBy("kind", "signal")
    # Before any span is seen, votes are mostly right, and other signals say nothing.
    usual = (right + wrong) * (F.col("yes") + F.col("no")) / F.sum(F.col("yes") + F.col("no")).over(of_signal)
    before_yes = F.when(is_vote, F.when(value == 1, right).otherwise(wrong)).otherwise(usual)
    before_no = F.when(is_vote, F.when(value == 1, wrong).otherwise(right)).otherwise(usual)
    all_of = lambda c: F.when(signal == 0, 1.0).otherwise(F.sum(c).over(of_signal) + right + wrong)
    odds = (F.col("yes") + before_yes) / all_of("yes") / ((F.col("no") + before_no) / all_of("no"))
    counted = (
        spans.withColumn("chance", F.when(F.col("sure"), 1.0).otherwise(chance))
        .select("kind", "n", "chance", F.posexplode(F.slice("signals", 1, signals)).alias("signal", "value"))
        .where("value >= 0")
        # The rules are judged by the sure spans alone: among look-alikes, a broken rule tells nothing new.
        .withColumn("chance", F.when((signal == 1) & (value == 0), 0.0).otherwise(F.col("chance")))
        .groupBy("kind", "signal", "value")
        .agg(F.sum(F.col("n") * F.col("chance")).alias("yes"), F.sum(F.col("n") * (1 - F.col("chance"))).alias("no"))
        .select("kind", "signal", "value", F.log(odds).alias("weight"))
    )
    return {(r.kind, r.signal, r.value): r.weight for r in counted.collect()}


def _chance(weights: dict, signals: int) -> Column:
    return 1 / (1 + F.exp(-_score(weights, signals, F.col("kind"), F.col("signals"))))


def train(candidates: DataFrame, staging: Staging) -> dict[tuple[int, int, int], float]:
    """The classifier's weights, from all candidates.

    Spans that pass their rules are known to be personal data; for the others
    the votes decide, weighed by how reliable each labeler turned out in the
    round before.
    """
    each = candidates.select(F.explode("found").alias("span")).select("span.kind", "span.sure", "span.signals")
    spans = staging.table("signals", each.groupBy("kind", "sure", "signals").agg(F.count("*").alias("n")))
    votes = staging.table("votes", spans.groupBy("kind", "sure", F.slice("signals", 1, VOTES).alias("signals")).agg(F.sum("n").alias("n")))
    # At first, the rules weigh as much as the other labelers together: numbers that fail their checksum are no cards.
    weights = {(k, s, v): (2.0 * v - 1) * (VOTES - 2 if s == 1 else 1) for k in range(len(KINDS)) for s in range(1, VOTES) for v in (0, 1)}
    for _ in range(ROUNDS):
        weights = _weights(votes, _chance(weights, VOTES), VOTES)
    return _weights(spans, _chance(weights, VOTES), len(SIGNALS))


def find_personal_data(documents: DataFrame, staging: Staging | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``documents``.

    ``spans`` lists ``(start, kind, end, sure)`` by start, then kind: positions
    in code points, the end exclusive, and whether the span passes its
    pattern's rules.  Other spans are those that the classifier finds likelier
    than not to be personal data; they never overlap a sure one or each other.
    Null and empty texts have no spans, repeated rows each get theirs, and
    other columns are ignored.
    """
    staging = staging or Staging(documents.sparkSession, "personal-data")
    candidates = staging.table("candidates", candidate_spans(documents))
    weights = train(candidates, staging)
    likely = F.filter("found", lambda s: s["sure"] | (_score(weights, len(SIGNALS), s["kind"], s["signals"]) > 0))

    def is_free(span: Column) -> Column:
        beside = lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]) & (o["sure"] | (o["form"] < span["form"]))
        return span["sure"] | ~F.exists("likely", beside)

    kept = F.when(F.forall("likely", lambda s: s["sure"]), F.col("likely")).otherwise(F.filter("likely", is_free))
    kind = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return candidates.select("doc_id", likely.alias("likely")).select(
        "doc_id",
        F.transform(kept, lambda s: F.struct(s["start"].alias("start"), kind(s).alias("kind"), s["end"].alias("end"), s["sure"].alias("sure"))).alias("spans"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: how much of each kind, a digest of the sure spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    sure = found.select("*", F.filter("spans", lambda s: s["sure"]).alias("sure"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return sure.select(
        "doc_id",
        *(F.size(F.filter("sure.kind", F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed("sure"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
