"""Personal data: high-recall generators, judged by gradient-boosted trees.

Plain forms (e-mail, IPv4 address, card number, international phone number) are
always reported.  Further generators propose overlapping spans with high recall:
addresses written with "(at)", whole and shortened IPv6 addresses, card numbers beside
other numbers, national phone numbers with and without a leading 0.  Boosted trees score each of these from its format and the
words before it, and a threshold per kind, calibrated for precision on held-out
examples, selects those to report.

The trees are fitted on example lines written from format rules
(``example_lines``), a fixed number of them, so no labelled text is needed.

Defined cases: a null text counts as empty and has no spans; repeated rows are
judged one by one; a null ``doc_id`` is kept; other columns never take part.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ("email", "ip", "card", "phone")
EXAMPLES = 3000
PRECISION = 0.99

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Generators of further candidates; they may overlap each other and the plain forms.
GENERATORS = [
    ("email", re.compile(r"[\w.+-]{1,64} ?[(\[{] ?at ?[)\]}] ?[\w-]{1,63}(?: ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[\w-]{2,63}){1,4}", re.I)),
    ("ip", re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![\w:])")),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?(?![\w:])")),
    ("card", re.compile(r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}(?:[ ./_-]{1,2}[0-9]{4}){3})(?![\w])")),
    ("phone", re.compile(r"(?<![\w.+-])\(?0[0-9]{1,4}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![\w-])")),
    ("phone", re.compile(r"(?<![\w.+-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ ./-])[2-9][0-9]{2}[ .-][0-9]{4}(?![\w-])")),
    ("phone", re.compile(r"(?<![\w.+-])(?:\([1-9][0-9]{1,3}\)|[1-9][0-9]{1,3})(?:[ ./-][0-9]{2,4}){2,4}(?![\w-])")),
]
# Words before a value that speak for or against each kind.
CUES = {
    "email": ("mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "address", "server", "client"),
    "card": ("card", "visa", "master", "karte", "carte", "tarjeta", "pay"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "ruf"),
}
AGAINST = ("order", "invoice", "version", "isbn", "part", "ref", "no.", "date", "serial", "batch", "total")
CONTEXT = 30


def luhn(digits: str) -> bool:
    """True when the check digit of a card number is right."""
    double = "0246813579"
    return sum(int(double[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four plain forms, leftmost and without overlap inside a kind."""
    out = []
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part is the longest run of its characters that ends at the sign.
        low = max(done, at - 64)
        local = _LOCAL.search(text, low, at)
        while local and local.start() == low > done:
            low = max(done, low - 4096)
            local = _LOCAL.search(text, low, at)
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            out.append(("email", local.start(), domain.end()))
            done = domain.end()
        at = text.find("@", max(done, at + 1))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _DIGITS.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() <= 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate."""
    value, before = text[start:end], text[max(0, start - CONTEXT) : start].lower()
    digits = "".join(re.findall("[0-9]+", value))
    groups = re.findall(r"\w+", value)
    return [
        float(KINDS.index(kind)),
        float(end - start),
        float(len(digits)),
        float(len(groups)),
        float(len({len(g) for g in groups})),
        float(13 <= len(digits) <= 19 and luhn(digits)),
        float(len(set(digits))),
        float(value.startswith(("0", "(0")) and not value.startswith("00")),
        float(bool(re.fullmatch(r"[0-9]{1,2}[./-][0-9]{1,2}[./-](?:[0-9]{2}){1,2}", value))),
        float("::" in value),
        float(bool(re.fullmatch(r"\(?[2-9][0-9]{2}(?:\) ?|[ ./-])[2-9][0-9]{2}[ .-][0-9]{4}", value))),
        float(any(cue in before for cue in CUES[kind])),
        float(any(cue in before for cue in AGAINST)),
    ]


def candidates(text: str) -> list[tuple[str, int, int]]:
    """What the generators propose beyond the plain forms."""
    plain = set(plain_spans(text))
    # Last end of the plain spans up to each start: a phone number inside one is part of it.
    starts = sorted((start, end) for _, start, end in plain)
    ends = list(accumulate((end for _, end in starts), max))
    found = []
    for kind, pattern in GENERATORS:
        if kind == "email" and not re.search(r"[(\[{] ?at ?[)\]}]", text, re.I):
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text)]

    def inside(start: int, end: int) -> bool:
        at = bisect_right(starts, (start, len(text)))
        return at > 0 and ends[at - 1] >= end

    return [c for c in dict.fromkeys(found) if c not in plain and not (c[0] == "phone" and inside(*c[1:]))]


def example_lines(n: int = EXAMPLES, seed: int = 7) -> list[tuple[str, str, float]]:
    """Made-up (line, kind, label) examples written from the formats of each kind and of look-alikes."""
    rng = random.Random(seed)

    def number(k: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(k))

    def card(valid: bool) -> str:
        body = rng.choice("3456") + number(14)
        return body + next(d for d in rng.sample("0123456789", 10) if luhn(body + d) == valid)

    def written(value: str) -> str:
        """In groups, or beside another number; a card alone has a plain form."""
        if rng.random() < 0.5:
            return f"{value} {number(rng.randint(4, 16))}"
        return rng.choice("/._").join(re.findall("....", value))

    out = []
    for i in range(n):
        kind, label = KINDS[i % 4], float(rng.random() < 0.5)
        cue = rng.choice(CUES[kind]) + rng.choice([": ", " ", " is "])
        other = rng.choice([*AGAINST, "the", "and", "of", ""]) + " "
        if kind == "email":
            at = rng.choice(["(at)", "[at]", " (at) ", " [at] "])
            dot = rng.choice([".", "(dot)", " [dot] "])
            name = "".join(rng.choice("aeinorst") for _ in range(rng.randint(3, 12)))
            host = rng.choice(["mail", "web", "post"]) if label else str(rng.randint(1, 99))
            value = f"{name}{at}{host}{dot}{rng.choice(['com', 'org', 'net', 'de']) if label else number(2)}"
            lead = cue if rng.random() < 0.5 else other
        elif kind == "ip":
            value = ":".join("%x" % rng.randrange(16 if not label else 65536) for _ in range(8))
            lead = cue if label else other
            if rng.random() < 0.5:
                # Shortened addresses speak for themselves; short look-alikes are names in source code.
                groups = ["%x" % rng.randrange(4096, 65536), *["%x" % rng.randrange(65536) for _ in range(rng.randint(0, 3))]]
                value = ":".join(groups) + "::" + rng.choice(["1", "%x" % rng.randrange(65536)])
                if not label:
                    value = "::".join("".join(rng.choice("abcdef") for _ in range(rng.randint(1, 4))) for _ in "12")
                lead = rng.choice([cue, other])
        elif kind == "card":
            value, lead = written(card(bool(label))), cue if rng.random() < 0.5 else other
        else:
            value = "0" + number(rng.randint(2, 3)) + rng.choice([" ", "/", "-"]) + number(rng.randint(3, 4)) + rng.choice(["", " " + number(4)])
            if not label and rng.random() < 0.5:
                value = f"0{rng.randint(1, 9)}.{rng.randint(10, 12)}.{rng.randint(1950, 2030)}"
            lead = cue if label else other
            if rng.random() < 0.5:
                area, rest = rng.choice("23456789") + number(2), rng.choice("23456789") + number(2)
                sign = rng.choice(" .-")
                value = f"{rng.choice([f'({area}) ', area + sign])}{rest}{sign}{number(4)}"
                lead = rng.choice([cue, rng.choice(["the", "and", "of", ""]) + " "]) if label else rng.choice(AGAINST) + " "
            elif rng.random() < 0.3:
                value = f"{rng.randint(60, 99)} {number(3)} {number(2)} {number(2)}"
                if not label:
                    value = rng.choice([f"{rng.randint(1950, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", f"{rng.randint(10, 99)} {number(2)} {number(2)}"])
        out.append((f"{rng.choice(['', 'and ', 'see '])}{lead}{value} ok", kind, label))
    return out


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the probability from which each kind is reported."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]


def fit_span_model(spark: SparkSession, precision: float = PRECISION) -> SpanModel:
    """Fit the trees on two thirds of the examples and calibrate thresholds on the rest."""
    rows = []
    for i, (line, kind, label) in enumerate(example_lines()):
        rows += [(i % 3 == 0, features(line, *c), label) for c in candidates(line) if c[0] == kind][:1]
    data = spark.createDataFrame(rows, "held_out boolean, features array<double>, label double").coalesce(1)
    data = data.withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.4, seed=1).fit(data.filter(~F.col("held_out")))
    scored = (
        trees.transform(data.filter("held_out"))
        .select(vector_to_array("features")[0].alias("kind"), vector_to_array("probability")[1].alias("p"), "label")
        .toPandas()
    )
    thresholds = {}
    for i, kind in enumerate(KINDS):
        own = scored[scored["kind"] == i].sort_values("p", ascending=False, kind="stable")
        # Lowest score at which the reported share is still precise enough.
        by_score = own.groupby("p")["label"].agg(["sum", "size"]).sort_index(ascending=False).cumsum()
        good = by_score.index[by_score["sum"] >= precision * by_score["size"]]
        thresholds[kind] = float(good.min()) if len(good) else 2.0
    return SpanModel(trees, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``plain`` and ``added``.

    Both are arrays of (rank, start, end, kind) in that order, positions counting
    characters with exclusive ends.
    """
    span = "struct<rank:int,start:int,end:int,kind:string>"

    @pandas_udf(f"plain array<{span}>, proposed array<struct<span:{span},features:array<double>>>")
    def propose(texts: pd.Series) -> pd.DataFrame:
        signs = re.compile(r"[0-9@]|[(\[{] ?at ?[)\]}]|(?:[A-F]{1,4}:){7}|[A-F]::|::[A-F]", re.I)
        rows = []
        for text in texts:
            if not text or not signs.search(text):
                rows.append(([], []))
                continue
            listed = lambda c: {"rank": KINDS.index(c[0]), "start": c[1], "end": c[2], "kind": c[0]}
            rows.append(
                (
                    [listed(c) for c in sorted(plain_spans(text), key=lambda c: (KINDS.index(c[0]), c[1]))],
                    [{"span": listed(c), "features": features(text, *c)} for c in candidates(text)],
                )
            )
        return pd.DataFrame(rows, columns=["plain", "proposed"])

    found = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", propose("text").alias("found")
    ).select("row", "doc_id", "found.plain", F.explode_outer("found.proposed").alias("one"))
    n_features = len(features("0", KINDS[0], 0, 1))
    scored = model.trees.transform(
        found.withColumn(
            "features", array_to_vector(F.coalesce("one.features", F.array_repeat(F.lit(0.0), n_features)))
        )
    )
    least = F.create_map(*[F.lit(x) for kind, p in model.thresholds.items() for x in (kind, p)])
    reported = vector_to_array("probability")[1] >= least[F.col("one.span.kind")]
    return (
        scored.groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("plain").alias("plain"),
            F.array_sort(F.collect_list(F.when(reported, F.col("one.span")))).alias("added"),
        )
        .drop("row")
    )
