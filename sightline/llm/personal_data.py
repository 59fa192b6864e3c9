"""Finding personal data in texts.

Strict patterns with checks give the base spans. Loose generators then propose
further, overlapping spans; boosted trees judge them by format and context, and
a threshold calibrated for precision selects what is added.

The trees learn from the base spans: each is rewritten, within its own context,
into looser forms that the strict patterns miss ("name (at) mail dot com", a phone
number without its plus) and into forms that are no personal data (a date, a card
number with a wrong digit). Other proposals count against, except those that look
just like a rewritten span, since nothing tells whether they are personal data.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.tables import require, stored

KINDS = ("email", "ip", "card", "phone")
#: The threshold is a multiple of one over this.
CHANCE_STEPS = 10_000
#: Share of selected spans that must be personal data when the threshold is set.
LEAST_PRECISION = 0.98
#: Characters looked at on either side of a span.
CONTEXT = 20
#: How addresses are spelt out: for "@", for ".", and whether that still tells an address ("at home.net" is a place).
SPELLINGS = [
    (" (at) ", " (dot) ", True), ("(at)", "(dot)", True), (" [at] ", " [dot] ", True), ("[at]", ".", True), (" (at) ", ".", True),
    (" at ", " dot ", True), (" @ ", ".", True), (" at ", ".", False),
]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERS = re.compile(r"(?<![0-9])[+(]?[0-9][0-9().\x20-]{5,}[0-9]")
_AT = re.compile(r"\s?(?:\(at\)|\[at\]|\{at\}|@)\s?|\sat\s", re.IGNORECASE)
_SPELT_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.|\s?(?:\(dot\)|\[dot\]|\{dot\})\s?|\sdot\s)[A-Za-z0-9-]+)+", re.IGNORECASE)
_SPELT_DOT = re.compile(r"\bdot\b", re.IGNORECASE)
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"[A-Za-z0-9_%+-]+")


def _local_start(text: str, at: int, least: int) -> int:
    while at > least and text[at - 1] in _LOCAL:
        at -= 1
    return at


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; found from their @, so long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        if at >= end:
            start, domain = _local_start(text, at, end), _DOMAIN.match(text, at + 1)
            if start < at and domain:
                end = domain.end()
                yield start, end
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of e-mail addresses, IP addresses, card and phone numbers, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    if not _DIGITS.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start():
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return found


def proposed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of anything that might be personal data; spans overlap."""
    for at in _AT.finditer(text):
        domain, start = _SPELT_DOMAIN.match(text, at.end()), _local_start(text, at.start(), 0)
        if domain and start < at.start():
            yield 0, start, domain.end()
    for number in _NUMBERS.finditer(text):
        groups = [m.span() for m in _DIGITS.finditer(text, *number.span())]
        for first, last in {(0, len(groups)), (1, len(groups)), (0, len(groups) - 1)}:
            digits = sum(b - a for a, b in groups[first:last])
            if digits >= 7:
                start, end = groups[first][0], groups[last - 1][1]
                start -= start > 0 and text[start - 1] in "+("
                dots = text.count(".", start, end)
                yield 2 if digits >= 13 else 1 if dots == 3 == last - first - 1 else 3, start, end


def rewritten(kind: int, span: str) -> list[tuple[str, bool]]:
    """Other forms of a base span, and whether they are still personal data."""
    if kind == 0:
        name, domain = span.split("@")
        return [(name + at + domain.replace(".", dot), told) for at, dot, told in SPELLINGS]
    groups = _DIGITS.findall(span)
    digits = "".join(groups)
    if kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        return [(".".join(re.findall(".{1,4}", d)), d is digits) for d in (digits, wrong)]
    if kind == 3:
        dates = [f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", f"{digits[:2]}.{digits[2:4]}.{digits[4:8]}", f"{digits[:4]}-{digits[4:8]}"]
        national = groups[1:] if len(groups) > 2 else groups
        # a run of digits without any separator may be any number
        phones = [span[1:], *(mark.join(national) for mark in "- .")] if len(groups) > 1 else []
        return [(d, False) for d in dates] + [(p, True) for p in phones]
    return []


def span_shape(kind: int, span: str) -> str:
    """A span's format: the lengths of its groups of digits, or its words as "a", with what stands between them."""
    if kind:
        return _DIGITS.sub(lambda m: str(len(m[0])), span)
    return _WORD.sub(lambda m: m[0].lower() if m[0].lower() in ("at", "dot") else "a", span)


def examples(text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[float, str, list[float]]]:
    """(personal, shape, features) of what is proposed where a base span is replaced by its other forms."""
    for kind, start, end in base:
        before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        for form, told in rewritten(kind, text[start:end]):
            a, b = len(before), len(before) + len(form)
            changed = before + form + after
            for k, first, last in dict.fromkeys(proposed_spans(changed)):
                if first < b and a < last:
                    whole = told and (k, first, last) == (kind, a, b)
                    yield float(whole), span_shape(k, changed[first:last]), span_features(changed, k, first, last)


def span_features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format of a span, and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    numbers = _DIGITS.findall(span)
    groups = [len(g) for g in numbers]
    digits = sum(groups)
    return [
        float(x)
        for x in (
            kind, end - start, digits, len(groups), max(groups, default=0), min(groups, default=0), groups[-1] if groups else 0,
            span.count("."), span.count("-"), span.count(" "), span.count("("), span.count("@"), span[:1] == "+",
            sum(c.isalpha() for c in before), sum(c.isdigit() for c in before), before[-1:].isspace() or not before, before[-1:].isalnum(),
            sum(c.isalpha() for c in after), sum(c.isdigit() for c in after), after[:1].isspace() or not after, after[:1].isalnum(),
            any(c in before for c in "=\"'/"), len(_SPELT_DOT.findall(span)), 13 <= digits <= 19 and passes_luhn("".join(numbers)),
        )
    ]


_SPAN = "struct<kind:int,start:long,end:long>"
_EXAMPLE = "struct<personal:double,shape:string,features:array<double>>"
_PROPOSAL = "struct<kind:int,start:long,end:long,shape:string,features:array<double>>"
_PLACE = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
_JUDGED = [("shape", pa.string()), ("features", pa.list_(pa.float64()))]
_SPAN_TYPE = pa.list_(pa.struct(_PLACE))
_EXAMPLE_TYPE = pa.list_(pa.struct([("personal", pa.float64()), *_JUDGED]))
_PROPOSAL_TYPE = pa.list_(pa.struct(_PLACE + _JUDGED))


def _structs(rows: Iterable[tuple], kind: pa.ListType) -> list[dict]:
    names = [field.name for field in kind.value_type]
    return [dict(zip(names, row)) for row in rows]


def scan_texts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, its base spans and their digest, proposals that overlap none of them, and examples to learn from."""

    def proposals(text: str, base: list[tuple[int, int, int]]) -> Iterator[tuple]:
        for k, a, b in dict.fromkeys(proposed_spans(text)):
            if not any(start < b and a < end for _, start, end in base):
                yield k, a, b, span_shape(k, text[a:b]), span_features(text, k, a, b)

    def scan(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                spans, digests, proposed, learned = [], [], [], []
                for text in batch.column(1)[first : first + 1000].to_pylist():
                    text = text or ""
                    base = base_spans(text)
                    told = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in base)
                    digests.append(hashlib.sha256(told.encode()).hexdigest())
                    spans.append(_structs(base, _SPAN_TYPE))
                    proposed.append(_structs(proposals(text, base), _PROPOSAL_TYPE))
                    learned.append(_structs(examples(text, base), _EXAMPLE_TYPE))
                columns = [
                    batch.column(0)[first : first + 1000], pa.array(spans, _SPAN_TYPE), pa.array(digests),
                    pa.array(proposed, _PROPOSAL_TYPE), pa.array(learned, _EXAMPLE_TYPE),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "base", "base_sha256", "proposed", "examples"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, base array<{_SPAN}>, base_sha256 string, proposed array<{_PROPOSAL}>, examples array<{_EXAMPLE}>"
    )


def known_examples(scanned: DataFrame) -> DataFrame:
    """(personal, features, fitted, weight): every example of the texts, equal ones as one row with their number as weight.

    Proposals count against, unless they look just like a rewritten span. Two
    thirds are for the trees (``fitted``), the rest for the threshold.
    """
    proposal = F.transform("proposed", lambda p: F.struct(F.lit(None).cast("double").alias("personal"), p["shape"].alias("shape"), p["features"].alias("features")))
    known = scanned.select("row", F.posexplode(F.concat("examples", proposal)).alias("place", "e")).select(
        "e.*", (F.pmod(F.xxhash64("row", "place"), F.lit(3)) < 2).alias("fitted")
    )
    counted = known.groupBy("personal", "shape", "features", "fitted").agg(F.count("*").cast("double").alias("weight"))
    alike = counted.where("personal = 1").select("shape").distinct().withColumn("alike", F.lit(True))
    told = counted.join(alike, "shape", "left").where("personal is not null or alike is null")
    return told.groupBy(F.coalesce("personal", F.lit(0.0)).alias("personal"), "features", "fitted").agg(F.sum("weight").alias("weight"))


def _judge(scanned: DataFrame):
    """Fit the trees on all examples and return (model, threshold), or None without two classes.

    Precision is estimated as if looser forms were as frequent in the texts as the
    examples made of them; the threshold never falls below even odds.
    """
    known = stored(known_examples(scanned), "judged-spans").withColumn("features", array_to_vector("features"))
    fitted = known.where("fitted")
    if fitted.select("personal").distinct().count() < 2:
        return None
    model = GBTClassifier(labelCol="personal", weightCol="weight", maxIter=10, maxDepth=4, stepSize=0.3, seed=1, cacheNodeIds=False).fit(fitted)
    step = F.floor(vector_to_array("probability")[1] * CHANCE_STEPS).alias("step")
    # at most one row per step, however many examples there are
    per_step = model.transform(known.where("not fitted")).groupBy(step).agg(
        F.sum(F.col("weight") * F.col("personal")).alias("hits"), F.sum("weight").alias("chosen")
    )
    hits, chosen, least = 0.0, 0.0, None
    for row in per_step.where(F.col("step") >= CHANCE_STEPS // 2).orderBy(F.desc("step")).collect():
        hits, chosen = hits + row["hits"], chosen + row["chosen"]
        if hits >= LEAST_PRECISION * chosen:
            least = row["step"] / CHANCE_STEPS
    return None if least is None else (model, least)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each whole text; null counts as empty.

    Takes doc_id and text and returns per row: doc_id, n_email, n_ip, n_card,
    n_phone, base_sha256 (over the base spans) and spans, all of them written
    kind:start:end, by kind and start, with a comma between. Places are code
    points, the end exclusive. Added spans overlap neither base spans nor each
    other.
    """
    require(docs, "doc_id", "text")
    scanned = stored(scan_texts(docs).withColumn("row", F.monotonically_increasing_id()), "scanned-texts")
    judge = _judge(scanned)
    if judge:
        model, least = judge
        proposals = scanned.select("row", F.explode("proposed").alias("p")).select("row", "p.*")
        judged = model.transform(proposals.withColumn("features", array_to_vector("features")))
        chance = vector_to_array("probability")[1]
        ranked = F.struct((-chance).alias("order"), "kind", "start", "end")
        chosen = judged.where(chance >= least).groupBy("row").agg(F.array_sort(F.collect_list(ranked)).alias("chosen"))

        def take(taken, s):
            clash = F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
            return F.when(clash, taken).otherwise(F.concat(taken, F.array(F.struct(s["kind"], s["start"], s["end"]).cast(_SPAN))))

        added = chosen.select("row", F.aggregate("chosen", F.array().cast(f"array<{_SPAN}>"), take).alias("added"))
        scanned = scanned.join(added, "row", "left")
        spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))))
    else:
        spans = F.col("base")
    names = F.array(*map(F.lit, KINDS))
    told = F.transform("all_spans", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    kinds = F.transform("all_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return scanned.withColumn("all_spans", spans).select("doc_id", *counts, "base_sha256", F.array_join(told, ",").alias("spans"))
