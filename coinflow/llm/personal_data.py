"""Personal identifiers in texts: those of a known form, and others found by where they stand.

Addresses and numbers of a known form are the seeds.  The words around them
are lexical patterns, such as ``phone: _``.  Patterns and the identifiers in
their place form a graph, on which Spark scores both in turn: a pattern by
the share of its place that trusted identifiers of one kind take, an
unknown identifier by the patterns it stands in.  Patterns with a high score
and enough different seeds then mark the identifiers whose form no rule
covers, such as a phone number without a country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .components import stored

KINDS = ("email", "ip", "card", "phone")
#: A pattern counts from this score and number of different seeds.
LEAST_SCORE = 0.8
LEAST_SEEDS = 5
ROUNDS = 2
#: Words further from an identifier, or cut by this distance, are not part of its patterns.
CONTEXT = 60

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HOST = re.compile(r"[A-Za-z0-9-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9\x20().-]{7,}")
_GROUPS = re.compile(r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}")
_WITH_DIGIT = re.compile(r"[0-9]\S*")
_NO_DIGIT = re.compile("[^0-9]+")
_DIGITS = re.compile("[0-9]+")


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start, end and whether the domain has a dot, of everything with a local part and a host."""
    last = 0
    at = text.find("@")
    while at >= 0:
        part = text[last:at]
        start = last + len(part.rstrip(_LOCAL))
        whole = _DOMAIN.match(text, at + 1) if start < at else None
        short = None if whole or start == at else _HOST.match(text, at + 1)
        # The next address can't begin before this "@", or inside this one.
        last = whole.end() if whole else at + 1
        if whole or short:
            yield start, (whole or short).end(), bool(whole)
        at = text.find("@", max(last, at + 1))


def known_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of identifiers of a known form, by kind and start.

    Email addresses, IPv4 addresses, card numbers with a right check digit, and phone
    numbers with a country code.  Those of one kind don't overlap.
    """
    found = [("email", start, end) for start, end, whole in _emails(text) if whole]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m.group())
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m.group())) <= 15]


def _similar(text: str) -> Iterator[tuple[str | None, int, int]]:
    """What might be an identifier of a kind, though no rule covers its form; then, without a kind, all else with a digit."""
    for start, end, whole in _emails(text):
        if not whole:
            yield "email", start, end
    for m in _GROUPS.finditer(text):
        yield "ip", *m.span()
    for m in _NUMBER.finditer(text):
        own = m.group()
        start = m.start() + len(own) - len(own.lstrip(" ).-"))
        own = own.strip(" ).-").rstrip("(")
        digits = len(_NO_DIGIT.sub("", own))
        if 7 <= digits <= 19:
            yield "card" if digits > 11 else "phone", start, start + len(own)
    for m in _WITH_DIGIT.finditer(text):
        yield None, *m.span()


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The one and two words before a place, and the words on both sides of it, in lower case and without numbers."""
    before = _DIGITS.sub("0", text[max(0, start - CONTEXT):start].lower()).split()
    after = _DIGITS.sub("0", text[end:end + CONTEXT].lower()).split()
    left = ["^", "^", *before][-2:]
    return [f"{left[1]} _", f"{left[0]} {left[1]} _", f"{left[1]} _ {after[0] if after else '$'}"]


def _places(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Every known identifier, and what else might be one where nothing before it in the list stands, with their patterns."""
    out, taken = [], bytearray(len(text))
    for seed, spans in ((True, known), (False, _similar(text))):
        for kind, start, end in spans:
            if seed or taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                out.append({"kind": kind, "seed": seed, "start": start, "end": end, "instance": text[start:min(end, start + 200)].lower(),
                            "patterns": _patterns(text, start, end)})
    return out


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_PLACES = "array<struct<kind: string, seed: boolean, start: int, end: int, instance: string, patterns: array<string>>>"


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id, a row number, the known identifiers and all places of every text."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    columns = f"id {kind}, row long, known {_SPANS}, places {_PLACES}"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            known, places = [[] for _ in texts], [[] for _ in texts]
            for i in pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]")).to_pylist():
                text = texts[i].as_py()
                found = known_identifiers(text)
                known[i] = [{"kind": k, "start": a, "end": b} for k, a, b in found]
                places[i] = _places(text, found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(range(row, row + len(texts)), pa.int64()),
                                              pa.array(known, schema.field("known").type),
                                              pa.array(places, schema.field("places").type)], schema=schema)
            row += len(texts)

    return docs.select(id_col, text_col).mapInArrow(scan, columns)


def score_patterns(places: DataFrame, rounds: int = ROUNDS, least_seeds: int = LEAST_SEEDS) -> DataFrame:
    """``pattern``, ``kind``, ``seeds`` and ``score`` of every pattern with enough different seeds of a kind.

    ``places`` has ``pattern``, ``kind`` (null for what is no identifier), ``seed`` and ``instance``.
    """
    graph = places.groupBy("pattern", "kind", "instance").agg(F.max("seed").alias("seed"))
    sizes = graph.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n"), F.count_if("seed").alias("seeds"))
    sizes = stored(sizes, "pattern-sizes")
    able = sizes.where(F.col("seeds") >= least_seeds).select("pattern", "kind", "seeds")
    whole = sizes.groupBy("pattern").agg(F.sum("n").alias("size"))
    able = stored(able.join(whole, "pattern"), "patterns")
    # Only edges of patterns that can still count take part in the rounds.
    edges = stored(graph.join(able.select("pattern", "kind"), ["pattern", "kind"]).withColumn(
        "trust", F.col("seed").cast("double")), "pattern-graph")
    for turn in range(rounds + 1):
        scores = edges.groupBy("pattern", "kind").agg(F.sum("trust").alias("trust")).join(able, ["pattern", "kind"]).select(
            "pattern", "kind", "seeds", (F.col("trust") / (F.col("size") + 1)).alias("score"))
        scores = stored(scores, "pattern-scores")
        if turn == rounds:
            return scores
        unknown = edges.where("not seed").join(scores.select("pattern", "kind", "score"), ["pattern", "kind"])
        trust = unknown.groupBy("kind", "instance").agg(F.avg("score").alias("learnt"))
        edges = stored(edges.join(trust, ["kind", "instance"], "left").select(
            "pattern", "kind", "instance", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("learnt")).alias("trust")), "pattern-graph")


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE, least_seeds: int = LEAST_SEEDS,
                       rounds: int = ROUNDS, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Personal identifiers of every text, and the patterns that helped to find them.

    Returns two tables: the id, ``known`` and ``learnt`` (lists of kind, start
    and end, by kind and start) for each input row; and ``pattern``, ``kind``,
    ``seeds`` and ``score`` of the patterns used.  ``learnt`` never overlaps ``known``.

    Null and empty texts have no identifiers.  Ids may be null or repeat; copies of a
    text count once as evidence and have the same identifiers.  An empty
    table gives empty tables.  Other columns are ignored.
    """
    scanned = stored(_scanned(docs, id_col, text_col), "identifiers")
    places = scanned.select("row", F.explode("places").alias("p")).select("row", "p.*").withColumn("pattern", F.explode("patterns"))
    used = score_patterns(places, rounds, least_seeds).where(F.col("score") >= least_score)
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    learnt = (places.where("not seed and kind is not null").join(used.select("pattern", "kind"), ["pattern", "kind"])
              .groupBy("row").agg(F.array_sort(F.collect_set(F.struct(order.alias("order"), "start", "end", "kind"))).alias("learnt"))
              .select("row", F.transform("learnt", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("learnt")))
    found = scanned.select("row", F.col("id").alias(id_col), "known").join(learnt, "row", "left")
    return found.select(id_col, "known", F.coalesce("learnt", F.array().cast(_SPANS)).alias("learnt")), used
