"""Finding and masking personal data: patterns propose, checksums confirm, context words weigh.

Each kind has a pattern whose matches are taken from left to right without
overlap. A validator then rejects matches that cannot be what they look like.
Every kind has a score of its own, which nearby words such as "card" or
"account" raise, on either side; a match counts from ``least_score`` on. Other
matches of the kind do not add to the distance, so one label serves a whole list.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_address(found: Column) -> Column:
    """Every part at most 255, whatever zeros it starts with."""
    part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
    return F.forall(F.split(found, r"\."), lambda p: F.coalesce(part(p).try_cast("int") <= 255, F.lit(False)))


def _is_iban(found: Column) -> Column:
    """Remainder 1 modulo 97, with the first four characters moved to the end and letters as 10 to 35."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda a, c: F.when(c.between("0", "9"), a * 10 + value(c)).otherwise(a * 100 + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(step(a, c))) == 1


# Characters of an account number by country, as registered or in use there.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """An account number of its country's length, in which no other one starts after a space."""
    def shape(character: str) -> str:
        each = (f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:{character}){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
        return f"(?:{'|'.join(each)})(?![A-Za-z0-9])"

    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}}){shape(f'(?: (?!{shape(" ?[A-Z0-9]")}))?[A-Z0-9]')}"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``needs`` is a cheap pattern without which a text holds none."""

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# The patterns start only where a match can start, and never give back what they took, so that long
# runs of letters or digits are read once. \G stands for the end of the match before.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address, 0.6, "ip|host|server|address"),
    Kind("card", "[0-9]{2}|[0-9][ -][0-9]",
         r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
         lambda m: F.call_function("luhn_check", _digits(m)), 0.7, "card|visa|credit|debit"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", _iban_pattern(), _is_iban, 0.9, "iban|account|bank"),
    Kind("ssn", "[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), 0.3, "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _matches(text: Column, kind: Kind, with_context: bool = True) -> Column:
    """Each match with the text before it: ``(before, found, near)``; the last has no match.

    ``near`` tells whether a context word stands near the match; it is false without ``with_context``.
    """
    gaps = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    columns = [gaps.alias("before"), found.alias("found")]
    if with_context:
        columns += [_context_marks(gaps, kind, False).alias("left"), _context_marks(gaps, kind, True).alias("right")]
    parts = F.transform(F.arrays_zip(*columns), lambda p: F.struct(
        p["before"].alias("before"), p["found"].alias("found"),
        ((p["left"] == "1") | (p["right"] == "1") if with_context else F.lit(False)).alias("near")))
    return F.when(text.rlike(kind.needs), parts)


def _context_marks(gaps: Column, kind: Kind, after: bool) -> Column:
    """For each match between two gaps, "1" if a context word stands in the text before it, or after it.

    The nearest ``CONTEXT_CHARS`` characters outside matches count; gaps without letters and digits take up none.
    """
    def step(seen: Column, gap: Column) -> Column:
        joined = F.concat_ws(" ", gap, seen["text"]) if after else F.concat_ws(" ", seen["text"], gap)
        cut = F.left(joined, F.lit(CONTEXT_CHARS)) if after else F.right(joined, F.lit(CONTEXT_CHARS))
        text = F.when(gap.rlike(r"[\p{L}\p{N}]"), cut).otherwise(seen["text"])
        mark = F.when(F.lower(text).rlike(rf"\b(?:{kind.context})"), "1").otherwise("0")
        marks = F.concat(mark, seen["marks"]) if after else F.concat(seen["marks"], mark)
        return F.struct(text.alias("text"), marks.alias("marks"))

    # The text after a match starts with the next gap.
    order = F.reverse(F.slice(gaps, F.lit(2), F.size(gaps))) if after else gaps
    start = F.struct(F.lit("").alias("text"), F.lit("").alias("marks"))
    return F.aggregate(order, start, step, lambda seen: F.split(seen["marks"], ""))


def _score(kind: Kind, near: Column) -> Column:
    return F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)


FOUND_TYPE = "array<struct<order:int,n:int,gap:int,size:int,valid:boolean,score:double>>"


def _measured(text: Column, order: int, kind: Kind, least_score: float) -> Column:
    """The lengths of each match of a kind and of the text before it, and whether the match counts."""
    def one(part: Column, n: Column) -> Column:
        score = _score(kind, part["near"])
        return F.struct(
            F.lit(order).alias("order"), n.alias("n"), F.length(part["before"]).alias("gap"),
            F.length(part["found"]).alias("size"), (kind.valid(part["found"]) & (score >= least_score)).alias("valid"),
            score.alias("score"))

    return F.coalesce(F.transform(_matches(text, kind), one), F.array().cast(FOUND_TYPE))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       least_score: float = LEAST_SCORE) -> DataFrame:
    """``(id, spans)`` for every row, with spans ``(start, order, kind, end, score)`` sorted by start.

    Positions count code points from 0, the end excluded. A text that is null
    or empty has no spans; repeated rows give repeated results. Spans of
    different kinds may overlap. Other columns are ignored.
    """
    found = F.concat(*[_measured(F.col("text"), order, kind, least_score) for order, kind in enumerate(KINDS)])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Positions add up along a text's matches of one kind.
    so_far = Window.partitionBy("row", "order").orderBy("n")
    placed = rows.select("row", "id", F.inline_outer(found)).repartition("row").withColumn(
        "end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far))
    names = F.array(*[F.lit(k.name) for k in KINDS])
    span = F.when(F.col("valid") & F.col("size").isNotNull(), F.struct(
        (F.col("end") - F.col("size")).alias("start"), "order", names[F.col("order")].alias("kind"), "end", "score"))
    return placed.groupBy("row", "id").agg(F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def mask_personal_data(docs: DataFrame, *, text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with every finding in the text replaced by its kind in angle brackets, such as ``<email>``.

    Kinds are masked one after the other, so of overlapping findings the kind
    listed first is named. All columns and rows are kept; null texts stay null.
    """
    for kind in KINDS:
        docs = docs.withColumn(text_col, F.coalesce(
            F.array_join(F.transform(_matches(F.col(text_col), kind, kind.score < least_score), _mask(kind, least_score)), ""), F.col(text_col)))
    return docs


def _mask(kind: Kind, least_score: float) -> Callable[[Column], Column]:
    def one(part: Column) -> Column:
        counts = part["found"].isNotNull() & kind.valid(part["found"]) & (_score(kind, part["near"]) >= least_score)
        return F.concat(part["before"], F.when(counts, F.lit(f"<{kind.name}>")).otherwise(F.coalesce(part["found"], F.lit(""))))

    return one
