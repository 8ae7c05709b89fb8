"""Personal data in texts, found with built-in expressions only.

A pattern proposes spans of a kind, a check (number ranges, Luhn, mod 97) confirms them, and
words before a span raise its score. Patterns use possessive repeats and start at the
beginning of a run of characters, so that long runs cost time in proportion to their length.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _weighted_sum(text: Column, add: Callable[[Column, Column, Column], Column]) -> Column:
    """Fold the characters of a text: add(sum, character, place from 1) gives the next sum."""
    return F.aggregate(
        F.sequence(F.lit(1), F.length(text)), F.lit(0),
        lambda total, place: add(total, F.substring(text, place, F.lit(1)), place))


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends with its Luhn check digit."""
    def add(total: Column, digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (F.lit(1) + F.pmod(F.length(digits) - place, F.lit(2)))
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.pmod(_weighted_sum(digits, add), F.lit(10)) == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international account number, without spaces, has its check digits."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)),
                      F.substring(account, F.lit(1), F.lit(4)))

    def add(total: Column, character: Column, _: Column) -> Column:
        return F.pmod(F.when(character < "A", total * 10 + F.ascii(character) - 48)
                      .otherwise(total * 100 + F.ascii(character) - 55), F.lit(97))

    return _weighted_sum(turned, add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; spans that score under 0.5 are not reported."""
    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    #: Words that raise the score by 0.4 if they stand shortly before the span.
    context: str


def _within(digits: Column, least: int, most: int) -> Column:
    return F.length(digits).between(least, most)


#: Characters of an international account number, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Account numbers end where their country's length is reached, whatever follows.

    Numbers of other countries go on as long as capitals and digits do.
    """
    known = [f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
             for length, codes in ACCOUNT_LENGTHS.items()]
    codes = "|".join(" ".join(ACCOUNT_LENGTHS.values()).split())
    other = f"(?!{codes})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


KINDS = (
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), 0.6, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         lambda found: found.rlike(
             r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"),
         0.5, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda found: _within(_digits(found), 16, 19) & passes_luhn(_digits(found)),
         0.6, "card|visa|credit|debit"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda found: _within(_digits(found), 8, 15), 0.5, "phone|call|tel|mobile|fax"),
    Kind("iban", _account_pattern(),
         lambda found: passes_mod_97(F.replace(found, F.lit(" "), F.lit(""))),
         0.6, "iban|account|bank"),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}+(?![A-Za-z0-9])",
         lambda found: F.lit(True), 0.2, "token|key|secret|passw"),
)

BASE_KINDS = ("email", "ip", "card", "phone")

#: Characters before a span in which context words count.
CONTEXT = 40


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of a kind, in order.

    Splitting at the pattern gives the text between matches, so lengths add up to offsets.
    """
    pattern = F.lit(kind.pattern)
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start:int,end:int,found:string>>)"
                   " as spans)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(
            part["found"].isNotNull() & kind.confirmed(part["found"]),
            F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    located = F.aggregate(parts, empty, add, lambda state: state["spans"])

    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT, F.lit(0))
        before = F.lower(F.substring(text, first + 1, span["start"] - first))
        return F.struct(
            F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            F.when(before.rlike(kind.context), kind.score + 0.4).otherwise(kind.score)
            .alias("score"))

    found = F.filter(F.transform(located, scored), lambda span: span["score"] >= 0.5)
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text",
                       kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add column personal_data: spans with kind, start, end and score.

    Offsets are in characters, the end exclusive. Spans stand by kind, in the order of the
    kinds, then by start; those of one kind never overlap. Null and empty texts have none.
    A column of the documents with the new name is replaced.
    """
    whole = f"_{uuid.uuid4().hex}"
    marked = docs.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
    return marked.withColumn("personal_data", F.flatten(F.array(
        *[_spans(F.col(whole), kind) for kind in kinds]))).drop(whole)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"], span["end"])), ",")


def of_kinds(*kinds: str) -> Column:
    """The spans of column personal_data that are of these kinds."""
    return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))
