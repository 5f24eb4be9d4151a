"""Finding email addresses, IP addresses, card numbers and phone numbers in a text, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulhouse.llm.expressions import bind, indices, prefix_scan


class IdentifierKind(NamedTuple):
    """Matches of `pattern` that are `valid`. Only a text that holds the `cue` is searched."""

    pattern: str
    cue: Callable[[Column], Column] = lambda text: F.lit(True)
    valid: Callable[[Column], Column] = lambda value: F.lit(True)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(backwards: Column) -> Column:
        def add_digit(total: Column, place: Column) -> Column:
            weighed = backwards.substr(place + 1, F.lit(1)).cast("int") * (
                1 + place % 2
            )
            return total + F.when(weighed > 9, weighed - 9).otherwise(weighed)

        checksum = F.aggregate(indices(F.length(backwards)), F.lit(0), add_digit)
        return F.when(
            F.length(backwards).between(13, 19), checksum % 10 == 0
        ).otherwise(False)

    return bind(F.reverse(digits(value)), passes_luhn)


# The look-behinds and possessive quantifiers change no match. They keep the search linear, and off the stack, in a
# long run of letters or digits.
IDENTIFIER_KINDS = {
    "email": IdentifierKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue=lambda text: text.contains("@"),
    ),
    "ip": IdentifierKind(
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", valid=_is_ip_address
    ),
    "card": IdentifierKind(r"[0-9](?:[\x20-]?[0-9])++", valid=_is_card_number),
    "phone": IdentifierKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cue=lambda text: text.contains("+"),
        valid=lambda value: F.length(digits(value)).between(9, 15),
    ),
}


def build_name_kind(names: Sequence[str]) -> IdentifierKind:
    """The given names as whole words, in any case. Where two begin alike, the longer one wins."""
    spelled = (
        "".join(rf"\x{{{ord(letter):x}}}" for letter in name)
        for name in sorted(names, key=len, reverse=True)
    )
    return IdentifierKind(
        rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(spelled)})(?![\p{{L}}\p{{N}}])"
    )


def find_matches(text: Column, pattern: str, kind: str) -> Column:
    """The leftmost matches that do not overlap, as structs of `kind`, `start`, `end` in code points, and `value`.

    Splitting at the pattern gives the gaps between the matches, and the running length of both gives their places.
    """

    def located(values: Column) -> Column:
        def span(value: Column, end: Column) -> Column:
            place = (end - F.length(value)).alias("start"), end.alias("end")
            return F.struct(F.lit(kind).alias("kind"), *place, value.alias("value"))

        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        return F.when(F.size(values) > 0, F.zip_with(values, ends, span)).otherwise(
            F.array()
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def find_identifiers(
    text: Column, kinds: dict[str, IdentifierKind] = IDENTIFIER_KINDS
) -> Column:
    """The valid `matches` of each kind in turn. Those of different kinds may overlap."""

    def of_kind(name: str, kind: IdentifierKind) -> Column:
        valid = F.filter(
            find_matches(text, kind.pattern, name),
            lambda span: kind.valid(span["value"]),
        )
        return F.when(kind.cue(text), valid).otherwise(F.array())

    return F.concat(*(of_kind(name, kind) for name, kind in kinds.items()))
