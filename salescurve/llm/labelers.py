"""PII entity types and the weak-supervision labeling functions that vote on candidate spans.

A labeling function returns 1 (PII), -1 (not PII) or 0 (abstain). All patterns run in linear time
and without recursion, so a long run of digits or letters cannot stall a task or overflow its stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Gazetteers: common given names, street suffixes, top-level domains, calling codes,
# card network prefixes, IBAN country codes and access token prefixes.
GIVEN_NAMES = (
    "Alejandro|Alice|Ana|Andrew|Anna|Anne|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Claire|"
    "Daniel|David|Elena|Elizabeth|Emily|Emma|Fatima|Francisco|François|Hans|Isabel|Jacques|James|"
    "Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Jürgen|Karl|Klaus|Laura|"
    "Linda|Louis|Lucía|Luis|Manuel|Maria|María|Marie|Mary|Matthew|Michael|Michel|Miguel|"
    "Mohammed|Monika|Nathalie|Patricia|Paul|Pedro|Peter|Philippe|Pierre|Priya|Richard|Robert|"
    "Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
STREET_WORDS = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|io|co|uk|us|ca|de|at|ch|fr|es|mx|it|nl"
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
CARD_PREFIXES = "4|5[1-5]|2[2-7]|3[47]|35|6011|62|65"
IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
TOKEN_PREFIXES = "AKIA|AIza|gh[pousr]_|glpat-|sk[-_]|xox[abp]-"

# Context words before a span that indicate a non-personal identifier or name.
NEGATIVE_CUES = (
    "version|release|build|commit|checksum|sha\\d*|md5|isbn|order|invoice|serial|sku|part|model|"
    "section|chapter|page|ref|reference|tracking|patent"
)

# Matches documentation placeholders, a single repeated digit, or a repeated word.
PLACEHOLDER_PATTERN = r"(?i)xxxx|changeme|your[_-]|lorem ipsum|^\D*+(\d)(?:\D*+\1)++\D*+$|^(\p{L}++) \2(?!\p{L})"


@dataclass(frozen=True)
class EntityType:
    """Detection and labeling rules for one PII entity type.

    `pattern` extracts candidates from texts that match the cheap `hint` prefilter. `form` validates
    a candidate's format, `gazetteer` matches known values, and `cues` lists context words that may
    precede it. A candidate that fails `check` is never PII; for a `base` type, all others are.
    """

    name: str
    hint: str
    pattern: str
    cues: str
    form: str | None = None
    gazetteer: str | None = None
    check: Callable[[Column], Column] | None = None
    base: bool = False


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]++", "")


def _is_ip(span: Column) -> Column:
    return span.rlike(r"^(?:(?:0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d\d?)|0++)(?:\.|$)){4}$")


def _is_card(span: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(span)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(span)).between(12, 19), passes_luhn).otherwise(
        False
    )


def _is_phone(span: Column) -> Column:
    return length(_extract_digits(span)).between(9, 15)


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = regexp_replace(translate(span, " ", ""), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_mod97) == 1


_CARD_CUES = "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
_EMAIL_CUES = "e-?mail|mailto|contact|write|reach|correo|courriel"
_PHONE_CUES = "tel|phone|telephone|call|mobile|cell|fax|telefon|teléfono|téléphone"
_LOCAL_PART = "[A-Za-z0-9._%+-]"

# `\G|(?<!...)` skips start positions inside a run that already failed, without changing the matches.
ENTITY_TYPES = (
    EntityType(
        "email",
        hint="@",
        pattern=rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_EMAIL_CUES,
        form=r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,24}$",
        gazetteer=rf"(?i)\.(?:{TOP_LEVEL_DOMAINS})$",
        base=True,
    ),
    EntityType(
        "ip",
        hint=r"\d",
        pattern=r"\d(?<!\d\d)\d*+(?:\.\d++){3}",
        cues="ip|host|server|address|client|login",
        form=r"^(?:(?:0|[1-9]\d{0,2})(?:\.|$)){4}$",
        check=_is_ip,
        base=True,
    ),
    EntityType(
        "card",
        hint=r"\d",
        pattern=r"\d(?:[ -]?\d){11,}+",
        cues=_CARD_CUES,
        form=r"^(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))$",
        gazetteer=f"^(?:{CARD_PREFIXES})",
        check=_is_card,
        base=True,
    ),
    EntityType(
        "phone",
        hint=r"\d",
        pattern=r"\+\d[ ().0-9-]+\d",
        cues=_PHONE_CUES,
        form=r"^\+\d{1,15}+(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{1,10}+){0,6}$",
        gazetteer=rf"^\+(?:{CALLING_CODES})",
        check=_is_phone,
        base=True,
    ),
    # Handle adjacent numbers, which the base patterns match as a single span and then reject.
    EntityType(
        "card_number",
        hint=r"\d",
        pattern=r"\d(?<!\d\d)(?:\d{12,18}+|\d{3}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)",
        cues=_CARD_CUES,
        gazetteer=f"^(?:{CARD_PREFIXES})",
        check=_is_card,
    ),
    EntityType(
        "phone_number",
        hint=r"\d",
        pattern=r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?|\d{1,4}[ .-]?)\d{3,4}[ .-]?\d{3,4}(?!\d)",
        cues=_PHONE_CUES,
        gazetteer=rf"^\+(?:{CALLING_CODES})",
        check=_is_phone,
    ),
    EntityType(
        "spelled_email",
        hint=r"[\[(][Aa][Tt][\])]",
        pattern=(
            rf"(?i)(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[\[(]at[\])] ?[a-z0-9-]++"
            r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z0-9-]++)++"
        ),
        cues=_EMAIL_CUES,
        form=r"^[A-Za-z0-9].*\W[A-Za-z]{2,24}$",
        gazetteer=rf"(?i)\W(?:{TOP_LEVEL_DOMAINS})$",
    ),
    EntityType(
        "local_phone",
        hint=r"\d",
        pattern=r"(?<![\d+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}+(?:[ .-]\d{2,8}+\b){0,3}+",
        cues=_PHONE_CUES,
        form=r"^(?:(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}|\(?0[1-9].{8,})$",
        check=lambda span: length(_extract_digits(span)).between(9, 11),
    ),
    EntityType(
        "ssn",
        hint=r"\d",
        pattern=r"\d(?<![\d-]\d)\d\d[ -]\d\d[ -]\d{4}(?![\d-])",
        cues="ssn|social security",
        form=r"^\d{3}-\d\d-\d{4}$",
        check=lambda span: ~span.rlike(r"^(?:000|666|9)|\D00\D|0000$"),
    ),
    EntityType(
        "iban",
        hint=r"\d",
        pattern=r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?\d{1,3})?+",
        cues="iban|account|konto|compte|cuenta",
        gazetteer=f"^(?:{IBAN_COUNTRIES})",
        check=_is_iban,
    ),
    EntityType(
        "credential",
        hint=r"\d|AKIA",
        pattern=r"(?<![\w-])(?=AKIA|[A-Za-z_-]*+\d)[\w-]{16,}+",
        cues="password|passwd|secret|token|key|bearer|passwort|contraseña",
        form=r"^(?=\d*+\D)(?:[A-Za-z]{2,5}[_-]){0,2}[A-Za-z0-9]{16,200}$",
        gazetteer=f"^(?:{TOKEN_PREFIXES})",
    ),
    EntityType(
        "address",
        hint=r"\d",
        pattern=r"\d(?<![\w.-]\d)\d{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        cues="address|lives|living|resides|ship to|deliver to",
        form=rf"^[1-9].* (?:{STREET_WORDS})$",
        gazetteer=rf" (?:{STREET_WORDS})\b",
    ),
    EntityType(
        "name",
        hint=r" \p{Lu}",
        pattern=r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+",
        cues="mr|mrs|ms|dr|prof|herr|frau|mme|sr|sra|dear|name|named|signed",
        gazetteer=f"(?:^| )(?:{GIVEN_NAMES}) ",
    ),
)


def lookup_by_entity_type(
    type_idx: Column, get_value: Callable[[EntityType], Column | None]
) -> Column:
    """Return the value for the entity type at `type_idx` in `ENTITY_TYPES`, or null if it has none."""
    cases = [
        (i, value)
        for i, entity_type in enumerate(ENTITY_TYPES)
        if (value := get_value(entity_type)) is not None
    ]
    return coalesce(*(when(type_idx == i, value) for i, value in cases))


def _binary_vote(condition: Column) -> Column:
    return coalesce(2 * condition.cast("int") - 1, lit(0))


def _vote_if(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def _has_preceding_cue(span: Column, cues: str, max_gap: int) -> Column:
    return span.before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}}).{{0,{max_gap}}}\z"
    )


def _label_by_format(span: Column) -> Column:
    return _binary_vote(
        lookup_by_entity_type(
            span.kind,
            lambda entity_type: entity_type.form and span.text.rlike(entity_type.form),
        )
    )


def _label_by_checksum(span: Column) -> Column:
    return _binary_vote(span.passes)


def _label_by_placeholder(span: Column) -> Column:
    return _vote_if(span.text.rlike(PLACEHOLDER_PATTERN), -1)


def _label_by_gazetteer(span: Column) -> Column:
    in_gazetteer = lookup_by_entity_type(
        span.kind,
        lambda entity_type: entity_type.gazetteer
        and span.text.rlike(entity_type.gazetteer),
    )
    return _vote_if(in_gazetteer, 1)


def _label_by_cue(span: Column) -> Column:
    return _vote_if(
        lookup_by_entity_type(
            span.kind,
            lambda entity_type: _has_preceding_cue(span, entity_type.cues, 12),
        ),
        1,
    )


def _label_by_negative_cue(span: Column) -> Column:
    return _vote_if(_has_preceding_cue(span, NEGATIVE_CUES, 9), -1)


def _label_by_boundary(span: Column) -> Column:
    is_partial_token = span.before.rlike(r"(?:[\p{L}\d/]|\d[.-])\z") | span.after.rlike(
        r"^(?:\w|[.-]\d)"
    )
    return _vote_if(is_partial_token, -1)


# Each labeling function takes a span struct with `kind` (entity type index), `text`, `passes` (the
# result of the entity type's check), and the surrounding context in `before` and `after`.
LABELERS = {
    "form": _label_by_format,
    "checksum": _label_by_checksum,
    "placeholder": _label_by_placeholder,
    "gazetteer": _label_by_gazetteer,
    "cue": _label_by_cue,
    "counter_cue": _label_by_negative_cue,
    "run_on": _label_by_boundary,
}
