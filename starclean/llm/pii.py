"""Format-preserving pseudonyms for personal data, in native expressions only.

Each value that passes its kind's validation is replaced by another valid value of the same shape,
through a keyed permutation. Equal values therefore stay equal across documents and runs, different
ones stay different, and no table of values is built, shuffled or kept.
"""

import string
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    format_string,
    get,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from starclean.llm.feistel import Cipher, let

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
# Supported date formats. The first one that parses a value is also used to format its pseudonym.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)
# A match must not be part of a longer word or dotted number, but may be followed by an ISO time.
_BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
_AFTER = r"(?!(?!T\d\d:)[A-Za-z0-9]|\.\d)"
# Lowercase ASCII, accented Latin, Greek and Cyrillic letters.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = (
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *map(str.upper, _LOWERCASE_ALPHABETS),
)
_ALPHABET_CHAR_PATTERN = f"[{''.join(_ALPHABETS)}]"
_STANDARD_CARD_LENGTH = 16


class PiiKind(NamedTuple):
    """A PII kind's regex and pseudonymization function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern),
        replacements.cast("array<string>"),
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return array_join(segments, "")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(text, pattern).cast("array<bigint>")


def _permute_decimal(digits: Column, cipher: Cipher) -> Column:
    return cipher.permute(digits, array_repeat(lit(10), size(digits)))


def _permute_characters(value: Column, cipher: Cipher) -> Column:
    """Substitute characters within their own alphabet and case, leaving unsupported ones as is."""

    def get_alphabet(char: Column) -> Column:
        return F.filter(
            lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(char)
        )[0]

    def substitute_char(char: Column, index: Column) -> Column:
        return substring(get_alphabet(char), index.cast("int") + 1, 1)

    def permute_chars(chars: Column) -> Column:
        indices = transform(chars, lambda char: position(char, get_alphabet(char)) - 1)
        radices = transform(chars, lambda char: length(get_alphabet(char)))
        return zip_with(chars, cipher.permute(indices, radices), substitute_char)

    return _replace_matches(
        value,
        _ALPHABET_CHAR_PATTERN,
        let(_extract_matches(value, _ALPHABET_CHAR_PATTERN), permute_chars),
    )


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Permute everything except the top-level domain, regardless of case."""
    permuted_prefix = _permute_characters(regexp_extract(value, r"^(.*)\.", 1), cipher)
    return concat_ws(".", permuted_prefix, substring_index(value, ".", -1))


def _luhn_check_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    weighted_digits = transform(reverse(digits), apply_weight)
    total = aggregate(weighted_digits, lit(0).cast("bigint"), lambda acc, x: acc + x)
    return pmod(-total, lit(10))


def _pseudonymize_card(value: Column, cipher: Cipher, mistyped: bool = False) -> Column:
    """Permute a card number, preserving its first digit (the network) and its Luhn check result."""

    def permute_digits(digits: Column) -> Column:
        n_digits = size(digits)
        checksum_error = element_at(digits, -1) - _luhn_check_digit(
            F.slice(digits, 1, n_digits - 1)
        )

        def append_check_digit(payload: Column) -> Column:
            return array_append(
                payload, pmod(_luhn_check_digit(payload) + checksum_error, lit(10))
            )

        account = _permute_decimal(F.slice(digits, 2, n_digits - 2), cipher)
        new_digits = let(array_prepend(account, digits[0]), append_check_digit)
        should_replace = (checksum_error == 0) | (
            lit(mistyped) & (n_digits == _STANDARD_CARD_LENGTH)
        )
        return when(should_replace, _replace_matches(value, r"\d", new_digits))

    return let(_extract_numbers(value), permute_digits)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    chars = _extract_matches(concat(account, country, lit("00")), r"\w")
    return lpad(
        (98 - aggregate(chars, lit(0), update_remainder)).cast("string"), 2, "0"
    )


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Permute a valid IBAN and recompute its check digits, keeping the country and bank letters."""
    country = value.substr(1, 2)
    check_digits = value.substr(3, 2)
    account = value.substr(5, 64)
    permuted = _replace_matches(
        account, r"\d", _permute_decimal(_extract_numbers(account), cipher)
    )
    new_iban = let(
        permuted, lambda bban: concat(country, _iban_check_digits(country, bban), bban)
    )
    return when(check_digits == _iban_check_digits(country, account), new_iban)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Permute the last ten digits, giving the same result with or without a country code."""

    def permute_digits(digits: Column) -> Column:
        prefix_length = greatest(size(digits) - 10, value.startswith("+").cast("int"))
        permuted = _permute_decimal(F.slice(digits, prefix_length + 1, 10), cipher)
        return _replace_matches(
            value, r"\d", concat(F.slice(digits, 1, prefix_length), permuted)
        )

    return let(_extract_numbers(value), permute_digits)


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Permute an SSN within the valid ranges: area 001-899 except 666, nonzero group and serial."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(cipher.permute(ranks, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Permute IPv4 octets, which must be at most 255, preserving digit counts and leading zeros."""

    def get_lower_bound(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def get_radix(octet: Column) -> Column:
        return when(octet < 10, 10).when(octet < 100, 90).otherwise(156)

    def permute_octets(octets: Column) -> Column:
        ranks = transform(octets, lambda octet: octet - get_lower_bound(octet))
        permuted = cipher.permute(ranks, transform(octets, get_radix))
        new_octets = zip_with(
            octets, permuted, lambda octet, rank: get_lower_bound(octet) + rank
        )
        return when(
            array_max(octets) <= 255,
            _replace_matches(value, r"[1-9]\d*|0\b", new_octets),
        )

    return let(_extract_numbers(value, r"\d+"), permute_octets)


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Map a valid date in 1900-2099 to another date in that range, consistently across formats."""
    n_days = (_LAST_DAY - _FIRST_DAY).days + 1

    def permute_date(parsed_dates: Column) -> Column:
        def format_date(new_date: Column) -> Column:
            formats = enumerate(_DATE_FORMATS)
            return coalesce(
                *(
                    when(parsed_dates[i].isNotNull(), date_format(new_date, fmt))
                    for i, fmt in formats
                )
            )

        day_offset = datediff(get(array_compact(parsed_dates), 0), lit(_FIRST_DAY))
        new_date = date_add(
            lit(_FIRST_DAY), cipher.permute_below(day_offset, n_days).cast("int")
        )
        return when(day_offset.between(0, n_days - 1), let(new_date, format_date))

    return let(array(*(try_to_date(value, fmt) for fmt in _DATE_FORMATS)), permute_date)


# If two kinds match at the same position, the one listed first takes precedence. All quantifiers
# are bounded, so matching is linear in the text length.
PII_KINDS = {
    "email": PiiKind(
        r"[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "secret": PiiKind(
        r"(?=[\w-]{16})(?<=(?i:token|secret|key|password)\W{1,12})"
        r"(?=[A-Za-z_-]{0,127}+\d)[\w-]{16,128}",
        _permute_characters,
    ),
    "iban": PiiKind(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4})(?: [A-Z\d]{3}\d){1,6}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": PiiKind(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "social_security": PiiKind(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": PiiKind(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    "ip_address": PiiKind(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "date": PiiKind(
        r"\d{4}[-/]\d\d[-/]\d\d|\d\d?[-/.]\d\d?[-/.]\d{4}"
        rf"|(?:{_MONTH} \d\d?,|\d\d? {_MONTH}) \d{{4}}",
        _pseudonymize_date,
    ),
}


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Collection[str] = tuple(PII_KINDS),
    restore: bool = False,
    mistyped_cards: bool = False,
) -> DataFrame:
    """Pseudonymize PII in ``text`` and list each replaced value's kind, in order, in ``pii_kinds``.

    Values that fail validation, such as 16-digit numbers that fail the Luhn check, are unchanged.
    A card number with one wrong digit is still sensitive, so ``mistyped_cards`` maps these numbers
    to others that also fail the check and never collide with the pseudonym of a valid number.

    With ``restore``, the same ``secret`` recovers the original values, except for dates with an
    ambiguous format. Keys derived from the secret appear in the query plan, so treat Spark logs as
    being as sensitive as the secret itself.

    Null text stays null and has no kinds. All rows, including duplicates, and all other columns are
    preserved; an existing ``pii_kinds`` column is overwritten. Empty input returns no rows.
    """
    if not secret or not kinds or not set(kinds) <= PII_KINDS.keys():
        raise ValueError(
            f"Give a secret and one or more of these kinds: {', '.join(PII_KINDS)}."
        )
    enabled_kinds = {name: kind for name, kind in PII_KINDS.items() if name in kinds}
    if mistyped_cards and "card" in enabled_kinds:
        enabled_kinds["card"] = PiiKind(
            PII_KINDS["card"].pattern, partial(_pseudonymize_card, mistyped=True)
        )
    pattern = f"{_BEFORE}(?:{'|'.join(f'({kind.pattern})' for kind in enabled_kinds.values())}){_AFTER}"
    # Secrets are identified by the preceding words, so capture which kind matched during the scan.
    group_refs = "\0".join(f"${group}" for group in range(1, len(enabled_kinds) + 1))

    def build_finding(groups: Column) -> Column:
        branches = []
        for i, (name, kind) in enumerate(enabled_kinds.items()):
            cipher = Cipher.derived(secret, name, restore)
            finding = struct(
                lit(name).alias("kind"),
                groups[i].alias("value"),
                kind.pseudonym(groups[i], cipher).alias("pseudonym"),
            )
            branches.append(when(groups[i] != "", finding))
        return coalesce(*branches)

    def build_findings(parts: Column) -> Column:
        stride = len(enabled_kinds) + 1
        match_ends = F.filter(
            sequence(lit(1), size(parts), lit(stride)), lambda pos: pos > 1
        )
        groups = transform(
            match_ends,
            lambda pos: F.slice(parts, pos - len(enabled_kinds), len(enabled_kinds)),
        )
        return transform(groups, build_finding)

    text = col("text")
    # NUL delimits the capture groups, so replace any NUL in the text with another control character.
    delimited_text = regexp_replace(
        replace(text, lit("\0"), lit("\1")), pattern, f"\0{group_refs}\0"
    )
    findings_expr = when(
        text.rlike(r"[\d@]"), let(split(delimited_text, "\0"), build_findings)
    )
    findings = col("pii_kinds")
    replacements = transform(
        findings, lambda finding: coalesce(finding.pseudonym, finding.value)
    )
    replaced_kinds = F.filter(
        findings, lambda finding: finding.pseudonym.isNotNull()
    ).kind
    return docs.withColumn("pii_kinds", findings_expr).withColumns(
        {
            "text": when(
                size(findings) > 0, _replace_matches(text, pattern, replacements)
            ).otherwise(text),
            "pii_kinds": coalesce(replaced_kinds, array().cast("array<string>")),
        }
    )
