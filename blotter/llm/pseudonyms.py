"""Replace PII with format-preserving pseudonyms, using only Spark expressions and no shuffle.

A regex finds candidates, validation filters out false positives, and a keyed Feistel permutation maps each valid
value to another valid value of the same kind. The mapping is deterministic and one-to-one, so equal values stay
linked across documents and runs, distinct values never collide, and no lookup table of originals is stored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.expressions import let
from blotter.llm.feistel import FeistelCipher

# Do not match a number that is part of a word, a longer number or a decimal fraction.
BEFORE = r"(?<!\w)(?<!\d\.)"
AFTER = r"(?!\w|\.\d)"

EMAIL_LOCAL_CHAR = r"[\w.%+\-À-ɏ]"
OCTET = r"(?:0|[1-9]\d{0,2})"
MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"

# Do not match a hexadecimal address inside a longer sequence of groups, such as a key fingerprint.
HEX_PAIR = "[0-9A-Fa-f]{2}"
HEX_GROUP = "[0-9A-Fa-f]{1,4}"
HEX_BEFORE = rf"(?={HEX_GROUP}:)(?<!\b{HEX_GROUP}:)"
HEX_AFTER = r"(?!\w|:[\w:]|\.\d)"

PHONE_PATTERNS = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+[1-9](?:[ -]?\d){7,14}",
    r"\+[1-9]\d{0,2} ?\(\d{1,4}\)(?:[ -]?\d){6,11}",
)

# Minimum value and number of possible values for IPv4 octets with one, two and three digits.
OCTET_LEAST = [0, 10, 100]
OCTET_RADICES = [10, 90, 156]

# A social security number has an area from 001 to 899 (excluding 666), a group from 01 and a serial from 0001.
UNUSED_AREA, SSN_RADICES = 666, [898, 99, 9999]

# The years 1900 to 2099 span 17 * 4297 days. Ambiguous dates are parsed with the first matching format.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = [17, 4297]
DATE_FORMATS = {
    r"\d{4}[-/]\d\d[-/]\d\d": ["yyyy-MM-dd", "yyyy/MM/dd"],
    r"\d\d?[.-]\d\d?[.-]\d{4}": ["dd.MM.yyyy", "d.M.yyyy", "d.MM.yyyy", "dd-MM-yyyy"],
    r"\d\d?/\d\d?/\d{4}": [
        "MM/dd/yyyy",
        "M/d/yyyy",
        "M/dd/yyyy",
        "dd/MM/yyyy",
        "d/M/yyyy",
    ],
    rf"{MONTH} \d\d?, \d{{4}}": [
        "MMMM d, yyyy",
        "MMM d, yyyy",
        "MMMM dd, yyyy",
        "MMM dd, yyyy",
    ],
    rf"\d\d?[ -]{MONTH}[ -]\d{{4}}": [
        "d MMMM yyyy",
        "d MMM yyyy",
        "dd MMMM yyyy",
        "dd MMM yyyy",
        "dd-MMM-yyyy",
    ],
}


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII. `pseudonym` maps a match of `pattern` to its replacement, or to null if the match is invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _strip_formatting(value: Column, digit_range: str = "0-9") -> Column:
    """Remove separators (anything but ASCII letters and digits in `digit_range`) and lowercase the result."""
    return F.lower(F.regexp_replace(value, f"[^{digit_range}A-Za-z]", ""))


def _restore_formatting(
    value: Column, unformatted: Column, digit_range: str = "0-9"
) -> Column:
    """Apply the separators and letter case of `value` to `unformatted`."""
    segments = F.regexp_extract_all(
        value, F.lit(f"[{digit_range}A-Za-z][^{digit_range}A-Za-z]*"), 0
    )

    def replace_first_char(segment: Column, new_char: Column) -> Column:
        is_upper = F.ascii(segment).between(ord("A"), ord("Z"))
        return F.concat(
            F.when(is_upper, F.upper(new_char)).otherwise(new_char),
            F.substr(segment, F.lit(2)),
        )

    new_segments = F.zip_with(
        segments, F.regexp_extract_all(unformatted, F.lit("."), 0), replace_first_char
    )
    return F.concat(
        F.regexp_extract(value, f"^[^{digit_range}A-Za-z]*", 0),
        F.array_join(new_segments, ""),
    )


def _luhn_check_digit(payload: Column) -> Column:
    digits = F.regexp_extract_all(F.reverse(payload), F.lit("."), 0).cast("array<int>")
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    weighted = F.transform(
        digits,
        lambda digit, index: F.when(index % 2 == 0, F.get(doubled, digit)).otherwise(
            digit
        ),
    )
    return F.pmod(
        -F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x), F.lit(10)
    ).cast("string")


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first digit (the card network) and a valid Luhn checksum."""
    digits = _strip_formatting(value)
    payload = F.left(digits, F.length(digits) - 1)
    permuted = F.concat(
        F.left(payload, F.lit(1)),
        cipher.characters(F.substr(payload, F.lit(2)), "card"),
    )
    with_checksum = let(
        permuted,
        lambda new_payload: F.concat(new_payload, _luhn_check_digit(new_payload)),
    )
    return F.when(
        digits.endswith(_luhn_check_digit(payload)),
        _restore_formatting(value, with_checksum),
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    characters = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit("."), 0
    )
    return F.format_string(
        "%02d", 98 - F.aggregate(characters, F.lit(0), update_remainder)
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and a valid mod-97 checksum."""
    iban = _strip_formatting(value)
    country = iban.substr(1, 2)
    check_digits = iban.substr(3, 2)
    account = F.substr(iban, F.lit(5))
    with_checksum = let(
        cipher.characters(account, "iban"),
        lambda bban: F.concat(_iban_check_digits(country, bban), bban),
    )
    return F.when(
        check_digits == _iban_check_digits(country, account),
        _restore_formatting(value, F.concat(country, with_checksum)),
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving the country code prefix: one digit in zones 1 and 7, otherwise two."""
    digits = _strip_formatting(value)
    prefix_length = (
        F.when(value.rlike(r"^\+[17]"), 1)
        .when(value.startswith("+"), 2)
        .otherwise(F.length(digits) - 10)
    )
    national_number = cipher.characters(F.substr(digits, prefix_length + 1), "phone")
    return _restore_formatting(
        value, F.concat(F.left(digits, prefix_length), national_number)
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (
        F.split_part(value, F.lit("-"), F.lit(part)).cast("int") for part in (1, 2, 3)
    )
    symbols = F.array(
        area - 1 - (area > UNUSED_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= UNUSED_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != UNUSED_AREA) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher.symbols(symbols, F.lit(SSN_RADICES), "ssn"), format_ssn)
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    lower_bounds, radices = (
        F.transform(octets, lambda octet: F.element_at(F.lit(lookup), F.length(octet)))
        for lookup in (OCTET_LEAST, OCTET_RADICES)
    )
    octet_values = octets.cast("array<int>")
    permuted = cipher.symbols(
        F.zip_with(octet_values, lower_bounds, lambda octet, low: octet - low),
        radices,
        "ip",
    )
    address = F.array_join(
        F.zip_with(
            permuted, lower_bounds, lambda symbol, low: (symbol + low).cast("string")
        ),
        ".",
    )
    return F.when(F.array_max(octet_values) <= 255, address)


def _pseudonymize_hex_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a hex address, preserving zeros so that its full and abbreviated forms map to the same address."""
    permuted = cipher.characters(
        _strip_formatting(value, "1-9"), "hex", digits="1-9", letters="a-f"
    )
    return _restore_formatting(value, permuted, "1-9")


def _pseudonymize_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv6 address. Compressed forms need 3-7 groups and a digit, to exclude scoped names in code."""
    n_groups = F.regexp_count(value, F.lit(HEX_GROUP))
    is_valid = ~value.contains("::") | (n_groups.between(3, 7) & value.rlike(r"\d"))
    return F.when(is_valid, _pseudonymize_hex_address(value, cipher))


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Map a date to another valid date. The mapping does not depend on the input format."""

    def parse_date(fmt: Column) -> Column:
        return F.try_to_timestamp(value, fmt).cast("date")

    def format_date(day: Column, fmt: Column) -> Column:
        # In slash-separated dates, a leading day of 12 or less would be parsed as the month, so put the month first.
        month_first_fmt = F.regexp_replace(fmt, "^(d+)/(M+)", "$2/$1")
        return F.call_function(
            "date_format", day, F.when(F.day(day) <= 12, month_first_fmt).otherwise(fmt)
        )

    def matches_format(fmt: Column) -> Column:
        return let(
            parse_date(fmt),
            lambda day: day.between(FIRST_DAY, last_day)
            & (format_date(day, fmt) == value),
        )

    def permute_date(fmt: Column) -> Column:
        offset = F.datediff(parse_date(fmt), F.lit(FIRST_DAY))
        permuted = cipher.symbols(
            F.array(F.floor(offset / low_radix), offset % low_radix),
            F.lit(DAY_RADICES),
            "date",
        )
        new_day = F.date_add(
            F.lit(FIRST_DAY),
            let(permuted, lambda symbols: symbols[0] * low_radix + symbols[1]),
        )
        return let(new_day, lambda day: format_date(day, fmt))

    high_radix, low_radix = DAY_RADICES
    last_day = FIRST_DAY + timedelta(high_radix * low_radix - 1)
    formats = F.coalesce(
        *(
            F.when(value.rlike(f"^{pattern}$"), F.lit(fmts))
            for pattern, fmts in DATE_FORMATS.items()
        )
    )
    return F.get(
        F.transform(F.slice(F.filter(formats, matches_format), 1, 1), permute_date), 0
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain and mapping each domain consistently."""
    mailbox, domain, tld = (
        _strip_formatting(F.regexp_extract(value, r"^([^@]*)@(.*)\.(.*)", part))
        for part in (1, 2, 3)
    )
    permuted = cipher.characters(mailbox, "mailbox"), cipher.characters(
        domain, "domain"
    )
    return _restore_formatting(value, F.concat(*permuted, tld))


PII_KINDS = (
    PiiKind(
        "email",
        rf"(?<!{EMAIL_LOCAL_CHAR}){EMAIL_LOCAL_CHAR}++@(?:[A-Za-z0-9-]++\.){{1,10}}[A-Za-z]{{2,}}",
        _pseudonymize_email,
    ),
    PiiKind(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|(?: [A-Z0-9]{{4}}){{3,7}}(?: \d{{1,3}})?){AFTER}",
        _pseudonymize_iban,
    ),
    PiiKind(
        "card",
        rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){AFTER}",
        _pseudonymize_card,
    ),
    PiiKind("ssn", rf"\d{{3}}-\d\d-\d{{4}}{AFTER}", _pseudonymize_ssn),
    PiiKind(
        "date",
        rf"(?:{'|'.join(DATE_FORMATS)})(?:{AFTER}|(?=T\d\d:))",
        _pseudonymize_date,
    ),
    PiiKind("ip_address", rf"{OCTET}(?:\.{OCTET}){{3}}{AFTER}", _pseudonymize_ipv4),
    PiiKind(
        "ip_address",
        rf"{HEX_BEFORE}(?:(?:{HEX_GROUP}:){{7}}{HEX_GROUP}|(?:{HEX_GROUP}:){{1,6}}(?::{HEX_GROUP}){{1,6}}){HEX_AFTER}",
        _pseudonymize_ipv6,
    ),
    PiiKind(
        "mac_address",
        rf"{HEX_BEFORE}{HEX_PAIR}(?::{HEX_PAIR}){{5}}{HEX_AFTER}",
        _pseudonymize_hex_address,
    ),
    PiiKind("phone", f"(?:{'|'.join(PHONE_PATTERNS)}){AFTER}", _pseudonymize_phone),
)


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Pseudonymize the PII in `text` and add a `pii_kinds` column listing the kind of each replaced value.

    Values keep their length, except for dates with a month name or without leading zeros. All other text is
    unchanged, including invalid matches. Anyone with the `secret` or access to the query plans can reverse this.

    Null text stays null and gets an empty `pii_kinds`. Rows are processed independently, so IDs, duplicate rows and
    other columns pass through. An existing `pii_kinds` column is overwritten.
    """
    result_df = docs.withColumn(
        "pii_kinds", replace_pii(F.col("text"), FeistelCipher(secret), kinds)
    )
    return result_df.withColumns(
        {"text": F.col("pii_kinds.text"), "pii_kinds": F.col("pii_kinds.kinds")}
    )


def pseudonymize_text(
    docs: DataFrame, secret: str, kinds: Sequence[PiiKind] = PII_KINDS
) -> DataFrame:
    """Like `pseudonymize`, but only update the `text` column."""
    return docs.withColumn(
        "text", replace_pii(F.col("text"), FeistelCipher(secret), kinds)["text"]
    )


def replace_pii(
    text: Column, cipher: FeistelCipher, kinds: Sequence[PiiKind] = PII_KINDS
) -> Column:
    """Return a struct of the pseudonymized `text` and the PII `kinds` found.

    The inverse cipher restores the originals. A date whose pseudonym matches two formats is restored in the first.
    """
    text = text.cast("string")
    pattern = f"{BEFORE}(?:{'|'.join(kind.pattern for kind in kinds)})"

    def pseudonymize_match(value: Column) -> Column:
        candidates = [
            F.when(
                value.rlike(f"^(?:{kind.pattern})$"),
                F.struct(
                    F.lit(kind.name).alias("kind"),
                    kind.pseudonym(value, cipher).alias("new"),
                ),
            )
            for kind in kinds
        ]
        return let(
            F.coalesce(*candidates),
            lambda match: F.struct(
                F.coalesce(match["new"], value).alias("text"),
                F.when(match["new"].isNotNull(), match["kind"]).alias("kind"),
            ),
        )

    def apply_replacements(replacements: Column) -> Column:
        segments = F.zip_with(
            F.split(text, pattern),
            replacements["text"],
            lambda gap, value: F.concat_ws("", gap, value),
        )
        return F.struct(
            F.array_join(segments, "").alias("text"),
            F.array_compact(replacements["kind"]).alias("kinds"),
        )

    pseudonymized = let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), pseudonymize_match),
        apply_replacements,
    )
    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    return F.when(text.rlike("[0-9@]"), pseudonymized).otherwise(unchanged)
