"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is encoded as an array of symbols, each with its own radix, and permuted by a keyed Feistel network. Card
numbers and dates stay valid, equal values get the same pseudonym in every document, distinct values never collide,
and the mapping is reversible with the key. Only row-level Spark built-in functions are used, so no shuffle or lookup
table is needed.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    month,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    year,
    zip_with,
)

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class PiiFormat:
    """Detection, validation and encoding rules for one kind of PII.

    pattern: regex that finds candidates. It must match a pseudonym wherever it matched the original value.
    valid: checks whether a candidate is a valid value.
    read: encodes a valid value as an array of (``symbol``, ``radix``) structs.
    write: rebuilds the value from replacement symbols, preserving its format.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside lambdas, Spark would re-evaluate it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def _symbol(value: Column, radix: Column | int) -> Column:
    return struct(value.cast("int").alias("symbol"), lit(radix).alias("radix"))


def _all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return _all(value, pattern).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``value`` with the corresponding element of ``replacements``."""
    segments = split(value, pattern)
    replacement_strings = replacements.cast("array<string>")
    return array_join(
        zip_with(
            segments,
            replacement_strings,
            lambda segment, repl: concat_ws("", segment, repl),
        ),
        "",
    )


def _to_decimal_symbols(digits: Column) -> Column:
    return transform(digits, lambda digit: _symbol(digit, 10))


def _skip_first(items: Column, count: Column | int) -> Column:
    return F.filter(items, lambda _, index: index >= count)


def _luhn_sum(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(digits),
        lambda digit, index: when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _write_card(value: Column, symbols: Column) -> Column:
    payload = concat(F.slice(_extract_numbers(value), 1, 1), symbols)
    return _replace_matches(
        value,
        "[0-9]",
        array_append(payload, pmod(-_luhn_sum(array_append(payload, 0)), 10)),
    )


# Preserve the first digit (the major industry identifier) and recompute the Luhn check digit.
CARD = PiiFormat(
    "card",
    r"\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    lambda value: _luhn_sum(_extract_numbers(value)) % 10 == 0,
    lambda value: _let(
        _extract_numbers(value),
        lambda digits: _to_decimal_symbols(F.slice(digits, 2, size(digits) - 2)),
    ),
    _write_card,
)


def _iban_remainder(value: Column) -> Column:
    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    numbers = transform(
        _all(rotated, "[A-Z0-9]"), lambda sign: conv(sign, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _write_iban(value: Column, symbols: Column) -> Column:
    def set_check_digits(iban: Column) -> Column:
        return overlay(iban, format_string("%02d", 98 - _iban_remainder(iban)), 3)

    return _let(
        _replace_matches(value, "[0-9]", concat(lit([0, 0]), symbols)), set_check_digits
    )


# Preserve letters and recompute the two check digits.
IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?<=\d)",
    lambda value: (_iban_remainder(value) == 1)
    & substring(value, 3, 2).between("02", "98"),
    lambda value: _to_decimal_symbols(_skip_first(_extract_numbers(value), 2)),
    _write_iban,
)


def _read_ssn(value: Column) -> Column:
    area, group, serial = (
        _extract_numbers(value, "[0-9]+")[index] for index in range(3)
    )
    return array(
        _symbol(area - 1 - (area > 666).cast("int"), 898),
        _symbol(group - 1, 99),
        _symbol(serial - 1, 9999),
    )


def _write_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


# United States social security numbers: no part is zero, and areas 666 and 900 to 999 are not issued.
SSN = PiiFormat(
    "ssn",
    r"\d{3}-\d\d-\d{4}",
    lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    _read_ssn,
    _write_ssn,
)

# Country calling codes: 1 and 7 have one digit, the listed ranges have two, and all others have three.
_COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"


def _country_digits(value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    code_length = length(regexp_extract(digits, _COUNTRY_CODE, 0))
    return when(value.startswith("+"), code_length).otherwise(length(digits) - 10)


# Match ten digits in North American format, or a plus sign and 8 to 15 digits. Preserve the country code.
PHONE = PiiFormat(
    "phone",
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ -]?\(?\d){7,14}(?![./-]\d)",
    lambda _: lit(True),
    lambda value: _let(
        _country_digits(value),
        lambda code_length: _to_decimal_symbols(
            _skip_first(_extract_numbers(value), code_length)
        ),
    ),
    lambda value, symbols: _replace_matches(
        value,
        "[0-9]",
        concat(F.slice(_extract_numbers(value), 1, _country_digits(value)), symbols),
    ),
)


def _octet_range_start(octet: Column) -> Column:
    return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _read_octet(octet: Column) -> Column:
    return _symbol(
        octet - _octet_range_start(octet),
        when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )


def _write_ipv4(value: Column, symbols: Column) -> Column:
    octets = zip_with(
        _extract_numbers(value, "[0-9]+"),
        symbols,
        lambda octet, symbol: _octet_range_start(octet) + symbol,
    )
    return array_join(octets.cast("array<string>"), ".")


# Preserve the number of digits in each octet.
IPV4 = PiiFormat(
    "ipv4",
    r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    lambda value: (array_max(_extract_numbers(value, "[0-9]+")) <= 255)
    & ~value.rlike(r"(?<!\d)0\d"),
    lambda value: transform(_extract_numbers(value, "[0-9]+"), _read_octet),
    _write_ipv4,
)

# The years 1900 to 2099 have 73,049 days, which factors as 17 * 4,297.
_FIRST_DAY = "1900-01-01"
_LAST_DAY = "2099-12-31"
_DAY_RADICES = (17, 4297)
# Maps each separator to the (year, month, day) field indices and the output format string.
_DATE_FORMATS = {
    "-": ((0, 1, 2), "%1$04d-%2$02d-%3$02d"),
    ".": ((2, 1, 0), "%3$02d.%2$02d.%1$04d"),
    "/": ((2, 0, 1), "%2$02d/%3$02d/%1$04d"),
}


def _parse_date(value: Column) -> Column:
    def to_iso_date(parts: Column) -> Column:
        return coalesce(
            *(
                when(
                    value.contains(separator),
                    concat_ws("-", *(parts[index] for index in indices)),
                )
                for separator, (indices, _) in _DATE_FORMATS.items()
            )
        )

    return _let(_all(value, "[0-9]+"), to_iso_date).try_cast("date")


def _read_date(value: Column) -> Column:
    high_radix, low_radix = _DAY_RADICES
    days = datediff(_parse_date(value), lit(_FIRST_DAY).cast("date"))
    return _let(
        days,
        lambda day: array(
            _symbol(floor(day / low_radix), high_radix),
            _symbol(day % low_radix, low_radix),
        ),
    )


def _write_date(value: Column, symbols: Column) -> Column:
    date = date_add(
        lit(_FIRST_DAY).cast("date"), symbols[0] * _DAY_RADICES[1] + symbols[1]
    )
    return coalesce(
        *(
            when(
                value.contains(separator),
                format_string(date_format, year(date), month(date), F.day(date)),
            )
            for separator, (_, date_format) in _DATE_FORMATS.items()
        )
    )


DATE = PiiFormat(
    "date",
    r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}",
    lambda value: _parse_date(value).between(_FIRST_DAY, _LAST_DAY),
    _read_date,
    _write_date,
)

_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
]
_CHAR_PATTERN = f"[{''.join(_ALPHABETS)}]"


def _email_local_part(value: Column) -> Column:
    return substring_index(value, "@", 1)


def _alphabet_of(sign: Column) -> Column:
    return F.filter(lit(_ALPHABETS), lambda alphabet: alphabet.contains(sign))[0]


def _read_char(sign: Column) -> Column:
    return _let(
        _alphabet_of(sign),
        lambda alphabet: _symbol(position(sign, alphabet) - 1, length(alphabet)),
    )


def _write_email(value: Column, symbols: Column) -> Column:
    def decode_char(sign: Column, symbol: Column) -> Column:
        return substring(_alphabet_of(sign), symbol + 1, 1)

    chars = zip_with(
        _all(_email_local_part(value), _CHAR_PATTERN), symbols, decode_char
    )
    return concat_ws(
        "@",
        _replace_matches(_email_local_part(value), _CHAR_PATTERN, chars),
        substring_index(value, "@", -1),
    )


# Replace each Latin letter or digit in the local part with one from the same alphabet. Preserve the domain.
EMAIL = PiiFormat(
    "email",
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,126}",
    lambda value: _email_local_part(value).rlike(_CHAR_PATTERN),
    lambda value: transform(_all(_email_local_part(value), _CHAR_PATTERN), _read_char),
    _write_email,
)

FORMATS = (EMAIL, IBAN, CARD, SSN, PHONE, IPV4, DATE)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace valid PII values in ``text`` with pseudonyms and list the kind of each in ``replaced``.

    All rows and columns are returned, and text length and punctuation are preserved. Differently formatted versions
    of a value, such as a card number with and without spaces, get the same pseudonym in their respective formats.
    Candidates that fail validation are left unchanged. When matches overlap, the leftmost takes precedence, then the
    first format listed. As in any permutation, a value may map to itself by chance.

    Rows are processed independently, regardless of ID. Null and empty texts are unchanged, with no replacements.
    The key appears in the query plan, so keep event logs as private as the key.
    """
    return _permute_texts(docs, key, formats, backwards=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Undo ``pseudonymise``, given the same key and formats."""
    return _permute_texts(docs, key, formats, backwards=True)


def _permute_texts(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], backwards: bool
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    # Do not match inside a longer word, but allow a date to be followed by an ISO 8601 time.
    pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in formats)})(?=T\d\d:|[^A-Za-z0-9]|\z)"

    def dispatch_by_kind(
        kind: Column, handler: Callable[[PiiFormat], Column]
    ) -> Column:
        return coalesce(*(when(kind == fmt.kind, handler(fmt)) for fmt in formats))

    def classify_match(value: Column) -> Column:
        regex_checks = [value.rlike(rf"^(?:{fmt.pattern})\z") for fmt in formats]
        kinds = (
            when(is_match, when(fmt.valid(value), fmt.kind))
            for is_match, fmt in zip(regex_checks, formats)
        )
        return struct(value.alias("value"), coalesce(*kinds).alias("kind"))

    def permute_match(match: Column) -> Column:
        symbols = dispatch_by_kind(match.kind, lambda fmt: fmt.read(match.value))
        permuted = _let(
            symbols, lambda encoded: _apply_feistel(encoded, key, match.kind, backwards)
        )
        decoded = _let(
            permuted,
            lambda new_symbols: dispatch_by_kind(
                match.kind, lambda fmt: fmt.write(match.value, new_symbols)
            ),
        )
        return when(match.kind.isNull(), match.value).otherwise(decoded)

    text = col("row.text")
    # Prefilter on a digit or at sign: every candidate contains one, and the check is much cheaper than the full regex.
    matches = when(
        text.rlike("[0-9@]"), transform(_all(text, pattern), classify_match)
    ).otherwise(array())
    rows = (
        docs.drop("replaced")
        .select(struct("*").alias("row"))
        .withColumn("found", matches)
    )
    new_text = when(size("found") == 0, text).otherwise(
        _replace_matches(text, pattern, transform("found", permute_match))
    )
    rows = rows.withColumn("row", col("row").withField("text", new_text))
    return rows.select("row.*", array_compact("found.kind").alias("replaced"))


def _apply_feistel(encoded: Column, key: str, kind: Column, backwards: bool) -> Column:
    """Apply a keyed Feistel network to the encoded symbols, or its inverse if ``backwards`` is set.

    Even and odd indices form the two halves. Each round shifts one half by a keyed digest of the other.
    """
    rounds, sign = (
        (range(FEISTEL_ROUNDS - 1, -1, -1), -1)
        if backwards
        else (range(FEISTEL_ROUNDS), 1)
    )

    def apply_round(symbols: Column, round_index: Column) -> Column:
        fixed_half = F.filter(symbols, lambda _, index: index % 2 != round_index % 2)
        message = concat_ws(
            "|",
            kind,
            *(part.cast("string") for part in (encoded.radix, round_index, fixed_half)),
        )
        digest = sha2(concat(lit(key), sha2(concat(lit(key), message), 256)), 256)

        def shift_half(seed: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                radix = encoded[index].radix
                shifted = pmod(
                    symbol + sign * pmod(xxhash64(seed, index), radix), radix
                ).cast("int")
                return when(index % 2 == round_index % 2, shifted).otherwise(symbol)

            return transform(symbols, shift_symbol)

        return _let(digest, shift_half)

    return aggregate(lit(list(rounds)), encoded.symbol, apply_round)
