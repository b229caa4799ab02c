"""Personal data replaced by format-preserving pseudonyms.

Card numbers, telephone numbers, IPv4 addresses, dates, e-mail addresses and
credentials are found by one regular expression, checked (Luhn sum, octet range,
calendar), and replaced by a keyed permutation of their own format: a card number
becomes another valid card number, a date another date. The permutation is an
alternating Feistel network over the value's digits, each with its own radix, so
equal values get equal pseudonyms in every document, different values get
different ones, and nobody without the key can undo it.

Only DataFrame expressions are used. Texts without any match are returned as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Two centuries of days, 1900-01-01 to 2099-12-31: 73,049 = 17 x 4,297.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)

# An address is looked for only where its characters begin, so long runs of marks are read once.
EMAIL = r"(?<![._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CREDENTIAL = r"""(?i:password|passwd|secret|token|api[_-]?key)\s?[=:]\s?["']?[A-Za-z0-9_/+-]{8,}"""
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?:19|20)\d\d-\d\d-\d\d(?!\d)"
DATE_DAY_FIRST = r"\d\d(?:/\d\d/|\.\d\d\.)(?:19|20)\d\d(?!\d)"
PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
PHONE_ABROAD = r"\+[2-9]\d(?:[ .()-]{0,2}\d){6,12}(?!\d)"
OTHERS = "|".join([DATE_DAY_FIRST, CREDENTIAL, EMAIL, DATE, IPV4, PHONE])
# Numbers side by side, up to where another kind of value starts. Cards are looked for inside, as
# only the Luhn sum tells which of the numbers belong together.
NUMBERS = (r"(?=\d(?:[ -]?\d){12})\d++(?![A-Za-z])"
           rf"(?:[ -](?!{OTHERS})\d++(?![A-Za-z]))*+")
PRIVATE = rf"(?<![A-Za-z0-9])(?:{OTHERS}|{NUMBERS}|{PHONE_ABROAD})"
# Digits in the groups of a printed card number.
CARD_GROUPS = r"1[3-9]|4-4-4-4|4-6-5|4-6-4|4-4-5|4-3-3-3|4-4-4-4-3|6-13"
CARD = r"(?<![0-9A-Za-z])\d(?:[ -]?\d){12,18}(?![0-9A-Za-z])"
# First digits and lengths that card issuers use: Visa, Mastercard, American Express, Diners Club,
# Discover, JCB, UnionPay and Maestro. Other numbers pass the Luhn sum by chance, one in ten.
ISSUED = "|".join([
    r"4\d{12}(?:\d{3}){0,2}", r"5[1-5]\d{14}", r"(?:222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)\d{12}", r"3[47]\d{13}",
    r"3(?:0[0-5]|[689]\d)\d{11}", r"6(?:011|5\d\d|4[4-9]\d)\d{12}", r"35(?:2[89]|[3-8]\d)\d{12}", r"62\d{14,17}",
    r"(?:5018|5020|5038|5893|6304|6759|676[1-3])\d{9,15}"])
# Digits at a card's start that name its issuer.
ISSUER_DIGITS = 4
# Numbers that one card can be printed in.
MOST_GROUPS = 5


def permute(values: Column, radices: Column, key: str) -> Column:
    """Keyed permutation of mixed-radix digits: ``values[i]`` stays below ``radices[i]``.

    Each round adds to one half of the digits a keyed function of the other half.
    """
    half = F.floor(F.size(values) / 2).cast("int")

    def one_round(state: Column, number: Column) -> Column:
        left_changes = number % 2 == 1
        other = F.when(left_changes, F.slice(state, half + 1, F.size(state) - half)).otherwise(
            F.slice(state, F.lit(1), half))
        seed = F.concat_ws("|", F.lit(key), number.cast("string"), F.array_join(other.cast("array<string>"), ","))

        def moved(value: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, i.cast("string")), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            return F.when((i < half) == left_changes, (value + shift) % F.get(radices, i)).otherwise(value)

        return F.transform(state, moved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), values.cast("array<bigint>"), one_round)


def _chars(text: Column) -> Column:
    return F.split(text, "")


def _digits(text: Column) -> Column:
    return _chars(F.regexp_replace(text, "[^0-9]", "")).cast("array<int>")


def _refilled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(is_digit, F.get(digits, state["at"]).cast("string")).otherwise(char)).alias("out"),
            (state["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(_chars(template), start, put)["out"]


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of digits whose last one is the check digit."""
    doubled = F.transform(digits, lambda d, i: F.when((F.size(digits) - i) % 2 == 1, d).otherwise(
        2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d.cast("int"))


def _is_card(number: Column) -> Column:
    """True for digits of a known issuer whose Luhn sum is right."""
    return number.rlike(f"^(?:{ISSUED})$") & (_luhn_sum(_digits(number)) % 10 == 0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _piece(text: Column, private: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(private).alias("private"))


def _alternating(text: Column, pattern: str, pieces: Callable[[Column], Column]) -> Column:
    """``text`` as pieces: what lies between the matches of ``pattern``, and the ``pieces`` of each match."""
    matches = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    return F.flatten(F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.concat(
        F.array(_piece(gap, False)), F.when(match.isNotNull(), pieces(match)).otherwise(F.slice(F.array(_piece(gap, False)), 1, 0)))))


def _numbers(text: Column) -> Column:
    """Pieces of a match of ``NUMBERS``: card numbers in their usual groups, and what lies between them.

    If there are none, the numbers are joined to as many as 19 digits, for cards in other groups. Of two possible
    cards that share numbers the first one counts.
    """
    none = F.slice(F.array(_piece(text, False)), 1, 0)

    def card_size(groups: Column, at: Column) -> Column:
        """How many numbers from ``at`` (from 0) make a card; 0 if they don't."""
        def fits(size: Column) -> Column:
            window = F.transform(F.slice(groups, at + 1, size), lambda g: F.regexp_replace(g, "[ -]", ""))
            shape = F.array_join(F.transform(window, lambda g: F.length(g).cast("string")), "-")
            return shape.rlike(f"^(?:{CARD_GROUPS})$") & _is_card(F.array_join(window, ""))

        sizes = F.sequence(F.lit(1), F.least(F.lit(MOST_GROUPS), F.size(groups) - at))
        return F.coalesce(F.get(F.filter(sizes, fits), F.lit(0)), F.lit(0))

    def of_groups(groups: Column) -> Column:
        back = F.array(*[F.lit(n) for n in range(1, MOST_GROUPS)])

        def covering(sizes: Column, at: Column, also: Callable[[Column], Column]) -> Column:
            """Whether a card that began up to four numbers before reaches the number ``at``."""
            reaches = lambda n: (at >= n) & (F.get(sizes, F.greatest(at - n, F.lit(0))) > n)
            return F.exists(back, lambda n: reaches(n) & also(at - n))

        def starts(sizes: Column) -> Column:
            """Sizes of the cards that count: those no other card reaches, but for one that is itself reached."""
            alone = lambda at: ~covering(sizes, at, lambda _: F.lit(True))
            return F.transform(sizes, lambda size, at: F.when(covering(sizes, at, alone), 0).otherwise(size))

        def pieces(sizes: Column) -> Column:
            def piece(group: Column, at: Column) -> Column:
                lead = F.regexp_extract(group, "^[ -]?", 0)
                card = F.substr(F.array_join(F.slice(groups, at + 1, F.get(sizes, at)), ""), F.length(lead) + 1)
                return (F.when(F.get(sizes, at) > 0, F.array(_piece(lead, False), _piece(card, True)))
                        .when(covering(sizes, at, lambda _: F.lit(True)), none).otherwise(F.array(_piece(group, False))))

            return F.flatten(F.transform(groups, piece))

        return _let(_let(F.transform(groups, lambda _, at: card_size(groups, at)), starts), pieces)

    usual = _let(F.regexp_extract_all(text, F.lit(r"([ -]?\d+)"), 1), of_groups)
    return _let(usual, lambda found: F.when(F.exists(found, lambda p: p["private"]), found).otherwise(
        _alternating(text, CARD, lambda card: F.array(_piece(card, True)))))


def _card(text: Column, key: str) -> Column:
    """The digits that name the issuer stay, those after them are permuted and the check digit is made right."""
    digits = _digits(text)

    def changed(body: Column) -> Column:
        open_end = F.concat(F.slice(digits, 1, ISSUER_DIGITS).cast("array<bigint>"), body, F.array(F.lit(0).cast("long")))
        check = (10 - _luhn_sum(open_end) % 10) % 10
        return _refilled(text, F.concat(F.slice(open_end, F.lit(1), F.size(open_end) - 1),
                                        F.array(check.cast("long"))))

    body = F.slice(digits, F.lit(ISSUER_DIGITS + 1), F.size(digits) - ISSUER_DIGITS - 1)
    moved = _let(permute(body, F.transform(body, lambda _: F.lit(10)), f"{key}card"), changed)
    return F.when(_is_card(F.regexp_replace(text, "[ -]", "")), moved).otherwise(text)


def _phone(text: Column, key: str) -> Column:
    """The last ten digits are permuted; a leading country code stays."""
    digits = _digits(text)
    lead = F.slice(digits, F.lit(1), F.size(digits) - 10)
    number = F.slice(digits, F.size(digits) - 9, F.lit(10))
    moved = permute(number, F.transform(number, lambda _: F.lit(10)), f"{key}phone")
    return _refilled(text, F.concat(lead.cast("array<bigint>"), moved))


def _phone_abroad(text: Column, key: str) -> Column:
    """The first two digits, which hold the country code or its start, stay."""
    digits = _digits(text)
    number = F.slice(digits, F.lit(3), F.size(digits) - 2)
    moved = permute(number, F.transform(number, lambda _: F.lit(10)), f"{key}phone")
    return _refilled(text, F.concat(F.slice(digits, 1, 2).cast("array<bigint>"), moved))


def _ipv4(text: Column, key: str) -> Column:
    octets = F.split(text, r"\.").cast("array<int>")
    moved = permute(octets, F.transform(octets, lambda _: F.lit(256)), f"{key}ip")
    return F.when(F.forall(octets, lambda o: o < 256), F.array_join(moved.cast("array<string>"), ".")).otherwise(text)


def _date(text: Column, layout: str | Column, key: str) -> Column:
    """Another day of the same two centuries; a day that the calendar lacks stays."""
    number = F.datediff(F.to_date(F.try_to_timestamp(text, F.lit(layout))), F.lit(FIRST_DAY).cast("date"))
    a, b = DAY_RADICES
    moved = permute(F.array(F.floor(number / b).cast("int"), (number % b).cast("int")), F.array(F.lit(a), F.lit(b)),
                    f"{key}date")
    day = F.transform(F.array(moved), lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m[0] * b + m[1]).cast("int")))[0]
    return F.coalesce(F.date_format(day, layout), text)


def _characters(text: Column, key: str) -> Column:
    """Letters become letters of the same case and digits digits; other characters stay."""
    codes = F.transform(_chars(text), lambda c: F.ascii(c))
    low = lambda c: (F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c))
    radix = lambda c: F.when(c.between(48, 57), 10).when(c.between(65, 90) | c.between(97, 122), 26).otherwise(1)
    moved = permute(F.transform(codes, lambda c: c - low(c)), F.transform(codes, radix), f"{key}text")
    return F.array_join(F.zip_with(codes, moved, lambda c, m: F.char(low(c) + m)), "")


def _keeping(text: Column, kept: str, key: str) -> Column:
    """``_characters`` of all but what the pattern ``kept`` matches at the start."""
    head = F.regexp_extract(text, kept, 0)
    return F.concat(head, _characters(F.substr(text, F.length(head) + 1), key))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of ``PRIVATE``; a value that fails its check stays as it is."""
    is_a = lambda pattern: match.rlike(f"^(?:{pattern})$")
    return (F.when(is_a(CREDENTIAL), _keeping(match, r"""^[^=:]+[=:]\s?["']?""", key))
            .when(match.contains("@"), F.concat(_characters(F.substring_index(match, "@", 1), key), F.lit("@"),
                                                F.substring_index(match, "@", -1)))
            .when(is_a(DATE), _date(match, "yyyy-MM-dd", key))
            .when(is_a(IPV4), _ipv4(match, key))
            .when(is_a(DATE_DAY_FIRST) & match.contains("/"), _date(match, "dd/MM/yyyy", key))
            .when(is_a(DATE_DAY_FIRST), _date(match, "dd.MM.yyyy", key))
            .when(is_a(PHONE), _phone(match, key))
            .when(is_a(PHONE_ABROAD), _phone_abroad(match, key))
            .otherwise(_card(match, key)))


def pseudonymise(documents: DataFrame, key: str, text_col: str = "text",
                 count_col: str | None = None) -> DataFrame:
    """``documents`` with the personal data in ``text_col`` replaced; all other columns and rows stay.

    ``key`` is the secret of the permutation: the same key links values across tables and runs.
    ``count_col`` names a column for the number of values replaced. A null text stays null with
    count 0; an empty one stays empty.
    """
    text = F.col(text_col)
    is_numbers = lambda match: match.rlike(r"^\d[\d -]*$") & ~match.rlike(f"^(?:{DATE}|{PHONE})$")

    def rebuilt(pieces: Column) -> Column:
        new = F.transform(pieces, lambda p: F.when(p["private"], pseudonym(p["text"], key)).otherwise(p["text"]))

        def joined(values: Column) -> Column:
            changed = F.filter(F.zip_with(pieces, values, lambda a, b: a["text"] != b), lambda c: c)
            return F.struct(F.array_join(values, "").alias("text"), F.size(changed).alias("count"))

        return F.transform(F.array(new), joined)[0]

    pieces = _alternating(text, PRIVATE, lambda match: F.when(is_numbers(match), _numbers(match)).otherwise(
        F.array(_piece(match, True))))
    changed = F.when(text.rlike(PRIVATE), F.transform(F.array(pieces), rebuilt)[0])
    fresh = "pseudonymised"
    while fresh in documents.columns:
        fresh += "_"
    out = documents.withColumn(fresh, changed).withColumn(
        text_col, F.coalesce(F.col(f"{fresh}.text"), text))
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.col(f"{fresh}.count"), F.lit(0)))
    return out.drop(fresh)
