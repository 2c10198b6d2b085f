"""Format-preserving pseudonyms for personal values in text.

Each value found is replaced by another value of the same format, chosen by a
Feistel network keyed with a secret.  A Feistel network is a permutation: equal
values get equal pseudonyms in every document, so records stay linked, and two
different values never share one.  Values that fail their format's own check
(a card number with a wrong check digit, an octet over 255, the 31st of
February) are not personal data and stay as they are.

Formats: e-mail addresses (the part before the @; the mail domain stays),
payment card numbers, telephone numbers (with a country code, or ten digits
grouped the North American way), US social security numbers, IPv4
addresses and calendar dates from 1900-01-01 to 2100-04-25.  (A date written
with slashes is read month first, or day first where only that is valid, so a
date of either reading may get the same pseudonym text.)

Digits that stand beside other numbers, such as a card number before its expiry
date, form one run.  The run ends where a value of another format begins, and
the card numbers are searched for inside it.

Everything is built from Spark SQL functions and needs no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]++\.(?=[A-Za-z0-9]))++[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?[0-9])"
DATE = (r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}"
        r"|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9/-]|\.[0-9])")
SOCIAL = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
PHONE = (r"(?<![0-9+.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
         r"(?![0-9-]|\.[0-9])")
# With a country code, 8 to 15 digits in any grouping.
WORLD = r"(?<![0-9+])\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}(?![0-9])"
# 13 or more digits, up to the next value of another format.
RUN = (rf"(?<![0-9])[0-9](?:(?:[ -](?!{'|'.join([EMAIL, IPV4, DATE, SOCIAL, PHONE])}))?+[0-9]){{12,}}+")
# A card number beside others: in one piece, or in groups of four to six digits
# that do not start with a year.  Alone it may be grouped in any way.
CARD = r"^[ -]?(?:[0-9]{13,19}|(?!19|20)[0-9]{4}(?:[ -][0-9]{4,6}){1,3}(?:[ -][0-9]{1,6})?)$"
CARD_GROUPS = 5
# The look-ahead spares most positions of a text the longer patterns.
ANY_VALUE = f"{EMAIL}|(?=[0-9(+])(?:{'|'.join([IPV4, DATE, SOCIAL, PHONE, WORLD, RUN])})"

# Days from 1900-01-01 on which dates are permuted: a product of two sizes
# that a two-part Feistel network covers exactly.
FIRST_DAY, DAY_ROWS, DAY_COLUMNS = "1900-01-01", 273, 268


def _keyed_number(key: str, *parts: Column) -> Column:
    """A pseudo-random number below 2**60 from the key and the parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _rounds(left: Column, right: Column, mix, join) -> Column:
    """Run the network: each round adds a keyed function of one half to the other."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(left.alias("a"), right.alias("b")),
        lambda halves, turn: F.struct(
            halves["b"].alias("a"), mix(halves["a"], halves["b"], turn).alias("b")),
        lambda halves: join(halves["a"], halves["b"]))


def permute_digits(digits: Column, key: str, label: str) -> Column:
    """Permute the decimal strings of one length (1 to 36 digits) among themselves."""
    half = (F.length(digits) / 2).cast("int")

    def mix(a: Column, b: Column, turn: Column) -> Column:
        size = F.rpad(F.lit("1"), F.length(a) + 1, "0").cast("decimal(20,0)")
        total = a.cast("decimal(20,0)") + _keyed_number(key, F.lit(label), turn, F.length(a), b)
        return F.when(F.length(a) == 0, a).otherwise(
            F.lpad((total % size).cast("decimal(20,0)").cast("string"), F.length(a), "0"))

    return _rounds(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), mix, F.concat)


def _shift_letter(letter: Column, by: Column) -> Column:
    """Move a letter or digit on within its own class; other signs stay."""
    shifted = letter
    for first, size, pattern in (("0", 10, "^[0-9]$"), ("a", 26, "^[a-z]$"), ("A", 26, "^[A-Z]$")):
        moved = F.char((F.ascii(letter) - ord(first) + by) % size + ord(first))
        shifted = F.when(letter.rlike(pattern), moved).otherwise(shifted)
    return shifted


def permute_name(name: Column, key: str) -> Column:
    """Permute names of up to 64 signs, keeping the place and kind of each sign."""
    half = (F.length(name) / 2).cast("int")

    def mix(a: Column, b: Column, turn: Column) -> Column:
        noise = F.sha2(F.concat_ws("|", F.lit(key), F.lit("name"), turn.cast("string"), b), 512)
        return _bind(noise, lambda hexes: F.array_join(F.transform(
            F.regexp_extract_all(a, F.lit("."), F.lit(0)),
            lambda letter, i: _shift_letter(
                letter, F.conv(F.substr(hexes, i * 2 + 1, F.lit(2)), 16, 10).cast("int"))), ""))

    return _rounds(F.substr(name, F.lit(1), half), F.substr(name, half + 1), mix, F.concat)


def _fill_digits(template: Column, digits: Column) -> Column:
    """Put digits, in order, in the places of the template's digits."""
    return _bind(digits, lambda known: _fill(template, known))


def _fill(template: Column, digits: Column) -> Column:
    signs = F.regexp_extract_all(template, F.lit("."), F.lit(0))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(
        signs, start,
        lambda done, sign: F.when(
            sign.rlike("[0-9]"),
            F.struct(F.concat(done["text"], F.substr(digits, done["next"], F.lit(1))).alias("text"),
                     (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["text"], sign).alias("text"), done["next"].alias("next"))),
        lambda done: done["text"])


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number without its check digit."""
    return F.aggregate(
        F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), F.lit(0)),
            lambda d, i: F.when(i % 2 == 0, (d.cast("int") * 2) % 10 + (d.cast("int") * 2 / 10).cast("int"))
            .otherwise(d.cast("int"))),
        F.lit(0), lambda total, d: total + d)


def _check_digit(payload: Column) -> Column:
    return ((F.lit(10) - _luhn_sum(payload) % 10) % 10).cast("string")


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(permute_name(name, key), F.substr(value, F.length(name) + 1))


def _ipv4(value: Column, key: str) -> Column:
    part = [F.split_part(value, F.lit("."), F.lit(i)).cast("bigint") for i in (1, 2, 3, 4)]
    return _rounds(
        part[0] * 256 + part[1], part[2] * 256 + part[3],
        lambda a, b, turn: (a + _keyed_number(key, F.lit("ip"), turn, b)) % 65536,
        lambda a, b: F.concat_ws(".", *[octet.cast("string") for octet in (
            (a / 256).cast("int"), a % 256, (b / 256).cast("int"), b % 256)]))


def _phone(value: Column, key: str) -> Column:
    """The country prefix stays; the ten digits after it are permuted."""
    local = F.regexp_extract(value, r"\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$", 0)
    prefix = F.substr(value, F.lit(1), F.length(value) - F.length(local))
    digits = F.regexp_replace(local, "[^0-9]", "")
    return F.concat(prefix, _fill_digits(local, permute_digits(digits, key, "phone")))


def _world(value: Column, key: str) -> Column:
    """The first one to three digits, which hold the country code, stay."""
    prefix = F.regexp_extract(value, r"^\+[0-9]{1,3}", 0)
    local = F.substr(value, F.length(prefix) + 1)
    return F.concat(prefix, _fill_digits(local, permute_digits(F.regexp_replace(local, "[^0-9]", ""), key, "world")))


def _social(value: Column, key: str) -> Column:
    """Permute the valid numbers: 898 areas, and 99 groups of 9999 numbers in each."""
    area, group, serial = [F.split_part(value, F.lit("-"), F.lit(i)).cast("bigint") for i in (1, 2, 3)]

    def mix(a: Column, b: Column, turn: Column) -> Column:
        return (a + _keyed_number(key, F.lit("social"), turn, b)) % F.when(turn % 2 == 1, 898).otherwise(99 * 9999)

    def join(a: Column, b: Column) -> Column:
        parts = [(a + F.when(a < 665, 1).otherwise(2), 3), (F.floor(b / 9999) + 1, 2), (b % 9999 + 1, 4)]
        return F.concat_ws("-", *[F.lpad(part.cast("string"), size, "0") for part, size in parts])

    return _rounds(area - F.when(area < 666, 1).otherwise(2), (group - 1) * 9999 + serial - 1, mix, join)


def _is_card(value: Column) -> Column:
    """Whether the value has 13 to 19 digits and the last one is their check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    last = F.length(digits)
    return F.when(last.between(13, 19), F.substr(digits, last) == _check_digit(
        F.substr(digits, F.lit(1), last - 1))).otherwise(False)


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the check digit is computed anew."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    return _fill_digits(value, _bind(permute_digits(payload, key, "card"),
                                     lambda new: F.concat(new, _check_digit(new))))


def _cards(run: Column, key: str) -> Column:
    """The run with its card numbers replaced, and how many they are.

    From left to right, the longest card number that starts at a group of
    digits is taken.
    """
    groups = F.regexp_extract_all(run, F.lit("[ -]?[0-9]+"), F.lit(0))

    def search(known: Column) -> Column:
        def joined(first: Column, n: Column) -> Column:
            return F.array_join(F.slice(known, first, n), "")

        def step(done: Column, first: Column) -> Column:
            sizes = F.filter(F.sequence(F.lit(CARD_GROUPS), F.lit(1), F.lit(-1)), lambda n: (
                (first + n <= F.size(known) + 1) & joined(first, n).rlike(CARD) & _is_card(joined(first, n))))
            return F.when(first < done["next"], done).otherwise(_bind(
                F.coalesce(F.get(sizes, F.lit(0)), F.lit(0)), lambda n: F.struct(
                    F.concat(done["text"], F.when(n > 0, _card(joined(first, n), key))
                             .otherwise(F.get(known, first - 1))).alias("text"),
                    (first + F.greatest(n, F.lit(1))).alias("next"),
                    (done["n"] + F.when(n > 0, 1).otherwise(0)).alias("n"))))

        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"), F.lit(0).alias("n"))
        return F.aggregate(F.sequence(F.lit(1), F.size(known)), start, step,
                           lambda done: F.struct(done["text"].alias("text"), done["n"].alias("n")))

    # Without 13 digits in a row or two groups of four, only the whole run may be a card number.
    held = F.when(run.rlike("[0-9]{13}|[0-9]{4}[ -][0-9]{4}"), _bind(groups, search)).otherwise(
        F.struct(run.alias("text"), F.lit(0).alias("n")))
    return _bind(held, lambda found: (
        F.when((found["n"] == 0) & _is_card(run), F.struct(_card(run, key).alias("text"), F.lit(1).alias("n")))
        .otherwise(found)))


def _date(value: Column, key: str) -> Column:
    """Permute the day count; a slash date with a first part over 12 has the day first."""
    day_first = value.rlike(r"^[0-9]{2}\.") | value.rlike(r"^(?:1[3-9]|[23][0-9])/[0-9]{2}/")
    year_first = value.rlike("^[0-9]{4}")
    part = [F.regexp_extract(value, "^([0-9]+)[./-]([0-9]+)[./-]([0-9]+)$", i) for i in (1, 2, 3)]
    iso = (F.when(year_first, F.concat_ws("-", part[0], part[1], part[2]))
           .when(day_first, F.concat_ws("-", part[2], part[1], part[0]))
           .otherwise(F.concat_ws("-", part[2], part[0], part[1])))
    days = F.datediff(iso.try_cast("date"), F.lit(FIRST_DAY).cast("date")).cast("bigint")

    def mix(a: Column, b: Column, turn: Column) -> Column:
        size = F.when(turn % 2 == 1, DAY_ROWS).otherwise(DAY_COLUMNS)
        return (a + _keyed_number(key, F.lit("date"), turn, b)) % size

    moved = _rounds((days / DAY_COLUMNS).cast("bigint"), days % DAY_COLUMNS, mix,
                    lambda a, b: (a * DAY_COLUMNS + b).cast("int"))
    sign = F.when(value.contains("."), ".").when(value.contains("/"), "/").otherwise("-")
    text = _bind(F.date_add(F.lit(FIRST_DAY).cast("date"), moved), lambda new: (
        F.when(year_first, F.date_format(new, "yyyy-MM-dd"))
        .when(day_first, F.date_format(new, "dd-MM-yyyy"))
        .otherwise(F.date_format(new, "MM-dd-yyyy"))))
    inside = days.isNotNull() & (days >= 0) & (days < DAY_ROWS * DAY_COLUMNS)
    return F.when(inside, F.regexp_replace(text, F.lit("-"), sign)).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """What replaces a text that ANY_VALUE matched, by its format, and the number of values changed."""
    def single(new: Column) -> Column:
        return _bind(new, lambda text: F.struct(text.alias("text"), (text != value).cast("int").alias("n")))

    kinds = [(EMAIL, _email), (IPV4, _ipv4), (DATE, _date), (SOCIAL, _social), (PHONE, _phone), (WORLD, _world)]
    return reduce(
        lambda rest, kind: F.when(value.rlike(f"^(?:{kind[0]})$"), single(kind[1](value, key))).otherwise(rest),
        reversed(kinds), _cards(value, key))


def pseudonymise(docs: DataFrame, key: str, text: str = "text",
                 count: str | None = None) -> DataFrame:
    """``docs`` with every personal value in column ``text`` replaced.

    All other columns and all rows stay.  A null text stays null, an empty one
    empty.  With ``count``, a column of that name holds the number of values
    replaced (0 for null).  ``key`` is a secret: whoever has it can undo the
    replacement.
    """
    body = docs[text]
    searched = F.when(body.rlike("[0-9@]"), body)
    found = F.regexp_extract_all(searched, F.lit(ANY_VALUE), F.lit(0))
    # The text between two values, then the value's pseudonym, and so on.
    pairs = F.zip_with(F.split(searched, ANY_VALUE, -1),
                       F.transform(found, lambda value: pseudonym(value, key)["text"]),
                       lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    columns = {text: F.coalesce(F.array_join(pairs, ""), body)}
    if count:
        changed = F.transform(found, lambda value: pseudonym(value, key)["n"])
        columns[count] = F.coalesce(F.aggregate(changed, F.lit(0), lambda total, n: total + n), F.lit(0))
    return docs.withColumns(columns)
