"""Pseudonyms for personal data that keep its format, in Spark expressions only."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import read_table

#: What personal data looks like, by kind, in the order in which a match is tried. Numbers are validated afterwards.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])",
    "date": r"(?<![\w.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?!\w|[./-][0-9])",
    "ssn": r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w|-[0-9])",
    "phone": r"(?<![\w.])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}"
    r"|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4})(?!\w|-[0-9])",
    "card": r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?!\w|[.-][0-9])",
}
OTHERS = "|".join(pattern for kind, pattern in PATTERNS.items() if kind != "card")
#: A group of digits that no letter, decimal or mixed part follows.
GROUP = r"[0-9]++(?!\w|\.[0-9]|-[0-9]++(?:\w|\.[0-9]))"
#: All groups of digits in a row, up to a match of another kind: card numbers may be anywhere in them.
RUN = rf"(?<![\w.-])(?=[0-9](?:[ -]?[0-9]){{12}}){GROUP}(?:[ -](?!{OTHERS}){GROUP})*+"
ANY = f"{OTHERS}|{RUN}"
#: How card numbers are printed: undivided or in groups of three digits or more, which are not all years.
CARD_GROUPS = r"^(?!(?:(?:1[5-9]|20)[0-9]{2}[ -]?)+$)[0-9]{4,}(?:[ -][0-9]{3,})*$"
MOST_GROUPS = 6
ROUNDS = 10
#: Dates are permuted within spans of 73,000 days, counted from 1900 on both ways, so that they stay near their century.
FIRST_DAY, DAYS = "1900-01-01", (250, 292)
#: The shorter spans at both ends of the four-digit years: first day and size.
EARLIEST, LATEST = (-693_595, (65, 563)), (2_920_000, (64, 601))
#: Area numbers, and group with serial numbers, that a social security number can have.
SSN_PARTS = (898, 99 * 9999)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def digit(digits: Column, place: Column) -> Column:
    return F.substring(digits, place, F.lit(1)).cast("int")


def check_digit(digits: Column) -> Column:
    """The Luhn digit that follows ``digits`` in a valid card number."""

    def add(total: Column, i: Column) -> Column:
        own = digit(digits, -i)
        return total + F.when(i % 2 == 0, own).otherwise(2 * own - F.when(own > 4, 9).otherwise(0))

    return F.pmod(-F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add), F.lit(10))


def is_card(text: Column) -> Column:
    """Whether ``text`` has 13 to 19 digits that end in their Luhn digit."""

    def check(digits: Column) -> Column:
        right = check_digit(F.left(digits, F.length(digits) - 1)) == F.right(digits, F.lit(1)).cast("int")
        return F.when(F.length(digits).between(13, 19), right).otherwise(False)

    return let(F.regexp_replace(text, "[^0-9]", ""), check)


def part_cards(run: Column) -> Column:
    """A run of digit groups in parts, with every card number in a part of its own.

    The longest number at the start is tried first, however it is grouped; then,
    from each group on, the longest one that is printed like a card number.
    """

    def part(pieces: Column) -> Column:
        """``pieces`` are groups at odd places and the separators between them."""

        def join(start: Column, n: Column) -> Column:
            return F.array_join(F.slice(pieces, start, n), "")

        def longest_card(start: Column) -> Column:
            most = F.least(F.lit(2 * MOST_GROUPS - 1), F.size(pieces) - start + 1)
            sizes = F.sequence(most, F.lit(1), F.lit(-2))
            return F.get(F.filter(sizes, lambda n: let(join(start, n), lambda text: text.rlike(CARD_GROUPS) & is_card(text))), F.lit(0))

        def take(s: Column, card: Column) -> Column:
            parts = F.array(join(s["at"], card["start"] - s["at"]), join(card["start"], card["n"]))
            taken = F.struct((card["start"] + card["n"]).alias("at"), F.concat(s["parts"], parts).alias("parts"))
            return F.when(card["start"] >= s["at"], taken).otherwise(s)

        whole = F.regexp_extract(run, f"^{PATTERNS['card']}", 0)
        first = F.when(is_card(whole), 2 * F.size(F.split(whole, "[ -]")) - 1)
        cards = F.transform(
            F.sequence(F.lit(1), F.size(pieces), F.lit(2)),
            lambda start: F.struct(start.alias("start"), F.coalesce(F.when(start == 1, first), longest_card(start)).alias("n")),
        )
        none = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("parts"))
        found = F.filter(cards, lambda card: card["n"].isNotNull())
        return F.aggregate(found, none, take, lambda s: F.concat(s["parts"], F.array(join(s["at"], F.size(pieces)))))

    return let(F.regexp_extract_all(run, F.lit("[0-9]+|[ -]"), F.lit(0)), part)


def power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")).cast("long")


def date_format(match: Column) -> Column:
    """ISO dates, day first with points, or month first with slashes."""
    return F.when(match.contains("-"), "yyyy-MM-dd").when(match.contains("."), "dd.MM.yyyy").otherwise("MM/dd/yyyy")


def read_number(match: Column) -> Column:
    """The match with its ``kind`` as a ``number`` below ``high * low``; the number is NULL if the match is not valid."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(match.rlike(f"^(?:{pattern})$"), name).otherwise(kind)

    def read(x: Column) -> Column:
        kind, digits = x["kind"], x["digits"]
        octets = F.split(match, "[.]")
        ip = F.when(F.forall(octets, lambda o: o.cast("int") < 256), F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o.cast("int")))
        day = F.datediff(F.try_to_timestamp(match, date_format(match)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        span = F.floor(day / (DAYS[0] * DAYS[1])) * DAYS[0] * DAYS[1]
        early, late = day < EARLIEST[0] + EARLIEST[1][0] * EARLIEST[1][1], day >= LATEST[0]
        since = F.when(early, EARLIEST[0]).when(late, LATEST[0]).otherwise(span).cast("long")
        area, group, serial = (F.substring(digits, a, n).cast("long") for a, n in ((1, 3), (4, 2), (6, 4)))
        valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
        ssn = F.when(valid, (area - F.when(area > 666, 2).otherwise(1)) * SSN_PARTS[1] + (group - 1) * 9999 + serial - 1)
        body = F.left(digits, F.length(digits) - 1)
        card = F.when(check_digit(body) == F.right(digits, F.lit(1)).cast("int"), body.cast("long"))
        number = (
            F.when(kind == "ip", ip)
            .when(kind == "date", day - since)
            .when(kind == "ssn", ssn)
            .when(kind == "phone", F.right(digits, F.lit(10)).cast("long"))
            .when(kind == "card", card)
        )
        width = F.when(kind == "phone", F.least(F.length(digits), F.lit(10))).otherwise(F.length(digits) - 1)

        def size(side: int, tens: Column) -> Column:
            days = F.when(early, EARLIEST[1][side]).when(late, LATEST[1][side]).otherwise(DAYS[side])
            fixed = F.when(kind == "ip", 65536).when(kind == "date", days).when(kind == "ssn", SSN_PARTS[side])
            return fixed.when(kind.isin("phone", "card"), power_of_ten(tens)).otherwise(1).cast("long")

        return F.struct(
            match.alias("match"), kind.alias("kind"), digits.alias("digits"), number.alias("number"),
            size(0, F.floor(width / 2)).alias("high"), size(1, F.ceil(width / 2)).alias("low"),
            since.alias("since"),
        )

    return let(F.struct(kind.alias("kind"), F.regexp_replace(match, "[^0-9]", "").alias("digits")), read)


def permute(x: Column, key: str) -> Column:
    """A keyed permutation of the numbers below ``high * low``.

    A Feistel network: each round adds a keyed hash of one part of the number
    to the other part, which can be undone, so different numbers stay different.
    """

    def mix(part: Column, other: Column, i: Column, size: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), x["kind"], x["high"], x["low"], i, other)
        return (part + F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("long")) % size

    def step(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        high = F.when(even, mix(s["h"], s["l"], i, x["high"])).otherwise(s["h"])
        low = F.when(even, s["l"]).otherwise(mix(s["l"], s["h"], i, x["low"]))
        return F.struct(high.alias("h"), low.alias("l"))

    start = F.struct(F.floor(x["number"] / x["low"]).cast("long").alias("h"), (x["number"] % x["low"]).alias("l"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["h"] * x["low"] + s["l"])


def refill(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced in order, and all else left in place."""

    def put(s: Column, char: Column) -> Column:
        is_digit = char.rlike("^[0-9]$")
        done = F.concat(s["done"], F.when(is_digit, F.substring(digits, s["used"] + 1, F.lit(1))).otherwise(char))
        return F.struct(done.alias("done"), (s["used"] + F.when(is_digit, 1).otherwise(0)).alias("used"))

    return F.aggregate(F.split(match, ""), F.struct(F.lit("").alias("done"), F.lit(0).alias("used")), put, lambda s: s["done"])


def write_number(x: Column, new: Column) -> Column:
    """The number ``new`` in the format of the match it stands for."""
    kind, digits, match = x["kind"], x["digits"], x["match"]
    ip = F.concat_ws(".", *((F.shiftright(new, bits) % 256).cast("string") for bits in (24, 16, 8, 0)))
    day = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (x["since"] + new).cast("int")), "yyyy-MM-dd")
    year, month, rest = F.substring(day, 1, 4), F.substring(day, 6, 2), F.substring(day, 9, 2)
    day = F.when(match.contains("-"), day).when(match.contains("."), F.concat_ws(".", rest, month, year)).otherwise(F.concat_ws("/", month, rest, year))
    area, serial = F.floor(new / SSN_PARTS[1]) + 1, new % SSN_PARTS[1]
    parts = ((area + F.when(area >= 666, 1).otherwise(0), 3), (F.floor(serial / 9999) + 1, 2), (serial % 9999 + 1, 4))
    ssn = F.concat(*(F.lpad(part.cast("string"), width, "0") for part, width in parts))
    kept = F.left(digits, F.greatest(F.length(digits) - 10, F.lit(0)))
    phone = F.concat(kept, F.lpad(new.cast("string"), F.least(F.length(digits), F.lit(10)), F.lit("0")))
    body = F.lpad(new.cast("string"), F.length(digits) - 1, F.lit("0"))
    card = F.concat(body, check_digit(body).cast("string"))
    new_digits = F.when(kind == "ssn", ssn).when(kind == "phone", phone).when(kind == "card", card)
    return F.when(kind == "ip", ip).when(kind == "date", day).otherwise(let(new_digits, lambda filled: refill(match, filled)))


def pseudonym(match: Column, key: str) -> Column:
    """``kind`` and ``shown`` text of one match; ``kind`` is NULL and the text unchanged if it is not valid."""

    def show(x: Column) -> Column:
        email = F.concat(F.lit("user"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(match)), 256), 1, 12), F.lit("@example.org"))
        is_email, valid = x["kind"] == "email", x["number"].isNotNull()
        shown = F.when(is_email, email).when(valid, let(permute(x, key), lambda new: write_number(x, new))).otherwise(match)
        return F.struct(F.when(is_email | valid, x["kind"]).alias("kind"), shown.alias("shown"))

    return let(read_number(match), show)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``pii_kinds``, the kind of each replacement in order.

    Card numbers, social security numbers, IP addresses and dates must be
    valid; other numbers stay, also those beside a card number. Equal values get equal pseudonyms under the same
    ``key``, in every document and run, and different ones stay different
    (addresses: up to a 48-bit hash). NULL texts stay NULL, without kinds.
    """

    def replace(match: Column) -> Column:
        parts = F.when(match.rlike("^[0-9](?:[ -]?[0-9]){12}[0-9 -]*$"), part_cards(match)).otherwise(F.array(match))
        shown = F.transform(parts, lambda part: pseudonym(part, key))
        return let(shown, lambda made: F.struct(made["kind"].alias("kinds"), F.array_join(made["shown"], "").alias("shown")))

    found = F.transform(F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(0)), replace)
    between = F.split("text", ANY)
    replaced = docs.withColumn("pii_found", F.when(F.col("text").rlike("[0-9@]"), found))
    joined = F.array_join(F.flatten(F.zip_with(between, F.col("pii_found.shown"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    kinds = F.filter(F.coalesce(F.flatten("pii_found.kinds"), F.array().cast("array<string>")), lambda kind: kind.isNotNull())
    return replaced.select(
        *(F.when(F.size("pii_found") > 0, joined).otherwise(F.col("text")).alias("text") if c == "text" else c for c in docs.columns),
        kinds.alias("pii_kinds"),
    )


def document_pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key is the setting ``spark.panelkit.pseudonymKey``. Where it is unset, a random
    key is drawn and kept for this session, so nobody can undo the pseudonyms later.
    """
    key = spark.conf.get("spark.panelkit.pseudonymKey", None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set("spark.panelkit.pseudonymKey", key)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key)
