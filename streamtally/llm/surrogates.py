"""Personal data replaced by surrogates: made-up values of the same type and format.

A surrogate follows from a secret key and the value alone, so a person or an
account keeps one surrogate in all documents. Different values never share a
surrogate, and no surrogate equals a value that really occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.work import stored

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,8}\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
INTERNATIONAL = r"(?<!\w)\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,5}(?!\w)"
#: An area code in brackets, groups of 3, 3 and 4 digits, or a leading zero with groups of two or an area code.
NATIONAL = (
    r"(?<!\w)(?:\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|(?<!\.)(?:\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}))(?!\w)"
)
CARD = r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"
SECRET = r"(?<!\w)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?!\w)"
WOMEN = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа)\.?"
MEN = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин)\.?"
#: Without the ending of "Hill's".
NAME_WORD = r"\p{Lu}(?=\p{L}|['-]\p{L}{2})\p{L}*+(?:['-]\p{L}{2,}+)*+"
NAME = rf"(?<!\p{{L}})(?:{WOMEN}|{MEN}) {NAME_WORD}(?: {NAME_WORD})?"
PERSONAL = "|".join([EMAIL, ADDRESS, CARD, INTERNATIONAL, NATIONAL, SECRET, NAME])

#: Most times that a surrogate is drawn for a value.
ROUNDS = 12

DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
#: Syllables of made-up names; given names also get an ending that tells the gender.
LATIN = "ba be bo da de do fa ga ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split()
CYRILLIC = "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во".split()


def _draw(seed: Column, place: Column, below: int) -> Column:
    """A number from 0 to ``below`` - 1 that only the seed and the place decide."""
    digest = F.sha2(F.concat_ws("|", seed, place.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 12), 16, 10).cast("long"), F.lit(below)).cast("int")


def _redrawn(value: Column, seed: Column, digits: str = DIGITS, letters: str = LETTERS) -> Column:
    """``value`` with other digits and letters; all other characters stay."""

    def drawn(character: Column, place: Column) -> Column:
        digit = F.substr(F.lit(digits), _draw(seed, place, len(digits)) + 1, F.lit(1))
        letter = F.substr(F.lit(letters), _draw(seed, place, len(letters)) + 1, F.lit(1))
        return F.when(character.rlike(r"^\d$"), digit).when(character.rlike(r"^\p{L}$"), letter).otherwise(character)

    return F.array_join(F.transform(F.split(value, ""), drawn), "")


def _luhn(digits: Column) -> Column:
    """Sum of the digits with every second one from the right doubled; a multiple of 10 for a valid number."""
    doubled = F.transform(
        F.reverse(F.split(digits, "")),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10),
    )
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda total, d: total + d)


def _surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """A made-up value for ``value``, a normal form as ``_pieces`` returns it."""
    seed = F.concat_ws("|", F.lit(key), kind, value, F.lit(str(attempt)))
    host = F.split_part(value, F.lit("@"), F.lit(2))
    email = F.concat(
        _redrawn(F.split_part(value, F.lit("@"), F.lit(1)), seed),
        F.lit("@"),
        _redrawn(F.split_part(host, F.lit("."), F.lit(1)), F.concat(F.lit(f"{key}|host|"), host)),
        F.lit(".example.com"),  # a reserved domain, so that no mail arrives
    )
    address = F.concat_ws(".", *[(_draw(seed, F.lit(i), 254) + 1).cast("string") for i in range(4)])
    phone = F.concat(F.substring(value, 1, 1), _redrawn(F.substring(value, 2, 40), seed))
    card = _redrawn(value, seed)
    start = F.substr(card, F.lit(1), F.length(card) - 1)
    valid = F.concat(start, F.pmod(-_luhn(F.concat(start, F.lit("0"))), F.lit(10)).cast("string"))

    def name(syllables: list[str], woman: str, man: str) -> Column:
        drawn = [F.element_at(F.array(*map(F.lit, syllables)), _draw(seed, F.lit(i), len(syllables)) + 1) for i in range(3 + attempt)]
        return F.concat(*drawn, F.when(kind == "woman", woman).when(kind == "man", man).otherwise(""))

    return (
        F.when(kind == "email", email)
        .when(kind == "address", address)
        .when(kind == "phone", phone)
        .when(kind == "card", F.when(_luhn(value) % 10 == 0, valid).otherwise(card))
        .when(kind == "secret", _redrawn(value, seed, HEX, HEX))
        .when(value.rlike(r"\p{IsCyrillic}"), name(CYRILLIC, "лия", "рин"))
        .otherwise(name(LATIN, "lia", "rin"))
    )


def _people(text: Column) -> Column:
    """The names behind titles in ``text``: given names of ``women`` and ``men``, and ``surnames``."""
    names = F.regexp_extract_all(text, F.lit(NAME), F.lit(0))

    def given(titles: str) -> Column:
        full = F.filter(names, lambda name: name.rlike(f"^{titles} ") & (F.size(F.split(name, " ")) == 3))
        return F.array_distinct(F.transform(full, lambda name: F.split_part(name, F.lit(" "), F.lit(2))))

    surnames = F.array_distinct(F.transform(names, lambda name: F.split_part(name, F.lit(" "), F.lit(-1))))
    return F.struct(given(WOMEN).alias("women"), given(MEN).alias("men"), surnames.alias("surnames"))


def _personal(people: Column) -> Column:
    """The pattern of personal data in a text with these ``people``, whose names then count without a title too."""

    def any_of(*names: Column) -> Column:
        written = F.concat(*names, *[F.transform(x, F.upper) for x in names])
        # Without names nothing may match, not even an empty string. A capital is looked for first.
        return F.when(F.size(written) > 0, F.concat(F.lit(r"(?=\p{Lu})(?:"), F.array_join(written, "|"), F.lit(")"))).otherwise("(?!)")

    given, surname = any_of(people.women, people.men), any_of(people.surnames)
    untitled = F.concat(
        F.lit(PERSONAL + r"|(?<![\p{L}\p{N}])(?:"), given, F.lit("(?: "), surname, F.lit(")?|"), surname, F.lit(r")(?![\p{L}\p{N}])")
    )
    return F.when(F.size(people.surnames) > 0, untitled).otherwise(PERSONAL)


def _pieces(match: Column, people: Column) -> Column:
    """The entities of a match as ``kind``, ``value`` (its normal form) and ``written``; a full name holds two."""

    def piece(kind: str | Column, value: Column, written: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"), written.alias("written"))

    digits = F.regexp_replace(match, r"\D", "")
    words = F.split(match, " ")
    first, second = F.get(words, F.lit(1)), F.get(words, F.lit(2))
    gender = F.when(match.rlike(f"^{WOMEN} "), "woman").otherwise("man")
    surname = piece("surname", F.lower(F.coalesce(second, first)), F.coalesce(second, first))
    kind = (
        F.when(match.contains("@"), "email")
        .when(match.rlike(f"^(?:{ADDRESS})$"), "address")
        .when(match.rlike(r"^[+(]") | (match.rlike(r"^[\d ./()-]+$") & (F.length(digits) < 13)), "phone")
        .when(match.rlike(r"^[\d -]+$") & (F.length(digits) < 20), "card")
        .otherwise("secret")
    )
    value = F.when(kind.isin("phone", "card"), digits).otherwise(F.lower(match))
    among = lambda names, word: F.exists(names, lambda name: F.lower(name) == F.lower(word))
    one, two = F.get(words, F.lit(0)), F.get(words, F.lit(1))
    known = F.when(among(people.women, one), "woman").when(among(people.men, one), "man").otherwise("surname")
    untitled = match.rlike(rf"^{NAME_WORD}(?: {NAME_WORD})?$") & (among(people.surnames, one) | (known != "surname"))
    return (
        F.when(match.rlike(f"^(?:{WOMEN}|{MEN}) ") & second.isNotNull(), F.array(piece(gender, F.lower(first), first), surname))
        .when(match.rlike(f"^(?:{WOMEN}|{MEN}) "), F.array(surname))
        .when(untitled & two.isNotNull(), F.array(piece(known, F.lower(one), one), piece("surname", F.lower(two), two)))
        .when(untitled, F.array(piece(known, F.lower(one), one)))
        .otherwise(F.array(piece(kind, value, match)))
    )


def _written(kind: Column, surrogate: Column, original: Column) -> Column:
    """The surrogate in the format of the original: its separators for numbers, its case for letters."""
    digit = lambda c, i: F.when(
        c.rlike(r"^\d$"),
        F.substr(surrogate, F.length(F.regexp_replace(F.substr(original, F.lit(1), i + 1), r"\D", "")), F.lit(1)),
    ).otherwise(c)
    return (
        F.when(kind.isin("phone", "card"), F.array_join(F.transform(F.split(original, ""), digit), ""))
        .when((original == F.upper(original)) & (F.length(original) > 1), F.upper(surrogate))
        .when(kind.isin("woman", "man", "surname"), F.initcap(surrogate))
        .otherwise(surrogate)
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for distinct ``entities`` (``kind``, ``value``).

    A surrogate that another value has already, or that is itself among the
    values, is drawn anew. Usually one or two rounds settle all of them. Where a
    format has hardly more values than occur, as with very short numbers, the
    last of ``ROUNDS`` draws stands, even if another value has it too.
    """
    pending, settled = entities, []
    for attempt in range(ROUNDS):
        drawn = pending.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), key, attempt))
        if attempt < ROUNDS - 1:
            taken = reduce(DataFrame.union, [entities, *[part.select("kind", "surrogate") for part in settled]])
            free = drawn.join(taken.toDF("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
            drawn = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        settled.append(stored(drawn.select("kind", "value", "surrogate"), "surrogates"))
        pending = stored(pending.join(settled[-1], ["kind", "value"], "left_anti"), "unsettled")
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, settled)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``replaced``, how many mentions those are.

    Found are e-mail and IP addresses, phone and card numbers, long hexadecimal
    secrets, and names behind a title such as Mrs or Herr. Where a text has
    such a name, its words are replaced without the title too, even if one
    also is a common word with a capital. Names keep title, gender and script,
    so "Mr. Tom Hill", "Tom" and "Mr. Hill" stay one person;
    numbers keep their punctuation, and valid card numbers stay valid. All
    other text stays as it is, null included. Rows with the same ``doc_id``
    should hold the same text; rows without one are matched by text alone. A
    column ``replaced`` of ``docs`` is replaced.
    """
    document = F.xxhash64("doc_id", "text")
    mentions = stored(
        docs.select(document.alias("document"), "text", _people(F.col("text")).alias("people"))
        .select("document", "people", F.posexplode(F.regexp_extract_all("text", _personal(F.col("people")), F.lit(0))).alias("place", "match"))
        .select("document", "place", "match", _pieces(F.col("match"), F.col("people")).alias("pieces"))
        .distinct()
        .select("document", "place", "match", F.posexplode("pieces").alias("part", "piece"))
        .select("document", "place", "part", F.when(F.col("match").rlike(f"^(?:{WOMEN}|{MEN}) "), F.split_part("match", F.lit(" "), F.lit(1))).alias("title"), "piece.*"),
        "mentions",
    )
    table = surrogate_table(mentions.select("kind", "value").distinct(), key)
    named = F.col("kind").isin("woman", "man", "surname")
    written = _written(F.col("kind"), F.col("surrogate"), F.col("written"))
    replacements = (
        mentions.join(table, ["kind", "value"])
        .withColumn("new", F.when(named & (F.col("part") == 0), F.concat_ws(" ", "title", written)).otherwise(written))
        .groupBy("document", "place")
        .agg(F.array_sort(F.collect_list(F.struct("part", "new"))).alias("parts"))
        .groupBy(F.col("document").alias("_document"))
        .agg(F.array_sort(F.collect_list(F.struct("place", F.array_join("parts.new", " ").alias("new")))).alias("_new"))
    )
    between = F.split("text", _personal(_people(F.col("text"))), -1)
    mended = F.array_join(F.zip_with(between, F.col("_new.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return (
        docs.withColumn("_key", document)
        .join(replacements, F.col("_key") == F.col("_document"), "left")
        .withColumn("text", F.when(F.col("_new").isNull(), F.col("text")).otherwise(mended))
        .withColumn("replaced", F.coalesce(F.size("_new"), F.lit(0)).cast("long"))
        .drop("_key", "_document", "_new")
    )
