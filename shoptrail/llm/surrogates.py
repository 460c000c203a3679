"""Replacement of personal data and secrets by keyed surrogates.

Every detected value gets a made-up value of its kind: an address stays a valid
address, a card number keeps its issuer digit and a right check digit, a name
keeps gender and script. The surrogate follows from a secret key and the entity
alone, so a person mentioned in many texts stays one person. Spellings of one
entity share it, each in its own format: an e-mail address in any case, a card or
phone number with any punctuation, a North American number with or without its 1.
A table of all distinct entities, names word by word, is checked for collisions:
no two share a surrogate, and none gets a value that occurs in the corpus.

Names are found after one of the titles below, with one or two capitalised words,
and without a title where a common given name stands before another capitalised
word. Not detected are rarer given names without a title, surnames alone, names in
lower case or in scripts without capitals, initials, and third names. Numbers of 13
to 19 digits are cards only if their check digit is right. Phone numbers are found
with a country code, in the North American form, and with a leading 0; bare local
numbers such as 555-0123 are not detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.common import checkpointed

# Titles that announce a name, by gender.
MALE = r"Mr|Sir|Herr|Monsieur|Señor|Signor|господин"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Señora|Signora|госпожа"
# Common given names, which announce a surname, by gender.
HIS = (
    "Adam|Ahmed|Alexander|Andrew|Anthony|Antonio|Brian|Carlos|Charles|Christopher|Daniel|David|Edward|Francesco|Frank|George|Giovanni|Hans|Henry|"
    "Ibrahim|Ivan|James|Jan|Jean|John|José|Joseph|Juan|Jürgen|Kevin|Klaus|Luis|Marco|Matthew|Michael|Mohammed|Omar|Patrick|Paul|Pedro|Peter|Pierre|"
    "Richard|Robert|Stephen|Steven|Thomas|Timothy|William|Александр|Дмитрий|Иван|Михаил|Сергей|Γιώργος|Δημήτρης|Κώστας|Νίκος"
)
HERS = (
    "Alice|Amanda|Amy|Andrea|Angela|Anna|Barbara|Carmen|Carol|Catherine|Christine|Claudia|Deborah|Elena|Elizabeth|Emily|Emma|Fatima|Giulia|Helen|"
    "Ingrid|Jane|Jennifer|Jessica|Julia|Karen|Laura|Linda|Lisa|Margaret|María|Maria|Marie|Mary|Michelle|Monika|Nancy|Nicole|Olga|Patricia|Rachel|"
    "Rebecca|Sandra|Sarah|Sophie|Susan|Ursula|Анна|Екатерина|Елена|Мария|Ольга|Ελένη|Κατερίνα|Μαρία|Σοφία"
)
WORD = r"\x20\p{Lu}[\p{L}'’-]+"
NAME = rf"\b(?=\p{{L}})(?:(?:{MALE}|{FEMALE})[.]?{WORD}(?:{WORD})?|(?=\p{{Lu}}\p{{Ll}}+{WORD})(?:{HIS}|{HERS}){WORD})"
HEX = "[0-9A-Fa-f]{1,4}"
# A digit and a group of three set addresses apart from code such as a[1::2] and abc::def.
IP6 = (
    r"(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?=[0-9A-Fa-f:]*[0-9A-Fa-f]{3})"
    rf"(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{6}}(?=\d+\.){HEX}|(?:{HEX}(?::{HEX}){{0,6}})?::(?:{HEX}(?::{HEX}){{0,6}})?)"
    r"(?:(?:\.\d{1,3}){3})?(?![\w:])"
)
NATIONAL = (
    r"(?:\b1[ .-])?(?:\(\d{3}\)[ .-]?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b(?![ -]?\d)"
    r"|(?:\(0\d{1,4}\)[ /-]?|\b0\d{1,4}[ /-])\d{3,4}[ -]?\d{3,4}\b(?![ -]?\d)"
)
VALUES = {
    "name": NAME,
    "email": r"\b[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    "ip": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b(?!\.\d)",
    "ip6": IP6,
    "phone": NATIONAL + r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?\d{2,4}[ .-]?\d{2,4}\b|\d{1,4}(?:[ .-]?\d{2,4}){2,4}\b(?!\.\d))",
    "card": r"\b(?:\d{13,19}|\d{4}(?:\x20\d{4}){3}(?:\x20\d{3})?|\d{4}(?:-\d{4}){3}(?:-\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5})\b",
    "secret": r"\b(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[0-9A-Fa-f]{16,}\b",
}
PATTERN = "|".join(VALUES.values())
HINT = rf"[0-9@]|{NAME}"
# Country codes of phone numbers: one, two or three digits by how they begin.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|^0"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Syllables and endings of made-up names, by script.
LATIN = ("ba", "do", "fe", "ga", "ka", "le", "mi", "no", "pa", "ra", "sa", "ti", "ve", "wi", "ju", "lo")
CYRILLIC = ("ба", "до", "фе", "га", "ка", "ле", "ми", "но", "па", "ра", "са", "ти", "ве", "зи", "жу", "ло")
GREEK = ("βα", "δο", "φε", "γα", "κα", "λε", "μι", "νο", "πα", "ρα", "σα", "τι", "βε", "ζι", "που", "λο")
ARMENIAN = ("բա", "դո", "ֆե", "գա", "կա", "լե", "մի", "նո", "պա", "րա", "սա", "տի", "վե", "զի", "ժու", "լո")
ENDINGS = {
    ("f", LATIN): "na", ("m", LATIN): "ren", ("f", CYRILLIC): "на", ("m", CYRILLIC): "рен",
    ("f", GREEK): "να", ("m", GREEK): "ρεν", ("f", ARMENIAN): "նա", ("m", ARMENIAN): "րեն",
}


def _number(noise: Column, at: Column | int) -> Column:
    """Byte ``at`` of 64 keyed bytes written as hex digits."""
    place = (F.lit(at) if isinstance(at, int) else at) % 64 * 2 + 1
    return F.conv(F.substr(noise, place, F.lit(2)), 16, 10).cast("int")


def _pick(letters: str, noise: Column, at: Column) -> Column:
    return F.substr(F.lit(letters), _number(noise, at) % len(letters) + 1, F.lit(1))


def _redrawn(value: Column, noise: Column, letters: int = 26) -> Column:
    """The value with each ASCII digit and letter drawn anew from its own kind."""

    def char(c: Column, i: Column) -> Column:
        return F.when(c.between("0", "9"), _pick(DIGITS, noise, i)).when(c.between("a", "z"), _pick(LOWER[:letters], noise, i)).when(c.between("A", "Z"), _pick(UPPER[:letters], noise, i)).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), char), "")


def _luhn_digit(body: Column) -> Column:
    """Check digit that makes the digits of ``body`` and itself a valid number."""
    digits = F.split(F.reverse(F.regexp_replace(body, r"\D", "")), "")
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, F.lit(2) * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return ((10 - F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _noise(key: str, draw: Column, value: Column) -> Column:
    return F.concat(*[F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(part), draw.cast("string"), value), 256) for part in ("1", "2")])


def _renamed(word: Column, female: Column, noise: Column, draw: Column) -> Column:
    """Another name of the same gender and script, a syllable longer with each draw."""

    def made(parts: tuple[str, ...]) -> Column:
        pick = F.transform(F.sequence(F.lit(0), draw + 3), lambda k: F.element_at(F.array(*[F.lit(p) for p in parts]), _number(noise, k) % len(parts) + 1))
        return F.concat(F.array_join(pick, ""), F.when(female, ENDINGS["f", parts]).otherwise(ENDINGS["m", parts]))

    of_script = F.when(word.rlike(r"\p{IsCyrillic}"), made(CYRILLIC)).when(word.rlike(r"\p{IsGreek}"), made(GREEK))
    return F.initcap(of_script.when(word.rlike(r"\p{IsArmenian}"), made(ARMENIAN)).otherwise(made(LATIN)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def entity(kind: Column, value: Column) -> Column:
    """One spelling for all spellings of an address or number; phone numbers get their country code."""
    digits = _digits(value)
    phone = F.when(digits.startswith("0") & ~value.startswith("+"), digits).when((F.length(digits) == 10) & ~value.startswith("+"), F.concat(F.lit("+1"), digits))
    return (
        F.when(kind.isin("email", "secret", "ip6"), F.lower(value))
        .when(kind == "card", digits)
        .when(kind == "phone", phone.otherwise(F.concat(F.lit("+"), digits)))
        .otherwise(value)
    )


def as_written(kind: Column, value: Column, made: Column) -> Column:
    """The surrogate ``made`` for an entity in the format of ``value``, one of its spellings."""
    longer = F.length(made) - F.length(value)
    cased = F.transform(F.split(made, ""), lambda c, i: F.when(F.substr(value, F.greatest(i - longer, F.lit(-1)) + 1, F.lit(1)).rlike("[A-Z]") & (i >= longer), F.upper(c)).otherwise(c))
    # A number written without its country code leaves it out of the surrogate too.
    short = (kind == "phone") & ~value.startswith("+") & (F.length(_digits(value)) == 10) & made.startswith("+")
    digits = F.substr(_digits(made), F.when(short, 2).otherwise(1))
    count = F.length(_digits(value))
    placed = F.transform(F.split(value, ""), lambda c, i: F.when(c.between("0", "9"), F.substr(digits, F.length(_digits(F.substr(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c))
    return (
        F.when(kind.isin("email", "secret"), F.array_join(cased, ""))
        .when(kind.isin("phone", "card"), F.concat(F.array_join(placed, ""), F.substr(digits, count + 1)))
        .otherwise(made)
    )


def surrogate(kind: Column, value: Column, key: str, draw: Column) -> Column:
    """Made-up value for an entity; another ``draw`` gives another.

    Names come as single words of the kinds ``woman`` and ``man``. Phone numbers and
    e-mail addresses grow after ten draws, as short ones can run out.
    """
    noise = _noise(key, draw, value)
    last_dot = F.length(value) - F.length(F.substring_index(value, ".", -1))
    code = F.regexp_extract(value, COUNTRY, 0)
    more = F.greatest(draw - 10, F.lit(0))
    card = F.concat(F.substring(value, 1, 1), _redrawn(F.substr(value, F.lit(2), F.length(value) - 2), noise))
    octets = [(_number(noise, i) % n + low).cast("string") for i, n, low in ((0, 223, 1), (1, 256, 0), (2, 256, 0), (3, 254, 1))]
    return (
        F.when(kind == "email", F.concat(_redrawn(F.concat(F.repeat(F.lit("a"), more), F.substr(value, F.lit(1), last_dot)), noise), F.substring_index(value, ".", -1)))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "ip6", F.concat_ws(":", F.lit("2001:db8"), *[F.lower(F.substring(noise, 4 * i + 1, 4)) for i in range(6)]))
        .when(kind == "phone", F.concat(code, _redrawn(F.concat(F.substr(value, F.length(code) + 1), F.repeat(F.lit("0"), more)), noise)))
        .when(kind == "card", F.concat(card, _luhn_digit(card)))
        .when(kind == "key", F.concat(F.substring(value, 1, 4), _redrawn(F.substr(value, F.lit(5)), noise)))
        .when(kind == "secret", _redrawn(value, noise, 6))
        .otherwise(_renamed(value, kind == "woman", noise, draw))
    )


def detected(text: Column) -> Column:
    """All personal values of a text in order, as structs of ``kind`` and ``value``.

    Long numbers that are no cards come along as the kind ``number``; they stay as they are.
    """

    def named(value: Column) -> Column:
        kind = F.when(F.lit(False), "")
        for name, pattern in VALUES.items():
            found = value.rlike(f"^(?:{pattern})$")
            kind = kind.when(found & (F.right(value, F.lit(1)) != _luhn_digit(F.substr(value, F.lit(1), F.length(value) - 1))), "number") if name == "card" else kind
            kind = kind.when(found, name)
        return F.struct(kind.otherwise("secret").alias("kind"), value.alias("value"))

    return F.transform(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), named)


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``kind`` and ``value``, an entity, with its ``surrogate``, free of collisions.

    Values whose surrogate is taken, by a smaller value or by the corpus itself,
    draw again until none is left. Each word of a name has a surrogate of its own,
    so a surname stays the same with and without a first name.
    """
    values, is_name = checkpointed(values.distinct()), F.col("kind") == "name"
    gender = F.when(F.col("value").rlike(rf"^(?:{FEMALE}|{HERS})[.]?\x20"), "woman").otherwise("man")
    words = values.where(is_name).select(F.col("value").alias("name"), gender.alias("kind"), F.posexplode(F.split("value", " ")).alias("at", "value"))
    is_title = (F.col("at") == 0) & F.col("value").rlike(rf"^(?:{MALE}|{FEMALE})[.]?$")
    single = values.where(~is_name).select("kind", "value").unionByName(words.where(~is_title).select("kind", "value"))
    drawn = _drawn_apart(single, key)
    renamed = words.join(drawn, ["kind", "value"], "left").withColumn("part", F.when(is_title, F.col("value")).otherwise(F.col("surrogate")))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "part"))), lambda x: x["part"]), " ")
    names = renamed.groupBy(F.col("name").alias("value")).agg(whole.alias("surrogate")).withColumn("kind", F.lit("name"))
    return drawn.where(~F.col("kind").isin("woman", "man")).unionByName(names)


def _drawn_apart(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``value``, drawn until no two are equal."""
    table = checkpointed(values.distinct().withColumn("draw", F.lit(0)))
    originals = table.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
    order = Window.partitionBy("surrogate").orderBy("draw", "value", "kind")
    while True:
        drawn = table.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, F.col("draw")))
        taken = drawn.join(originals, "surrogate", "left").withColumn("again", F.col("real").isNotNull() | (F.row_number().over(order) > 1))
        checked = checkpointed(taken.select("kind", "value", "surrogate", "draw", "again"))
        if checked.where("again").isEmpty():
            return checked.select("kind", "value", "surrogate")
        table = checked.select("kind", "value", (F.col("draw") + F.col("again").cast("int")).alias("draw"))


def with_surrogates(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The rows with every personal value in ``text`` replaced, and ``replaced``, their number.

    Only texts with such values take part in a shuffle, under a digest of the
    text; equal texts are worked out once. Null and empty texts stay as they
    are, repeated rows stay repeated. An existing column ``replaced`` is
    overwritten.
    """
    body, digest = F.col(f"`{text}`"), "__digest"
    hinted = F.when(body.rlike(HINT), F.when(body.rlike(PATTERN), F.sha2(body.cast("binary"), 256)))
    marked = df.drop("replaced").withColumn(digest, hinted)
    texts = marked.where(F.col(digest).isNotNull()).select(digest, detected(body).alias("found"))
    found = checkpointed(texts.groupBy(digest).agg(F.first("found").alias("found")))
    each = found.select(digest, F.posexplode("found").alias("at", "hit")).select(digest, "at", "hit.kind", F.col("hit.value").alias("written"))
    each, private = each.withColumn("value", entity(F.col("kind"), F.col("written"))), F.col("kind") != "number"
    named = each.join(surrogate_table(each.where(private).select("kind", "value"), key), ["kind", "value"], "left")
    new = F.when(private, as_written(F.col("kind"), F.col("written"), F.col("surrogate"))).otherwise(F.col("written"))
    named = named.select(digest, F.struct("at", new.alias("surrogate")).alias("new"), private.alias("private"))
    lists = named.groupBy(digest).agg(F.array_sort(F.collect_list("new")).alias("new"), F.count_if("private").cast("int").alias("replaced"))

    touched = marked.where(F.col(digest).isNotNull()).join(lists, digest)
    between = F.split(body, PATTERN, -1)
    rest = F.zip_with(F.col("new.surrogate"), F.slice(between, F.lit(2), F.size("new")), lambda a, b: F.concat(a, b))
    done = touched.withColumn(text, F.concat(between[0], F.array_join(rest, "")))
    columns = [F.col(f"`{c}`") for c in df.drop("replaced").columns] + [F.col("replaced")]
    return marked.where(F.col(digest).isNull()).withColumn("replaced", F.lit(0)).select(columns).unionByName(done.select(columns))
