"""Replace personal data by surrogates of the same type, gender, script and format.

A surrogate is derived from a secret key and the original value, so one value gets
one surrogate wherever it occurs.  Surrogates of different values are compared, and
those that coincide are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.session import checkpoint_root

MALE = "Mr|Mister|Sir|Herr|Herrn|Monsieur|Señor|Sr|Don|Signor|господин|г-н|κύριος"
NEUTRAL = "Dr|Doctor|Doktor|Prof|Professor"
FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Señorita|Sra|Doña|Signora|госпожа|г-жа|κυρία"

# an apostrophe or hyphen joins two parts of a name, but a possessive s is no part of it
_REST = r"(?:[\p{L}\p{M}]|['’](?=\p{L})(?!s(?!\p{L}))|-(?=\p{Lu}))"
_NAME = rf"\p{{Lu}}{_REST}{{0,40}}+"
_EMAIL = r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@[\p{L}\p{N}\-]++(?:\.[\p{L}\p{N}\-]++)+"
_ADDRESS = (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
            r"|(?<![\p{L}\p{N}:])(?:(?:[0-9a-fA-F]{1,4}:){7}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){0,5}:)"
            r"[0-9a-fA-F]{1,4}(?![\p{L}\p{N}:])")
_SECRET = r"(?<![\p{L}\p{N}])(?:[0-9a-fA-F]{32,}+|(?:AKIA|gh[a-z]_|sk-)[A-Za-z0-9]{16,}+)(?![\p{L}\p{N}])"
_PHONE = (r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[^\p{L}\p{N}(]{0,5})?\(\d{2,4}\)[^\p{L}\p{N}]{0,5}\d{3,4}[ .\-]?\d{3,4}(?!\d)"
          r"|(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .\-]?\d{2,4}){2,5}(?!\d)|(?<![\d\-])(?<!\d\.)\d{3}(?<mark>[ .\-])\d{3}\k<mark>\d{4}(?![\d\-])"
          r"|(?<![\p{L}\p{N}.,\-])0\d(?:[ .]\d{2}){4}(?!\d)|(?<![\p{L}\p{N}.,\-])0\d{2,4}[ /]\d{5,8}(?!\d)")
_NUMBER = r"(?<!\d)(?:\d{4}(?<gap>[ \-])\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{4}(?<part>[ \-])\d{6}\k<part>\d{5}|\d{3}-\d{2}-\d{4}|\d{9,19})(?!\d)"


_INITIAL = r"\p{Lu}\.\s?"


def _called(titles: str) -> str:
    """The first name after one of the titles."""
    return rf"(?=\p{{Lu}})(?<=(?<![\p{{L}}\p{{N}}])(?:{titles})\.?\s){_NAME}"


_GIVEN = r"(?=\s\p{Lu}[\p{L}.])"
# all names and initials after a title, as one group
_PERSON = (rf"(?<![\p{{L}}\p{{N}}])(?:{MALE}|{FEMALE}|{NEUTRAL})\.?\s(?:(?:{NEUTRAL})\.?\s)*+"
           rf"((?:{_INITIAL}){{0,4}}{_NAME}(?:\h(?:{_INITIAL}){{0,4}}{_NAME}){{0,5}})")
_DATA = "|".join((_EMAIL, _SECRET, _ADDRESS, _PHONE, _NUMBER))
PATTERN = f"{_DATA}|{_PERSON}"
# where a name may stand: any capitalised word, but a single letter only as an initial or after a title
_MENTION = (rf"(?<![\p{{L}}\p{{M}}\p{{N}}])\p{{Lu}}(?:{_REST}{{1,40}}+|(?=\.\s?\p{{Lu}})"
            rf"|(?<=(?:{MALE}|{FEMALE}|{NEUTRAL})\.?\s\p{{Lu}})(?!\p{{L}}))")
_PLACES = f"{_DATA}|{_MENTION}"
_INITIALS = "".join(sorted({title[0] for title in f"{MALE}|{FEMALE}|{NEUTRAL}".split("|")}))

_SYLLABLES = {
    "latin": ("ba de fi go ka le mi no ra se ti vo za lu ne ri", "n r s l", "a ia ina ella", "berg son well ton"),
    "cyrillic": ("ба де фи го ка ле ми но ра се ти во за лу не ри", "н р с л", "а ия ина елла", "енко чук ман вич"),
    "armenian": ("բա դե ֆի գո կա լե մի նո րա սե տի վո զա լու նե րի", "ն ր ս լ", "ա իա ինա ելա", "յան ունի ենց ուկ"),
    "greek": ("βα δε φι γο κα λε μι νο ρα σε τι βο ζα λου νε ρι", "ς ν ρ λ", "α ια ινα ελλα", "ιδης ακης πουλος ου"),
}


def has_personal_data(text: Column) -> Column:
    """Whether a text has anything to replace.

    Simple searches for what every match contains spare most texts the full pattern.
    """
    titled = (text.rlike(rf"[{_INITIALS}][\p{{L}}\-]{{1,9}}\.?\s\p{{Lu}}")
              & text.rlike(rf"[{_INITIALS}](?<=(?={MALE}|{FEMALE}|{NEUTRAL}).)[\p{{L}}\-]+\.?\s\p{{Lu}}"))
    return F.coalesce((text.rlike(r"[\d@]|sk-|AKIA|gh[a-z]_|::") | titled) & text.rlike(PATTERN), F.lit(False))


def kind_of(value: Column) -> Column:
    """The type of a found value, by its format."""
    return (F.when(value.contains("@"), "email").when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
            .when(value.rlike(r"^[0-9a-fA-F:]*::?[0-9a-fA-F:]*$"), "hex")
            .when(value.rlike(r"^\p{Lu}[\p{L}\p{M}'’\-]*$") & ~value.rlike(r"^[0-9A-F]{32,}$"), "name")
            .when(value.rlike(r"^[0-9a-fA-F]{32,}$"), "hex").when(value.rlike(r"^[A-Za-z]"), "secret")
            .when(value.rlike(r"^[+(]|^0\d+[ ./]|^\d{3}[ .\-]\d{3}[ .\-]\d{4}$"), "phone").otherwise("number"))


def _draw(stream: Column, i: Column | int) -> Column:
    """The i-th number from 0 to 255 of a stream of hexadecimal digits; it repeats after 64."""
    at = (i % 64) * 2 + 1
    return F.conv(F.substr(stream, F.lit(at) if isinstance(at, int) else at, F.lit(2)), 16, 10).cast("int")


def _pick(choices: str, number: Column) -> Column:
    items = choices.split()
    return F.element_at(F.array(*map(F.lit, items)), number % len(items) + 1)


def _word(syllables: str, stream: Column, length: Column) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), length), lambda i: _pick(syllables, _draw(stream, i))), "")


def _same_shape(value: Column, stream: Column, letters: Column) -> Column:
    """Each digit and letter replaced by another of its case; all else as it is."""
    def one(c: Column, i: Column) -> Column:
        n = _draw(stream, i)
        letter = F.substr(letters, n % F.length(letters) + 1, F.lit(1))
        return (F.when((i == 0) & (c == "0"), c).when(c.rlike(r"\d"), F.when(i == 0, n % 9 + 1).otherwise(n % 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _luhn(number: Column) -> Column:
    """The checksum of a card number's digits; 0 for a valid one."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9)
                                                      .otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10


def with_surrogate(values: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate``, drawn from the key, ``value`` and ``attempt``, fitting ``kind``."""
    value, kind, stream, shaped = (F.col(c) for c in ("value", "kind", "_stream", "_shaped"))
    name = F.lit(None).cast("string")
    # names in scripts without syllables of their own get Latin ones
    for script, (syllables, male, female, family) in _SYLLABLES.items():
        # further attempts make longer names, so there is always a free one
        start = _word(syllables, stream, F.col("attempt") + 2)
        end = (F.when(kind == "male", _pick(male, _draw(stream, 0)))
               .when(kind == "female", _pick(female, _draw(stream, 0))).otherwise(_pick(family, _draw(stream, 0))))
        made = F.initcap(F.concat(start, end))
        name = made if script == "latin" else F.when(value.rlike(rf"^\p{{Is{script.capitalize()}}}"), made).otherwise(name)
    is_name = kind.isin("male", "female", "name")
    card = (kind == "number") & (F.length(F.regexp_replace(value, r"\D", "")) >= 13)
    open_card = F.concat(F.substr(shaped, F.lit(1), F.length(shaped) - 1), F.lit("0"))
    country = r"^\+\d{1,3}(?=\D)"
    # an address of few letters and digits has few others of its shape, so further attempts are longer
    longer = F.when(F.col("attempt") > 0, _word("a b c d e f g h i j k l m n o p", stream, F.col("attempt"))).otherwise("")
    return (values
            .withColumn("_stream", F.sha2(F.concat_ws("\n", F.lit(key), F.col("attempt").cast("string"),
                                                      F.lower("value")), 512))
            .withColumn("_shaped", F.when(is_name, name).when(kind == "address", F.array_join(
                F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_draw(stream, i) % 254 + 1).cast("string")), "."))
                .otherwise(_same_shape(value, stream, F.when(kind == "hex", "abcdef")
                                       .otherwise("abcdefghijklmnopqrstuvwxyz"))))
            .withColumn("_check", F.when(F.when(card, _luhn(value) == 0), (10 - _luhn(open_card)) % 10))
            .withColumn("surrogate", F.when(
                is_name & (F.length("value") > 1) & (F.upper("value") == value), F.upper(shaped))
                .when(kind == "email", F.concat(longer, F.regexp_extract(shaped, r"^(.*\.)", 1),
                                                F.regexp_extract(value, r"([^.]+)$", 1)))
                .when(kind == "phone", F.concat(F.regexp_extract(value, country, 0),
                                                F.regexp_replace(shaped, country, "")))
                .when(F.col("_check").isNotNull(), F.concat(F.substr(shaped, F.lit(1), F.length(shaped) - 1),
                                                            F.col("_check").cast("string")))
                .otherwise(shaped))
            .drop("_stream", "_shaped", "_check"))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``surrogate`` for a table ``(value, kind)``, no surrogate given twice.

    Nor is any of them one of the values.  Of values whose surrogates coincide, the
    first in order keeps it and the others draw again until all differ.
    """
    drawn = with_surrogate(values.groupBy("value").agg(F.min("kind").alias("kind"))
                           .withColumn("attempt", F.lit(0)), key).checkpoint()
    while True:
        owners = drawn.groupBy("surrogate").agg(F.min("value").alias("owner"), F.count("*").alias("n")).where("n > 1")
        again = (drawn.join(owners, "surrogate").where("value <> owner").select("value")
                 .unionByName(drawn.select("surrogate").join(drawn.select(F.col("value").alias("surrogate")),
                                                             "surrogate", "left_semi")
                              .join(drawn, "surrogate").select("value")).distinct())
        if again.isEmpty():
            return drawn.select("value", "surrogate")
        redrawn = with_surrogate(drawn.join(again, "value", "left_semi").drop("surrogate")
                                 .withColumn("attempt", F.col("attempt") + 1), key)
        drawn = drawn.join(again, "value", "left_anti").unionByName(redrawn).checkpoint()


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text``; rows and other columns unchanged.

    Replaced are email and IP addresses, phone, card and other long numbers,
    secrets, and names that follow a title, whose gender they keep, also where the
    text has them without the title.  Null and empty texts stay as they are.  Only texts with personal data are shuffled.
    """
    checkpoint_root(documents.sparkSession)
    text = F.col("text")
    found = has_personal_data(text)
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_PERSON), F.lit(1)),
                                  lambda run: F.regexp_extract_all(run, F.lit(_NAME), F.lit(0))))
    hits = F.concat(F.regexp_extract_all(text, F.lit(_DATA), F.lit(0)), names)
    typed = lambda titles, kind: F.transform(F.regexp_extract_all(text, F.lit(_called(titles) + _GIVEN), F.lit(0)),
                                             lambda v: F.struct(v.alias("value"), F.lit(kind).alias("kind")))
    # what a text needs depends on the text alone, so copies of it share one entry
    uses = (documents.where(found).select(F.xxhash64("text").alias("key"), F.explode(F.concat(
        F.transform(hits, lambda v: F.struct(v.alias("value"), kind_of(v).alias("kind"))),
        typed(MALE, "male"), typed(FEMALE, "female"))).alias("hit"))
        .select("key", "hit.value", "hit.kind").distinct().checkpoint())
    given = surrogates(uses.select("value", "kind"), key)
    maps = (uses.select("key", "value").distinct().join(given, "value")
            .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("new")))
    # the row travels as one value, so its column names can't clash with those made here
    pieces = F.zip_with(F.split("row.text", _PLACES, -1), F.regexp_extract_all("row.text", F.lit(_PLACES), F.lit(0)),
                        lambda piece, hit: F.concat(piece, F.coalesce(F.col("new")[hit], hit, F.lit(""))))
    changed = (documents.where(found).select(F.xxhash64("text").alias("key"), F.struct("*").alias("row"))
               .join(maps, "key").select(*[F.array_join(pieces, "").alias(c) if c == "text" else F.col("row")[c].alias(c)
                                           for c in documents.columns]))
    return documents.where(~found).unionByName(changed)


def private_documents(spark: SparkSession, root: str, key: str = "quantlake") -> DataFrame:
    """Every stored document with its personal data replaced."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(documents, key)
