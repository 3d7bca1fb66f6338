"""Replacement of personal data and credentials by keyed surrogates.

Every detected entity gets a surrogate of its own kind and form: digits become
digits, letters become letters of the same case, addresses stay valid, card
numbers keep their check-sum behaviour, and names keep their script and, where
a form of address tells it, their gender.  The surrogate follows from a secret
key and the entity, so one entity has one surrogate in all documents and all
its spellings, and nobody without the key can get back.

Different entities never share a surrogate, and no surrogate is an entity of
the corpus: surrogates are checked over the whole corpus, and those that clash
are drawn again.

A null text stays null.  All work is done by built-in functions.
"""

from __future__ import annotations

import secrets
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import documents, staged

# Groups that may repeat without a limit are possessive: the matcher then loops, where it would
# otherwise call itself once for each repetition until its stack is full.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
#: A credential after its name; only what follows the last quote, sign or space is replaced.
CREDENTIAL = r"""(?<![A-Za-z0-9])(?i:token|password|passwd|secret|api_?key)\s?[=:]\s?["']?(?=[A-Za-z+/_-]*\d)[A-Za-z0-9+/_-]{8,}+"""
IP_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<!\w)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?!\w)"
SOCIAL_SECURITY = r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)"
ACCOUNT = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
ENTITY = "|".join((EMAIL, ACCESS_KEY, CREDENTIAL, IP_ADDRESS, SOCIAL_SECURITY, PHONE, CARD, ACCOUNT))

#: Forms of address, which show that a name follows and may tell its gender.
MALE_TITLES = ("Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин", "Κύριος")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία")
OTHER_TITLES = ("Dr", "Prof")
TITLES = MALE_TITLES + FEMALE_TITLES + OTHER_TITLES
#: At least two letters, the first a capital; parts may follow a hyphen or an apostrophe, but a possessive ending isn't one.
NAME_WORD = r"\p{Lu}(?=[\p{L}\p{M}]|['’]\p{L}{2})[\p{L}\p{M}]*+(?:[-'’](?![sS](?![\p{L}\p{M}]))\p{L}[\p{L}\p{M}]*+)*+"
#: Initials and small words that may stand before each word of a name; they aren't replaced.
NAME_LINKS = r"(?:\p{Lu}\. ?|(?:von|van|vom|zu|zum|der|den|de|del|della|di|da|dos|du|la|le|ter|ten|bin|ibn|al|el)[ -]|[dl]['’])*+"
TITLED_NAME = rf"(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})\.? )++(?:\p{{Lu}} )*+{NAME_LINKS}{NAME_WORD}(?: {NAME_LINKS}{NAME_WORD})*+"

#: Consonants and vowels that surrogate names are made of, and their endings by gender.
SOUNDS = {
    "latin": ("bdfgklmnprstvz", "aeiou", {"male": "n", "female": "a", "": "er"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"male": "н", "female": "а", "": "ко"}),
    "greek": ("βγδζκλμνπρστ", "αεηιο", {"male": "ς", "female": "α", "": "ου"}),
}
#: Most draws for one entity; each later draw may be longer, so clashes die out long before.
MAX_DRAWS = 20


def _kind(match: Column) -> Column:
    """What an entity is, from its form."""
    forms = ((EMAIL, "email"), (ACCESS_KEY, "access key"), (CREDENTIAL, "credential"), (IP_ADDRESS, "ip address"), (SOCIAL_SECURITY, "number"), (PHONE, "phone"), (CARD, "number"), (ACCOUNT, "account"))
    kind = F.lit("name")
    for pattern, name in reversed(forms):
        kind = F.when(match.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def find_entities(docs: DataFrame) -> DataFrame:
    """All texts with their entities: doc_id, text, pattern, found (all matches of the pattern in order).

    Names are first found after a form of address.  Their words then count as
    entities everywhere in that document.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    named = texts.withColumn("titled", F.regexp_extract_all("text", F.lit(TITLED_NAME), F.lit(0)))
    words = F.flatten(F.transform("titled", lambda t: F.regexp_extract_all(t, F.lit(rf"(?<!\p{{L}}){NAME_WORD}"), F.lit(0))))
    words = F.array_except(words, F.array(*map(F.lit, TITLES)))
    # Longer words first, or a name that begins another one would cut it short.
    words = F.reverse(F.array_sort(F.transform(words, lambda w: F.struct(F.length(w), w.alias("word")))))["word"]
    names = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{M}])"))
    pattern = F.when(F.size(words) > 0, F.concat(F.lit(ENTITY + "|"), names)).otherwise(F.lit(ENTITY))
    return named.withColumn("pattern", pattern).withColumn("found", F.expr("regexp_extract_all(text, pattern, 0)"))


def _name_traits(word: Column, titled: Column) -> Column:
    """Gender and script of a name word, for example ``female latin``."""

    def addressed(titles: tuple[str, ...], last: bool) -> Column:
        others = "|".join(title for title in TITLES if title not in titles)
        title = rf"^(?:(?:{others})\.? )*+(?:{'|'.join(titles)})\.? "
        place = F.concat(F.lit(r"(?<!\p{L})"), word, F.lit("$" if last else " "))
        return F.exists(titled, lambda t: t.rlike(title) & F.rlike(t, place))

    script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").when(word.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    # Latin family names have no gender, so that a couple keeps one name.
    male = addressed(MALE_TITLES, False) | (addressed(MALE_TITLES, True) & (script != "latin"))
    female = addressed(FEMALE_TITLES, False) | (addressed(FEMALE_TITLES, True) & (script != "latin"))
    return F.concat_ws(" ", F.when(male, "male").when(female, "female").otherwise(""), script)


def list_mentions(found: DataFrame) -> DataFrame:
    """One row per mention: the document's key, place, kept prefix, written form, kind, traits and entity.

    The entity is the same for all spellings of one number or address.
    """
    mention = found.select("key", "titled", F.posexplode("found").alias("place", "match"))
    mention = mention.withColumn("kind", _kind(F.col("match")))
    # A credential keeps its name and a phone number its country.
    prefix = (
        F.when(F.col("kind") == "credential", F.regexp_extract("match", r"""^(?i:token|password|passwd|secret|api_?key)\s?[=:]\s?["']?""", 0))
        .when(F.col("kind") == "phone", F.regexp_extract("match", r"^\+\d{1,3}(?=\D)", 0))
        .otherwise("")
    )
    mention = mention.withColumn("prefix", prefix).withColumn("written", F.expr("substr(match, length(prefix) + 1)"))
    traits = F.when(F.col("kind") == "name", _name_traits(F.col("written"), F.col("titled"))).otherwise("")
    entity = (
        F.when(F.col("kind") == "email", F.lower("written"))
        .when(F.col("kind").isin("phone", "number"), F.regexp_replace("written", r"\D", ""))
        .when(F.col("kind") == "account", F.regexp_replace("written", " ", ""))
        .otherwise(F.col("written"))
    )
    return mention.select("key", "place", "prefix", "written", "kind", traits.alias("traits"), entity.alias("entity"))


def _draw(noise: Column, place: Column, size: int | Column) -> Column:
    """A number below ``size`` from three hexadecimal digits of the noise; places repeat after 42."""
    digits = F.substr(noise, (place % 42) * 3 + 1, F.lit(3))
    return (F.conv(digits, 16, 10).cast("int") % size).cast("int")


def _letter(letters: str | Column, place: Column) -> Column:
    return F.substr(F.lit(letters) if isinstance(letters, str) else letters, place + 1, F.lit(1))


def _disguised(text: Column, noise: Column, hexadecimal: Column) -> Column:
    """Each digit replaced by a digit and each letter by a letter of its case; a leading zero stays."""
    # As elements of an array both are worked out once, not again for every sign.
    given = F.array(F.struct(noise.alias("noise"), F.when(hexadecimal, 6).otherwise(26).alias("letters")))
    return F.transform(given, lambda g: _other_signs(text, g["noise"], g["letters"]))[0]


def _other_signs(text: Column, noise: Column, size: Column) -> Column:
    def other(sign: Column, place: Column) -> Column:
        digit = F.when(place == 0, F.when(sign == "0", "0").otherwise((_draw(noise, place, 9) + 1).cast("string"))).otherwise(_draw(noise, place, 10).cast("string"))
        return (
            F.when(sign.between("0", "9"), digit)
            .when(sign.between("a", "z"), _letter(string.ascii_lowercase, _draw(noise, place, size)))
            .when(sign.between("A", "Z"), _letter(string.ascii_uppercase, _draw(noise, place, size)))
            .otherwise(sign)
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _check_sum(digits: Column) -> Column:
    """The sum that card numbers are checked by: every second digit from the right counts double."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10


def _syllables(noise: Column, count: Column, consonants: str, vowels: str) -> Column:
    def syllable(i: Column) -> Column:
        return F.concat(_letter(consonants, _draw(noise, 2 * i, len(consonants))), _letter(vowels, _draw(noise, 2 * i + 1, len(vowels))))

    return F.array_join(F.transform(F.sequence(F.lit(1), count), syllable), "")


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """The surrogate of each (kind, traits, entity) for its number of earlier draws, ``draws``."""
    entity, draws = F.col("entity"), F.col("draws")
    seed = F.concat_ws("\n", F.lit(key), "kind", "entity", draws.cast("string"))
    noisy = entities.withColumn("noise", F.concat(F.sha2(F.concat(F.lit("1"), seed), 256), F.sha2(F.concat(F.lit("2"), seed), 256)))
    noise, no = F.col("noise"), F.lit(False)

    at = F.instr(entity, "@")
    extra = F.array_join(F.transform(F.sequence(F.lit(1), draws + 1), lambda i: F.when(i > draws, "").otherwise(_letter(string.ascii_lowercase, _draw(noise, 41 - i, 26)))), "")
    # A mail domain keeps its last label and has one surrogate for all its addresses.
    domain = F.substr(entity, at + 1)
    domain_noise = F.concat(*(F.sha2(F.concat(F.lit(f"{n}{key}@"), domain), 256) for n in (1, 2)))
    email = F.concat(_disguised(F.substr(entity, F.lit(1), at - 1), noise, no), extra, F.lit("@"), _disguised(F.regexp_replace(domain, r"\.[^.]+$", ""), domain_noise, no), F.regexp_extract(domain, r"\.[^.]+$", 0))

    def octet(part: Column, place: Column) -> Column:
        drawn = F.when((draws > 0) | (part.cast("int") > 255), _draw(noise, place, 256)).when(F.length(part) == 3, 100 + _draw(noise, place, 156)).when(F.length(part) == 2, 10 + _draw(noise, place, 90))
        return F.coalesce(drawn, _draw(noise, place, 10)).cast("string")

    address = F.array_join(F.transform(F.split(entity, r"\."), octet), ".")

    number = _disguised(entity, noise, no)
    # The last digit makes up for the difference, so a valid number stays valid and an invalid one invalid.
    last = (F.substr(number, F.length(number)).cast("int") + _check_sum(entity) - _check_sum(number) + 10) % 10
    number = F.concat(F.substr(number, F.lit(1), F.length(number) - 1), last.cast("string"))

    script = F.regexp_extract("traits", r"\w+$", 0)
    gender = F.trim(F.regexp_replace("traits", r"\w+$", ""))
    name = F.lit(None).cast("string")
    for known, (consonants, vowels, endings) in SOUNDS.items():
        ending = F.when(gender == "male", endings["male"]).when(gender == "female", endings["female"]).otherwise(endings[""])
        drawn = F.initcap(F.concat(_syllables(noise, 2 + draws, consonants, vowels), ending))
        name = F.when(script == known, drawn).otherwise(name)

    surrogate = (
        F.when(F.col("kind") == "email", email)
        .when(F.col("kind") == "ip address", address)
        .when(F.col("kind") == "number", number)
        .when(F.col("kind") == "access key", F.concat(F.lit("AKIA"), _disguised(F.substr(entity, F.lit(5)), noise, no)))
        .when(F.col("kind") == "account", F.concat(F.substr(entity, F.lit(1), F.lit(2)), _disguised(F.substr(entity, F.lit(3)), noise, no)))
        .when(F.col("kind") == "name", name)
        .otherwise(_disguised(entity, noise, entity.rlike("^[0-9a-f]+$")))
    )
    return noisy.select("kind", "traits", "entity", "draws", surrogate.alias("surrogate"))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every (kind, traits, entity) that no other entity has and that is none itself."""
    drawn = staged(draw_surrogates(entities.withColumn("draws", F.lit(0)), key), "surrogates")
    real = drawn.select("kind", F.col("entity").alias("surrogate")).distinct()
    for _ in range(MAX_DRAWS):
        shared = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("entity", "traits")).alias("first"), F.count("*").alias("n")).where("n > 1")
        clash = shared.select("kind", "surrogate", "first").union(drawn.join(real, ["kind", "surrogate"], "left_semi").select("kind", "surrogate", F.lit(None).cast(shared.schema["first"].dataType)))
        clash = staged(clash.groupBy("kind", "surrogate").agg(F.min("first").alias("first"), (F.count("*") > F.count("first")).alias("real")), "surrogate-clashes")
        if clash.isEmpty():
            return drawn
        judged = drawn.join(clash, ["kind", "surrogate"], "left")
        again = F.coalesce("real", F.lit(False)) | (F.col("first").isNotNull() & (F.struct("entity", "traits") != F.col("first")))
        judged = judged.select("kind", "traits", "entity", "draws", "surrogate", again.alias("again"))
        redrawn = draw_surrogates(judged.where("again").withColumn("draws", F.col("draws") + 1), key)
        drawn = staged(judged.where("not again").drop("again").unionByName(redrawn), "surrogates")
    raise RuntimeError(f"surrogates still clash after {MAX_DRAWS} draws")


def _in_form(written: Column, surrogate: Column, kind: Column) -> Column:
    """The surrogate with the spaces, brackets and signs of the mention it replaces."""
    digits = F.aggregate(
        F.split(written, ""),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        lambda state, sign: F.when(
            sign.rlike("[0-9A-Za-z]"),
            F.struct(F.concat(state["text"], F.substr(surrogate, state["used"] + 1, F.lit(1))).alias("text"), (state["used"] + 1).alias("used")),
        ).otherwise(F.struct(F.concat(state["text"], sign).alias("text"), state["used"].alias("used"))),
        lambda state: state["text"],
    )
    upper = (kind == "email") & (written == F.upper(written))
    return F.when(kind.isin("phone", "number", "account"), digits).when(upper, F.upper(surrogate)).otherwise(surrogate)


def replace_entities(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Every document with its entities replaced: doc_id, text, n_replaced.

    With the same ``key`` later corpora get the same surrogates, unless these
    clashed; without one a new key is drawn and forgotten.
    """
    key = key or secrets.token_hex(32)
    # Staged with the unchanged documents, so that texts are searched once and each is in exactly one part of the result.
    searched = staged(find_entities(docs), "entities")
    has_entities = F.coalesce(F.size("found") > 0, F.lit(False))
    found = searched.where(has_entities).withColumn("key", F.sha2(F.concat_ws("\n", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"), 256))
    mentions = staged(list_mentions(found), "mentions")
    surrogates = distinct_surrogates(mentions.select("kind", "traits", "entity").distinct(), key)
    replaced = mentions.join(surrogates, ["kind", "traits", "entity"]).select(
        "key", "place", F.concat("prefix", _in_form(F.col("written"), F.col("surrogate"), F.col("kind"))).alias("new")
    )
    # A set, because rows that repeat a document mention each entity again.
    by_document = replaced.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("place", "new")))["new"].alias("new"))
    parts = F.expr("split(text, pattern, -1)")
    pairs = F.zip_with(parts, "new", lambda part, new: F.array(part, F.coalesce(new, F.lit(""))))
    text = F.array_join(F.flatten(pairs), "")
    changed = found.join(by_document, "key").select("doc_id", text.alias("text"), F.size("new").cast("long").alias("n_replaced"))
    clean = searched.where(~has_entities)
    return clean.select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced")).union(changed)


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data and credentials replaced."""
    return replace_entities(documents(spark, root))
