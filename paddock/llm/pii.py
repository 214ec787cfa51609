"""Personal data and secrets replaced by consistent surrogates.

Every entity gets one surrogate, derived from a key, wherever and however it
is written, and no two entities share one.  A surrogate looks like what it
replaces: digits stay digits, letters keep their case and script, separators
stay in place, and a given name follows the gender that its title tells.  Given
names and surnames are entities of their own, so whoever is named in full once
and by surname later stays recognisable as one person.  A name is found by a
title before it, in up to eight words, and is then replaced wherever else the
same document has one of its words.

Not found: names that no title precedes anywhere in the document, postal
addresses, and numbers in other forms than those below.  A telephone number
with an area code's zero right behind another number counts as part of it.  One number with and
without its country code, or one IPv6 address in short and in full, counts as
two entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.columns import let, packed, unpacked
from paddock.llm.quality import STOP_WORDS
from paddock.llm.storage import stored

_FEMALE = r"(?:Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Госпожа|Κυρία)"
_MALE = r"(?:Mr|Herr|Señor|Sr|Monsieur|Господин|Κύριος)"
_TITLE = r"^\p{L}+\.? (?:(?:Dr|Prof)\.? )*"
# Words before a surname that stay as they are, as in "van der Berg".
_OF = (r"(?:(?:van|von|vom|de|del|della|di|da|do|dos|du|ter|ten|af|av|bin|ibn|"
       r"al|el) (?:(?:der|den|dem|la|las|los|le) )?)?")
# What joins the parts of one word: Smith-Jones, Abd-al-Rahman, O'Brien; not
# the end of "Smith's".
_JOINT = r"(?:-(?:\p{Ll}{1,3}-)?(?=\p{Lu})|['’](?=\p{Lu}|\p{L}{3}))"
_WORD = (r"(?:[dl]['’])?\p{Lu}(?:[\p{L}\p{M}]++|(?=" + _JOINT + r"))(?:"
         + _JOINT + r"[\p{L}\p{M}]++){0,4}")
_INITIALS = r"\p{Lu}(?:\.-?\p{Lu}){0,3}\.?(?= " + _OF + r"\p{Lu})"
_PART = f"{_OF}(?:{_WORD}|{_INITIALS})"
_NAME = rf"\.? (?:(?:Dr|Prof)\.? )*{_PART}(?: {_PART}){{0,7}}"
_IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
_NATIONAL = r"(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
# With the zero that starts an area code: (020) 7946 0958, 01 23 45 67 89.
_AREA = (r"(?<!\d)(?:\(0\d{1,4}\) ?\d{3,4}[ -]?\d{3,4}|"
         r"0\d{2,4}[ -]\d{3,4}[ -]?\d{3,4}|0\d(?:[ .]\d\d){4})(?!\d)")
_CHAR = r"\p{L}\p{M}\p{N}"
_LOCAL = rf"[{_CHAR}_.%+-]"
# Where a digit group starts an entity of its own, a longer number ends.
_SAME = rf"(?!{_IP}|{_NATIONAL})"
_NO_CARD = (r"(?!(?<!\d)\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{5})"
            r"(?!\d|[ -]\d{4}(?!\d)))")
_IBAN = r"\b[A-Z]{2}\d{2}"
_ABROAD = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}"

# Kinds of entities, tried in this order at each place of a text.  Each has
# the pattern of a mention, the part of a mention that stays as it is, and
# whether only digits tell two entities apart.
KINDS = {
    # Tried only where a word starts, or long words would take quadratic time.
    # No part is tried in two ways, so a domain may have any length.
    "email": (rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@(?:[{_CHAR}-]++\.(?=[{_CHAR}]))++"
              rf"\p{{L}}[{_CHAR}]++(?:-++[{_CHAR}]++)*+", r"^(?!)", False),
    "secret": (r"\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|secret|token|"
               r"api_?key)\b)[\"']? ?[=:] ?[\"']?[\w+/-]{8,}",
               r"^AKIA|^\w+[\"']? ?[=:] ?[\"']?", False),
    "ip": (_IP, r"^(?!)", False),
    # Eight groups, or fewer around a double colon; with a digit at least.
    "ipv6": (r"(?<![\w:])(?=[A-Fa-f:]*+\d)(?=[0-9A-Fa-f:]{0,35}::|"
             r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f])"
             r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
             r"^(?!)", False),
    "ssn": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", r"^(?!)", True),
    "iban": (rf"{_IBAN}(?: ?{_SAME}(?!{_IBAN}(?: ?[A-Z0-9]{{4}}){{3}})"
             rf"[A-Z0-9]{{4}}){{3,7}}(?: ?{_SAME}[A-Z0-9]{{1,3}})?\b",
             r"^[A-Z]{2}", False),
    "card": (rf"(?<!\d){_SAME}\d(?:[ -]?{_SAME}\d){{12}}"
             rf"(?:[ -]?{_SAME}{_NO_CARD}\d){{0,6}}(?!\d)", r"^\d", True),
    # The second form is for numbers whose own groups look like another entity.
    "phone": (rf"{_ABROAD}(?:[ .-]?{_SAME}{_NO_CARD}\d{{2,4}}){{1,4}}(?!\d)|"
              rf"{_ABROAD}(?:[ .-]?\d{{2,4}}){{1,4}}(?!\d)|{_NATIONAL}|"
              rf"{_AREA}",
              r"^\+\d", True),
    "female": (r"\b" + _FEMALE + _NAME, _TITLE, False),
    "male": (r"\b" + _MALE + _NAME, _TITLE, False),
}
_ANY = "|".join(f"(?:{pattern})" for pattern, _, _ in KINDS.values())
_TITLED = f"{KINDS['female'][0]}|{KINDS['male'][0]}"
# Consonants and vowels that names are made of, by script.
_SYLLABLES = {"Latin": ("bdfgklmnprstvz", "aeiou"),
              "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
              "Greek": ("βγδζθκλμνπρστ", "αειου")}
_MARK = "\ue000"


def replace_personal_data(docs: DataFrame, key: str,
                          id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with surrogates in the text.

    Adds ``n_replaced``, the number of mentions.  Texts without a mention are
    unchanged, null included.  ``id_column`` must be unique.  The same ``key``
    gives the same surrogates for the same table; whoever knows it can test
    guesses, so it must be secret.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    pattern = _mention_pattern(F.col(text_column))
    found = F.regexp_extract_all(F.col(text_column), pattern, F.lit(0))
    mentions = docs.select(F.col(id_column).alias("_id"),
                           F.posexplode(found).alias("_at", "_mention"))
    mentions = stored(_described(mentions), "mentions")
    chosen = surrogates(mentions.select("_kind", "_entity"), key)
    replaced = mentions.join(chosen, ["_kind", "_entity"]).groupBy("_id").agg(
        F.sort_array(F.collect_list(F.struct("_at", "_part", F.concat(
            "_kept", _in_format(F.col("_rest"), F.col("_surrogate"),
                                F.col("_kind"))).alias("new"))))
        .alias("_new"))
    rows = packed(docs, _id=F.col(id_column)).join(replaced, "_id", "left")
    own = F.col("row")[text_column]
    # The text before a mention comes with its first part.
    text = F.when(F.col("_new").isNull(), own).otherwise(let(
        {"between": F.split(own, _mention_pattern(own), -1),
         "new": F.col("_new")}, lambda v: F.concat(
            F.array_join(F.transform(v["new"], lambda m: F.concat(
                F.when(m["_part"] == 0, F.get(v["between"], m["_at"]))
                .otherwise(" "), m["new"])), ""),
            F.element_at(v["between"], -1))))
    return unpacked(rows, docs, {"n_replaced": F.coalesce(F.size(F.filter(
        "_new", lambda m: m["_part"] == 0)), F.lit(0)).cast("long")},
        {text_column: text})


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``_kind`` and ``_entity``.

    Candidates come from a keyed hash.  One that another entity of the kind
    drew as well, holds already, or bears in reality is drawn again with the
    next number, by all but the first; later draws grow longer, so there is
    always room.
    """
    entities = stored(entities.distinct(), "entities")
    taken = entities.select("_kind", F.col("_entity").alias("_surrogate"))
    waiting, done, draw = entities, None, 0
    while done is None or not waiting.isEmpty():
        drawn = stored(waiting.withColumn(
            "_surrogate", _draw(F.col("_kind"), F.col("_entity"), key, draw)),
            "draws")
        won = drawn.groupBy("_kind", "_surrogate").agg(
            F.min("_entity").alias("_entity")).join(
                taken, ["_kind", "_surrogate"], "left_anti")
        won = stored(won.select("_kind", "_entity", "_surrogate"), "surrogates")
        waiting = drawn.drop("_surrogate").join(
            won, ["_kind", "_entity"], "left_anti")
        taken = taken.union(won.select("_kind", "_surrogate"))
        done = won if done is None else done.union(won)
        draw += 1
    return done


def _mention_pattern(text: Column) -> Column:
    """What counts as a mention in a text: every kind of entity, and the words
    of its titled names where they stand alone."""
    titled = F.regexp_extract_all(text, F.lit(_TITLED), F.lit(0))
    words = F.flatten(F.transform(titled, lambda name: F.regexp_extract_all(
        F.regexp_replace(name, _TITLE, ""), F.lit(_WORD), F.lit(0))))
    # A sentence may start after an initial; its first word is no name.
    names = F.filter(F.array_distinct(words),
                     lambda w: ~F.lower(w).isin(*STOP_WORDS))
    return let({"names": names}, lambda v: F.when(
        F.size(v["names"]) > 0, F.concat(
            F.lit(_ANY + r"|(?<![\p{L}\p{M}])(?:"),
            # A longer name comes before one that it starts with.
            F.array_join(F.sort_array(v["names"], False), "|"),
            F.lit(r")(?![\p{L}\p{M}])"))).otherwise(_ANY))


def _described(mentions: DataFrame) -> DataFrame:
    """Kind of each mention, its constant start, the rest, and the entity:
    what all ways to write it have in common.  A name has a row for each of
    its words, the last of which is the surname; a word without a title is of
    the kind that it has where the document gives the title."""
    mention = F.col("_mention")
    kind, kept, digits = F.lit(None), F.lit(None), F.lit(False)
    for name, (pattern, start, only_digits) in reversed(KINDS.items()):
        own = mention.rlike(f"^(?:{pattern})$")
        kind = F.when(own, name).otherwise(kind)
        kept = F.when(own, F.regexp_extract(mention, start, 0)).otherwise(kept)
        digits = F.when(own, only_digits).otherwise(digits)
    out = mentions.withColumn("_kind", kind).withColumn(
        "_kept", F.coalesce(kept, F.lit(""))).withColumn("_digits", digits)
    rest = F.substring(mention, F.length("_kept") + 1, F.length(mention))
    entity = F.when(F.col("_digits"), F.regexp_replace(rest, r"\D", "")) \
        .when(F.col("_kind").isin("email", "ipv6"), F.lower(rest)) \
        .when(F.col("_kind").isNull(), F.initcap(rest)).otherwise(rest)
    out = out.select("_id", "_at", "_kind", "_kept", rest.alias("_rest"),
                     entity.alias("_entity"))
    named = F.col("_kind").isin("female", "male")
    words = F.regexp_extract_all("_rest", F.lit(r"(?:\p{Ll}+ )*[^ ]+"), F.lit(0))
    before = F.regexp_extract("_word", r"^(?:\p{Ll}+ )*", 0)
    word = F.substring("_word", F.length(before) + 1, F.length("_word"))
    last = F.col("_part") == F.size(words) - 1
    out = out.select("*", F.posexplode(F.when(named, words)
                                       .otherwise(F.array("_rest")))
                     .alias("_part", "_word")).select(
        "_id", "_at", "_part",
        F.when(named & last, "surname").otherwise(F.col("_kind"))
        .alias("_kind"),
        F.concat(F.when(F.col("_part") == 0, F.col("_kept")).otherwise(""),
                 F.when(named, before).otherwise("")).alias("_kept"),
        F.when(named, word).otherwise(F.col("_word")).alias("_rest"),
        F.when(named, F.initcap(word)).otherwise(F.col("_entity"))
        .alias("_entity"))
    # Of the kinds that a word has in a document, "surname" sorts last.
    titled = F.max("_kind").over(Window.partitionBy("_id", "_entity"))
    # What is a mention only beside its neighbours in the text is like no kind.
    return out.withColumn("_kind", F.coalesce("_kind", titled, F.lit("other")))


def _draw(kind: Column, entity: Column, key: str, draw: int) -> Column:
    """A candidate: each character replaced by one of its class."""
    seed = F.concat_ws(_MARK, F.lit(key), F.lit(str(draw)), kind, entity)
    characters = F.split(entity, "")

    def number(i: Column) -> Column:
        return F.pmod(F.xxhash64(F.sha2(seed, 256), i), F.lit(1 << 30))

    def pick(alphabet: str, i: Column) -> Column:
        return F.substring(F.lit(alphabet), F.pmod(
            number(i), F.lit(len(alphabet))).cast("int") + 1, F.lit(1))

    def other(c: Column, i: Column) -> Column:
        hexadecimal = (kind == "ipv6") | entity.rlike("^[0-9a-f]{16,}$")
        plain = (F.when(c.rlike(r"^\d$"), pick("0123456789", i))
                .when(hexadecimal & c.rlike("^[a-f]$"), pick("abcdef", i))
                .when(c.rlike("^[a-z]$"), pick("abcdefghijklmnopqrstuvwxyz", i))
                .when(c.rlike("^[A-Z]$"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i)))
        for script, (consonants, vowels) in _SYLLABLES.items():
            plain = plain.when(c.rlike(rf"^\p{{Is{script}}}$"),
                               pick(consonants + vowels, i))
        # Letters of further scripts become Latin ones, marks go.
        return plain.when(c.rlike(r"^[\p{L}\p{N}]$"), pick("aeiou", i)) \
            .when(c.rlike(r"^\p{M}$"), "").otherwise(c)

    plain = F.array_join(F.transform(characters, other), "")
    # An octet of an address stays below 200, without a leading zero.
    address = F.array_join(F.transform(F.split(entity, r"\."), lambda part, i:
        F.when(F.length(part) == 3, 100 + F.pmod(number(i), F.lit(100)))
        .when(F.length(part) == 2, 10 + F.pmod(number(i), F.lit(90)))
        .otherwise(1 + F.pmod(number(i), F.lit(9))).cast("string")), ".")
    name = _name(entity, kind, pick, draw)
    # Late draws add digits or letters: even a full space then has room.
    more = F.lit("") if draw < 8 else F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(draw - 7)), lambda i:
        pick("0123456789", i + 1000)), "")
    return F.when(kind.isin("female", "male", "surname"), name) \
        .when(kind == "ip", address if draw < 8 else F.concat(
            F.lit("10."), address)) \
        .when(kind == "email", F.concat(  # the top-level domain stays
            more, F.regexp_replace(plain, r"\.[^.]*$", ""),
            F.regexp_extract(entity, r"\.[^.]*$", 0))) \
        .otherwise(F.concat(plain, more))


def _name(word: Column, kind: Column, pick, draw: int) -> Column:
    """Syllables in the word's script; men's given names end in a consonant,
    women's and surnames in a vowel."""
    syllables = F.greatest(F.lit(2), F.floor(F.length(word) / 2)) + draw // 2
    out = F.lit(None)
    for script, (consonants, vowels) in _SYLLABLES.items():
        made = F.concat(F.array_join(F.transform(
            F.sequence(F.lit(1), syllables.cast("int")), lambda j: F.concat(
                pick(consonants, 2 * j), pick(vowels, 2 * j + 1))), ""),
            F.when(kind == "male", pick(consonants, F.lit(0)))
            .otherwise(F.lit("")))
        out = F.when(word.rlike(rf"^\p{{Is{script}}}"), made).otherwise(out)
    return F.initcap(F.coalesce(out, word))


def _in_format(rest: Column, surrogate: Column, kind: Column) -> Column:
    """The surrogate's digits in the places that the mention's digits have."""
    parts = F.split(rest, r"(?<=\d)|(?=\d)")
    digits = F.transform(parts, lambda p, i: F.when(
        p.rlike(r"^\d$"), F.substring(surrogate, F.length(F.regexp_replace(
            F.array_join(F.slice(parts, F.lit(1), i + 1), ""), r"\D", "")),
            F.lit(1))).otherwise(p))
    count = F.length(F.regexp_replace(rest, r"\D", ""))
    return F.when(kind.isin("card", "phone", "ssn"), F.concat(
        F.array_join(digits, ""), F.substring(
            surrogate, count + 1, F.length(surrogate)))).otherwise(surrogate)
