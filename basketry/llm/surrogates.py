"""Personal data and secrets replaced by keyed surrogates of the same kind.

Patterns find e-mail, IP and street addresses, phone, account and social
security numbers, access tokens, and names that follow a form of address. Each
distinct value gets one surrogate for the whole corpus, derived from a secret
key: digits stay digits, letters stay letters of their script and case, and
given names keep the gender that a form of address tells. A name is the same
name after any form of address and in capitals. So equal values stay equal (two texts about one
person still are) and different values stay different: surrogates that clash
with each other or with a real value are drawn again. A name found after a form
of address is replaced wherever else its text has it as a whole word.

Everything is a column expression or a join. Only texts with a finding are
shuffled; the others pass through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.columns import set_aside

#: Last words of street addresses that begin with a number.
STREETS = ["Avenue", "Ave", "Boulevard", "Blvd", "Court", "Crescent", "Drive", "Lane", "Place", "Road", "Rd", "Square", "Street", "St", "Terrace", "Way"]
#: Kind of value and its pattern, tried where no letter or digit stands before; the first to match wins.
PATTERNS = {
    "email": r"[0-9A-Za-z\p{L}\p{N}][0-9A-Za-z._%+\-\p{L}\p{N}]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "token": r"(?:(?=\p{L}*\d)[0-9A-Fa-f]{32,}|(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z]{20,})(?![\p{L}\p{N}])",
    "iban": r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<!\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\p{N})",
    "ipv6": r"(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "social": r"\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "street": rf"\d{{1,5}} (?:\p{{Lu}}\p{{L}}+ ){{1,3}}(?:{'|'.join(STREETS)})(?![\p{{L}}\p{{N}}])",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\p{N})",
    "account": r"(?<!\.)\d(?:[ -]?\d){11,18}(?![\p{L}\p{N}])",
}
#: Forms of address before a name, by the gender they tell.
TITLES = {
    "male": ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Señora", "Señorita", "Sra", "Госпожа", "Κυρία"],
    "any": ["Dr", "Prof"],
}
#: Given names for surrogates, by script and gender.
GIVEN_NAMES = {
    "latin": {
        "male": ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar"],
        "female": ["Alba", "Berta", "Clara", "Diana", "Elena", "Flora", "Greta", "Irene", "Julia", "Laura", "Maria", "Nora"],
        "any": ["Alex", "Charlie", "Chris", "Kim", "Luca", "Noa", "Robin", "Sam"],
    },
    "cyrillic": {
        "male": ["Антон", "Борис", "Виктор", "Денис", "Иван", "Олег", "Павел", "Роман"],
        "female": ["Алла", "Вера", "Дарья", "Елена", "Ирина", "Нина", "Ольга", "Юлия"],
        "any": ["Саша", "Женя", "Валя"],
    },
    "greek": {
        "male": ["Ανδρέας", "Γιώργος", "Νίκος", "Πέτρος"],
        "female": ["Άννα", "Ελένη", "Μαρία", "Σοφία"],
        "any": ["Αλέξης"],
    },
}
ALPHABETS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}
_ANY_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
#: Consonants, vowels and endings of given names made up when a list has no name left.
SYLLABLES = {
    "latin": ("bdfgklmnprstvz", "aeiou", {"male": "n", "female": "a", "any": "y"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"male": "н", "female": "а", "any": "и"}),
    "greek": ("βγδζθκλμνπρστ", "αειοω", {"male": "ς", "female": "α", "any": "ι"}),
}
_PART = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+"
#: A name, such as Smith, McDonald, O'Brien or Smith-Jones.
_WORD = rf"{_PART}(?:['’-]{_PART})*"
_NAME = rf"(?:{_ANY_TITLE})\.? {_WORD}(?: {_WORD})?(?![\p{{L}}\p{{N}}])"
_MENTION = rf"(?<![\p{{L}}\p{{M}}\p{{N}}]){_WORD}(?![\p{{L}}\p{{M}}\p{{N}}])"
_EVERY = rf"(?<![0-9A-Za-z\p{{L}}\p{{N}}])(?:{'|'.join([*PATTERNS.values(), _NAME])})"
#: Each match has a digit or one of these strings, which are much faster to look for.
_SIGNS = ["@", "sk-", "AKIA", "ASIA", "gho_", "ghp_", "ghs_", "ghu_", *(t for titles in TITLES.values() for t in titles)]
#: From this attempt on given names are made up, with a syllable more each time.
MAKE_UP_FROM = 2
#: From this attempt on surrogates grow by a character each time, in case a format has no value left.
GROW_FROM = 8


def _script(value: Column) -> Column:
    return F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def _pieces(match: Column) -> Column:
    """What to replace in a match and what to keep, in order; kept parts have no kind."""
    piece = lambda kind, value: F.struct(kind.cast("string").alias("kind"), value.alias("value"))
    nothing = F.lit(None)
    kind = reduce(lambda found, k: found.when(match.rlike(f"^(?:{PATTERNS[k]})$"), k), list(PATTERNS)[1:], F.when(match.rlike(f"^(?:{PATTERNS['email']})$"), "email"))
    title = F.regexp_extract(match, rf"^(?:{_ANY_TITLE})\.? ", 0)
    names = F.split(F.substr(match, F.length(title) + 1), " ")
    gender = reduce(
        lambda found, g: found.when(title.rlike(rf"^(?:{'|'.join(TITLES[g])})\.? $"), g), ["female"], F.when(title.rlike(rf"^(?:{'|'.join(TITLES['male'])})\.? $"), "male")
    ).otherwise("any")
    both = F.array(
        piece(nothing, title), piece(F.concat(F.lit("given "), gender), names[0]), piece(nothing, F.lit(" ")), piece(F.lit("family"), F.get(names, F.lit(1)))
    )
    family = F.array(piece(nothing, title), piece(F.lit("family"), names[0]))
    return F.when(kind.isNotNull(), F.array(piece(kind, match))).when(F.size(names) > 1, both).otherwise(family)


def _drawn(key: str) -> tuple[Column, Column]:
    """What stays at the ends of `value`, and its surrogate for its `kind` at an `attempt`."""
    draw = lambda i, n: F.pmod(F.xxhash64(F.lit(key), F.col("kind"), F.col("value"), F.col("attempt"), i), F.lit(n))

    def letter(character: Column, i: Column) -> Column:
        small = reduce(
            lambda found, s: found.when(F.col("script") == s, F.substr(F.lit(ALPHABETS[s]), (draw(i, len(ALPHABETS[s])) + 1).cast("int"), F.lit(1))),
            ["cyrillic", "greek"],
            F.when(F.col("script") == "latin", F.substr(F.lit(ALPHABETS["latin"]), (draw(i, 26) + 1).cast("int"), F.lit(1))),
        )
        return F.when(character == F.lower(character), small).otherwise(F.upper(small))

    def character(c: Column, i: Column) -> Column:
        hexadecimal = F.substr(F.lit("0123456789abcdef"), (draw(i, 16) + 1).cast("int"), F.lit(1))
        is_hex = F.col("kind").isin("token", "ipv6") & F.col("value").rlike("^[0-9A-Fa-f:]+$") & (c != ":")
        upper = F.col("value") == F.upper("value")
        return (
            F.when(is_hex, F.when(upper, F.upper(hexadecimal)).otherwise(hexadecimal))
            .when(c.rlike(r"\p{Nd}"), draw(i, 10).cast("string"))
            .when(c.rlike(r"\p{L}"), letter(c, i))
            .otherwise(c)
        )

    # What stays: a phone number's country, an account's country, the last label or word of an address.
    head = F.when(F.col("kind") == "phone", F.regexp_extract("value", r"^\+\d{1,3}(?=[ .(-])", 0)).when(
        F.col("kind") == "iban", F.substr("value", F.lit(1), F.lit(2))
    ).otherwise("")
    tail = F.when(F.col("kind") == "email", F.regexp_extract("value", r"\.[^.]+$", 0)).when(
        F.col("kind") == "street", F.regexp_extract("value", " [^ ]+$", 0)
    ).otherwise("")
    middle = F.expr("substr(value, length(head) + 1, length(value) - length(head) - length(tail))")
    changed = F.array_join(F.transform(F.split(middle, ""), character), "")
    grown = F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("attempt") - GROW_FROM + 1)), lambda i: draw(i + 10_000, 10).cast("string")), "")
    plain = F.concat("head", changed, F.when(F.col("attempt") >= GROW_FROM, grown).otherwise(""), "tail")
    address = F.concat_ws(".", *((draw(F.lit(i), 254) + 1).cast("string") for i in range(4)))

    given = F.lit(None).cast("string")
    for script, genders in GIVEN_NAMES.items():
        for gender, names in genders.items():
            consonants, vowels, endings = SYLLABLES[script]
            pick = lambda letters, i: F.substr(F.lit(letters), (draw(i, len(letters)) + 1).cast("int"), F.lit(1))
            syllables = F.transform(
                F.sequence(F.lit(1), F.greatest(F.lit(2), F.col("attempt") - MAKE_UP_FROM + 2)),
                lambda i: F.concat(pick(consonants, 2 * i), pick(vowels, 2 * i + 1)),
            )
            made_up = F.initcap(F.concat(F.array_join(syllables, ""), F.lit(consonants[0] if gender != "male" else ""), F.lit(endings[gender])))
            listed = F.get(F.array(*map(F.lit, names)), draw(F.lit(0), len(names)).cast("int"))
            chosen = F.when(F.col("attempt") < MAKE_UP_FROM, listed).otherwise(made_up)
            given = F.when((F.col("script") == script) & (F.col("kind") == f"given {gender}"), chosen).otherwise(given)
    given = F.when(F.col("value") == F.upper("value"), F.upper(given)).otherwise(given)
    surrogate = F.when(F.col("kind").startswith("given"), given).when((F.col("kind") == "ip") & (F.col("attempt") < GROW_FROM), address).otherwise(plain)
    return F.struct(head.alias("head"), tail.alias("tail")), surrogate


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct row of `values` (kind, value).

    No two values of a kind share one, and none equals a real value of its
    kind. Given names come from a list as long as it has free ones.
    """
    ends, surrogate = _drawn(key)
    values = values.distinct()
    drawn = values.withColumns({"script": _script(F.col("value")), "attempt": F.lit(0)}).checkpoint()
    real = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    rank = Window.partitionBy("kind", "surrogate").orderBy("attempt", "value")
    while True:
        now = drawn.withColumn("ends", ends).withColumns({"head": F.col("ends.head"), "tail": F.col("ends.tail")}).withColumn("surrogate", surrogate)
        others = now.withColumn("place", F.row_number().over(rank)).join(real, ["kind", "surrogate"], "left")
        clash = (F.col("place") > 1) | F.col("real").isNotNull()
        judged = others.withColumn("clash", clash).select(*drawn.columns, "surrogate", "clash").checkpoint()
        if not judged.where("clash").limit(1).count():
            return judged.select("kind", "value", "surrogate")
        drawn = judged.withColumn("attempt", F.col("attempt") + F.col("clash").cast("int")).select(*drawn.columns)


def _draw_for(parts: DataFrame, key: str) -> DataFrame:
    """Add `surrogate` to `parts` (kind, value and others), the same one for all spellings of a name.

    Spellings differ in capitals. A given name has the gender that any of its
    forms of address tells, the first in alphabetical order if they disagree.
    """
    is_name = F.col("kind").startswith("given") | (F.col("kind") == "family")
    sort = F.when(is_name, F.split("kind", " ")[0]).otherwise(F.col("kind")).alias("sort")
    form = F.when(is_name, F.lower("value")).otherwise(F.col("value")).alias("form")
    spelled = parts.select("*", sort, form)
    told = F.min(F.when(F.col("kind") != "given any", F.col("kind")))
    # Capitals come first in the order of texts, so the greatest spelling is not in capitals if another exists.
    forms = spelled.groupBy("sort", "form").agg(F.coalesce(told, F.lit("given any")).alias("one_kind"), F.max("value").alias("one_value"))
    forms = forms.checkpoint()
    surrogates = draw_surrogates(forms.select(F.col("one_kind").alias("kind"), F.col("one_value").alias("value")), key)
    of_form = forms.join(surrogates.withColumnsRenamed({"kind": "one_kind", "value": "one_value"}), ["one_kind", "one_value"])
    in_capitals = is_name & (F.col("value") == F.upper("value"))
    surrogate = F.when(in_capitals, F.upper("surrogate")).otherwise(F.col("surrogate"))
    return spelled.join(of_form, ["sort", "form"]).select(*parts.columns, surrogate.alias("surrogate"))


def _rename(gap: Column, names: Column) -> Column:
    """A text between matches with the known `names` (a map) replaced, and how many words that changed."""
    known = lambda word: F.coalesce(names[word], F.array_join(F.transform(F.split(word, "-"), lambda part: F.coalesce(names[part], part)), "-"))
    words = F.transform(F.regexp_extract_all(gap, F.lit(_MENTION), F.lit(0)), lambda word: F.struct(word.alias("old"), known(word).alias("new")))
    text = F.array_join(F.zip_with(F.split(gap, _MENTION, -1), words, lambda rest, word: F.concat(rest, F.coalesce(word["new"], F.lit("")))), "")
    return F.struct(text.alias("text"), F.size(F.filter(words, lambda word: word["old"] != word["new"])).alias("n"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with surrogates in `text`, and `n_replaced`, the number of places changed.

    Each word of a name that is mentioned again without a form of address is a place of its own.

    The whole text is searched. NULL, empty and clean texts stay as they are,
    with 0. Rows with equal texts get equal texts. The same key gives the same
    surrogates as long as no new value clashes with them.
    """
    packed, bring_back = set_aside(docs, ["text"], ["n_replaced"])
    may_have = reduce(lambda found, sign: found | F.col("text").contains(sign), _SIGNS, F.col("text").rlike("[0-9]"))
    has_any = F.coalesce(may_have & F.col("text").rlike(_EVERY), F.lit(False))
    marked = packed.withColumn("found", has_any)
    clean = marked.where("not found").select("text", "others", F.lit(0).alias("n_replaced"))
    found = marked.where("found").select("text", "others")

    texts = found.select("text").distinct().withColumn("text_key", F.sha2("text", 256)).checkpoint()
    parts = (
        texts.select("text_key", F.posexplode(F.regexp_extract_all("text", F.lit(_EVERY), F.lit(0))).alias("place", "match"))
        .select("text_key", "place", F.posexplode(_pieces(F.col("match"))).alias("part", "piece"))
        .select("text_key", "place", "part", "piece.kind", "piece.value").checkpoint()
    )
    drawn = _draw_for(parts.where("kind is not null"), key)
    replaced = drawn.select("text_key", "place", "part", F.col("surrogate").alias("value"))
    # A word that is the name of several people stands for the first of them.
    names = (
        drawn.where("kind = 'family' or kind like 'given%'")
        .select("text_key", "place", "part", F.inline(F.array(F.struct("value", "surrogate"), F.struct(F.upper("value").alias("value"), F.upper("surrogate").alias("surrogate")))))
        .groupBy("text_key", "value").agg(F.min_by("surrogate", F.struct("place", "part")).alias("surrogate"))
        .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("names"))
    )
    kept = parts.where("kind is null").select("text_key", "place", "part", "value")
    matches = (
        replaced.union(kept).groupBy("text_key", "place").agg(F.array_sort(F.collect_list(F.struct("part", "value"))).alias("parts"))
        .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("place", F.array_join(F.col("parts.value"), "").alias("value")))).alias("matches"))
    )
    unchanged = lambda gap: F.struct(gap.alias("text"), F.lit(0).alias("n"))
    between = F.transform(F.split("text", _EVERY, -1), lambda gap: F.when(F.col("names").isNull(), unchanged(gap)).otherwise(_rename(gap, F.col("names"))))
    rebuilt = F.array_join(F.zip_with("between", F.col("matches.value"), lambda gap, match: F.concat(gap["text"], F.coalesce(match, F.lit("")))), "")
    n_replaced = F.size("matches") + F.aggregate("between", F.lit(0), lambda n, gap: n + gap["n"])
    changed = (
        texts.join(matches, "text_key").join(names, "text_key", "left").withColumn("between", between)
        .select("text_key", rebuilt.alias("new_text"), n_replaced.alias("n_replaced"))
    )
    rewritten = found.withColumn("text_key", F.sha2("text", 256)).join(changed, "text_key")
    return bring_back(clean.union(rewritten.select("new_text", "others", "n_replaced")), "n_replaced")
