"""Near duplicates, repeated strings, surrogates, fingerprints and language-model scores against plain Python versions."""

import math
import random
import re
from collections import Counter

import pytest

from basketry.llm import fingerprints, language_model, mixing, near_duplicates, quality, repeats, surrogates

SCHEMA = "doc_id long, text string, n_replaced string"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies of several degrees, shared passages, odd and short ones."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6))) for _ in range(400)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    passage, found = " ".join(prose(120)), [None, "", " \n", "one two", "One two", "one two three four five", "x" * 2000, "ab" * 900]
    for _ in range(12):
        base = prose(draw.randint(30, 300))
        found.append(" ".join(base))
        for share in (0, 0.01, 0.02, 0.03, 0.05, 0.08):
            found.append(" ".join(draw.choice(words) if draw.random() < share else w for w in base))
        found.append(" ".join(prose(20)) + " " + passage + " " + " ".join(prose(20)))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def test_groups_equal_all_pairs_compared(spark, docs, texts):
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_removed_bytes_equal_all_strings_compared(docs, texts):
    length, data = repeats.LENGTH, [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for row in repeats.remove_repeats(docs).collect():
        own, gone = data[row.doc_id], set()
        for i in range(len(own) - length + 1):
            if seen[own[i : i + length]] > 1:
                gone.update(range(i, i + length))
        assert row.kept_bytes == bytes(b for i, b in enumerate(own) if i not in gone)
        assert sum(s.end - s.start for s in row.removed_spans) == row.n_removed == len(gone)


def test_strings_of_frequent_cores_are_counted_alike(docs, monkeypatch):
    together = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "MAX_CONTEXTS", 1)
    assert together == {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_count(docs, texts, order):
    words = [words_of(t) for t in texts]
    ngrams = lambda own: Counter(tuple(own[i : i + n]) for n in range(1, order + 1) for i in range(len(own) - n + 1))
    of_text = list(map(ngrams, words))
    count, total = sum(of_text, Counter()), sum(map(len, words))
    for row in language_model.score_documents(docs, order).collect():
        own = words[row.doc_id]
        if not own:
            assert row.score is None and row.n_words == 0
            continue
        others = lambda ngram: count[ngram] - of_text[row.doc_id][ngram]
        score = backed_off = 0
        for i in range(len(own)):
            p = max(others((own[i],)), 0.5) / max(total - len(own), 1)
            for n in range(2, min(order, i + 1) + 1):
                ngram = tuple(own[i - n + 1 : i + 1])
                p = others(ngram) / others(ngram[:-1]) if others(ngram) else language_model.BACKOFF * p
            score += math.log10(p)
            backed_off += i + 1 >= order and not others(tuple(own[i - order + 1 : i + 1]))
        assert row.score == pytest.approx(score / len(own), abs=1e-6)
        assert row.n_backed_off == backed_off


def test_edited_texts_and_their_fingerprints(docs, texts):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    plain = [t or "" for t in texts]
    prints = {}
    for i, text in enumerate(plain):
        following, half = plain[i - 1], len(text) // 2
        assert found[i].edited == text[: len(text) - half] + following[:half]
        assert prints.setdefault(text, found[i].fingerprint) == found[i].fingerprint
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1


#: Made-up personal data.
PRIVATE = [
    "Write to ann.lee@mail.example.com or call +1 (212) 555-0100, Mr John Smith.",
    "Mr Smith again: ann.lee@mail.example.com, 10.20.30.40; Mrs Anna Smith, Frau MÜLLER.",
    "Господин Иван Петров, card 4111 1111 1111 1111, token = \"" + "0a1b2c3d" * 5 + "\".",
    "Nothing private here: Mr. and 12 words, version 1.2.3.",
]


def test_surrogates_keep_format_and_identity(spark):
    rows = [(i, t, None) for i, t in enumerate([*PRIVATE, None, "", PRIVATE[0]])]
    replaced = surrogates.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()
    found = {r.doc_id: r.text for r in replaced}
    assert [found[i] for i in (3, 4, 5)] == [PRIVATE[3], None, ""] and found[0] == found[6]
    for value in ("ann.lee", "555-0100", "John", "Smith", "10.20.30.40", "MÜLLER", "Петров", "4111 1111", "0a1b2c3d"):
        assert not any(value in (text or "") for text in found.values()), value
    shape = r"Write to (\w{3}\.\w{3}@\w{4}\.\w{7}\.com) or call \+1 \(\d{3}\) \d{3}-\d{4}, Mr (\w+) ([A-Z][a-z]{4})\."
    address, given, family = re.fullmatch(shape, found[0]).groups()
    assert given in surrogates.GIVEN_NAMES["latin"]["male"]
    again = re.fullmatch(r"Mr (\w+) again: (\S+), [\d.]+; Mrs (\w+) (\w+), Frau ([A-Z]{6})\.", found[1]).groups()
    assert again[:2] == (family, address) and again[3] == family and again[2] in surrogates.GIVEN_NAMES["latin"]["female"]
    assert re.match(r"Господин [А-Я][а-я]+ [А-Я][а-я]{5}, card \d{4} \d{4} \d{4} \d{4}, token = \"[0-9a-f]{40}\"", found[2])


def test_names_are_replaced_wherever_their_text_has_them(spark):
    # Made-up people.
    texts = [
        "Mr John Smith came. John Smith's car, a Smithy and Smith-Brown; Smith left.",
        "Mr McDonald, Mr O'Brien and Mrs Smith-Jones met; O'Brien's dog bit McDonald, not Smith-Jones.",
        "John Smith is not known here, but 10.20.30.40 is.",
    ]
    rows = surrogates.replace_personal_data(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA), "key").collect()
    found = {r.doc_id: (r.text, r.n_replaced) for r in rows}
    given, family = re.match(r"Mr (\w+) (\w+) came", found[0][0]).groups()
    assert found[0] == (f"Mr {given} {family} came. {given} {family}'s car, a Smithy and {family}-Brown; {family} left.", 5)
    a, b, c = re.match(r"Mr (\w+), Mr (\w'\w+) and Mrs (\w+-\w+) met", found[1][0]).groups()
    assert found[1] == (f"Mr {a}, Mr {b} and Mrs {c} met; {b}'s dog bit {a}, not {c}.", 6)
    assert not {a, b, c, given, family} & {"McDonald", "O'Brien", "Smith-Jones", "John", "Smith"}
    assert found[2][0].startswith("John Smith is not known here") and found[2][1] == 1


def test_one_name_keeps_one_surrogate_after_any_title_and_in_capitals(spark):
    # Made-up people and numbers.
    texts = ["Mr John Smith, Dr John Smith, Dr. JOHN SMITH.", "Prof John Smith. Then SMITH left.", "Frau MEIER und Herr Meier"]
    rows = surrogates.replace_personal_data(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA), "key").collect()
    found = {r.doc_id: r.text for r in rows}
    given, family = re.match(r"Mr (\w+) (\w+),", found[0]).groups()
    assert given in surrogates.GIVEN_NAMES["latin"]["male"] and family != "Smith"
    assert found[0] == f"Mr {given} {family}, Dr {given} {family}, Dr. {given.upper()} {family.upper()}."
    assert found[1] == f"Prof {given} {family}. Then {family.upper()} left."
    assert re.fullmatch(r"Frau ([A-Z]{5}) und Herr (\w+)", found[2]).group(1) == found[2].split()[-1].upper()


def test_addresses_and_social_security_numbers(spark):
    # Made-up values, and others that only look alike.
    text = "SSN 123-45-6789, 12 Elm Street, 2001:db8::ff00:42:8329, fe80::1 and 1:2:3:4:5:6:7:8."
    clean = "At 12:30:45 std::vector, add::fee, 2019-12-01, 3 Wise Men and 12 elm street."
    rows = surrogates.replace_personal_data(spark.createDataFrame([(0, text, None), (1, clean, None)], SCHEMA), "key").collect()
    found = {r.doc_id: (r.text, r.n_replaced) for r in rows}
    assert found[1] == (clean, 0)
    h = "[0-9A-Fa-f]"
    shape = rf"SSN (\d{{3}}-\d\d-\d{{4}}), (\d\d [A-Z][a-z]{{2}}) Street, ({h}{{4}}:{h}{{3}}::{h}{{4}}:{h}{{2}}:{h}{{4}}), ({h}{{4}}::{h}) and ({h}(?::{h}){{7}})\."
    values = re.fullmatch(shape, found[0][0]).groups()
    assert found[0][1] == 5 and not any(v in text for v in values)


def test_given_names_stay_distinct_when_a_list_is_used_up(spark):
    people = {
        "given male": [*surrogates.GIVEN_NAMES["latin"]["male"], *(f"Name{chr(97 + i)}" for i in range(26)), "Пётр", "Νίκος"],
        "given any": ["Αλέξης", "Ηλίας", "Kim"],
    }
    values = spark.createDataFrame([(k, n) for k, names in people.items() for n in names], "kind string, value string")
    drawn = surrogates.draw_surrogates(values, "key").collect()
    for kind, names in people.items():
        own = [r.surrogate for r in drawn if r.kind == kind]
        assert len(set(own)) == len(own) == len(names) and not set(own) & set(names)


def test_surrogates_are_distinct_even_where_a_format_is_full(spark):
    values = spark.createDataFrame([("phone", str(i)) for i in range(10)], "kind string, value string")
    drawn = [r.surrogate for r in surrogates.draw_surrogates(values, "key").collect()]
    assert len(set(drawn)) == 10 and not set(drawn) & set("0123456789")


def test_pages_that_share_a_template_stay_apart_and_their_near_copies_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    draw = random.Random(5)
    prose = lambda n: [f"w{draw.randrange(9000)}" for _ in range(n)]
    template, found = prose(150), []
    for _ in range(60):
        page = template + prose(150)
        # A chain of versions: each is alike enough to the next one only.
        for _ in range(4):
            found.append(page)
            page = page[:-30] + prose(10) + page[-20:]
    sets = [{tuple(p[i : i + 5]) for i in range(len(p) - 4)} for p in found]
    group = list(range(len(found)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(found)], "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(df).collect()} == dict(enumerate(group))
    assert len(set(group)) == 60


def test_columns_of_the_caller_come_back_whatever_their_names(spark):
    names = "_before _found _host _id _key _range _source _text _text_key block_of found group host id key new_text node others part row row_key runs text_key tokens value"
    rows = [(i, PRIVATE[i % 4] + " and so on" * 9, f"s{i % 2}", *(f"{n}{i}" for n in names.split())) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names.split()])
    for operation in (
        near_duplicates.drop_near_duplicates,
        repeats.remove_repeats,
        quality.apply_quality_rules,
        mixing.mix_sources,
        lambda docs: surrogates.replace_personal_data(docs, "key"),
    ):
        found = operation(docs)
        assert found.columns[: len(docs.columns)] == docs.columns
        for r in found.collect():
            assert [r[n] for n in names.split()] == [f"{n}{r.doc_id}" for n in names.split()]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operation in (
        near_duplicates.drop_near_duplicates,
        repeats.remove_repeats,
        language_model.score_documents,
        fingerprints.compare_with_edits,
        lambda docs: surrogates.replace_personal_data(docs, "key"),
    ):
        assert operation(empty).count() == 0
