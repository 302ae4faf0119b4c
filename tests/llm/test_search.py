"""URL rules, benchmark questions and personal data."""

from __future__ import annotations

import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from salesboard.llm import private_data
from salesboard.llm.decontamination import leaked_questions
from salesboard.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("example.org", "/en/1", "allow"), ("bad.net", "", "block")]


def test_url_rules(spark):
    urls = {
        1: ("https://A.Example.ORG/es/x?q=/en/", "a.example.org", "/es/x", "example.org/es/", "block"),
        2: ("http://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        4: ("http://example.org", "example.org", "", None, "allow"),
        5: ("x://www.bad.net?u=://example.org/es/", "www.bad.net", "", "bad.net", "block"),
        6: ("example.org/es/", "", "", None, "allow"), 7: (None, "", "", None, "allow"), 8: ("", "", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "r", "v") for i, u in urls.items()] * 2,
                                  "page_id long, url string, rule string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert got == sorted([(i, *u[1:]) for i, u in urls.items()] * 2, key=str)
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(got)
    assert judge_urls(pages.limit(0), rules).count() == 0


QUESTION = ("Yesterday the farmer Anna sold 12 apples to Boris and then Anna gave 5 pears to her friend Carla "
            "at the market. How many apples were left in the basket?")


def test_leaked_questions(spark, odd_docs, no_docs):
    other = QUESTION.replace("Anna", "Maria").replace("12", "40").replace("Boris", "Pavel").replace("5", "7")
    mixed = QUESTION.replace("farmer Anna", "farmer Maria")  # one name became two
    docs = spark.createDataFrame([
        (1, f"Some words before. {QUESTION} And after."), (2, f"So: {other}"), (3, f"So: {mixed}"),
        (4, QUESTION[:70]), (5, "Nothing of the kind is in this text, which is about the weather."), (6, None),
    ], "doc_id long, text string")
    items = spark.createDataFrame([(7, QUESTION), (7, QUESTION), (8, "Why?"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.verbatim) for r in leaked_questions(docs, items).collect()}
    assert got == {(1, 7, True), (2, 7, False)}
    assert leaked_questions(odd_docs, items).count() == 0
    assert leaked_questions(no_docs, items).count() == 0
    assert leaked_questions(docs, items.limit(0)).count() == 0


def test_questions_whose_sentences_open_with_names(spark):
    question = "Anna has 12 apples. Anna gives 5 apples to Boris. How many apples are left?"
    renamed = question.replace("Anna", "Maria").replace("12", "40").replace("Boris", "Pavel").replace("5", "7")
    will = question.replace("Anna", "Will").replace("Boris", "Anna")
    docs = spark.createDataFrame([(1, f"So it goes. {renamed}"), (2, f"We saw that Will came. {will}"),
                                  (3, "they will ask how many apples the will names and how")], "doc_id long, text string")
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    got = {(r.doc_id, r.coverage, r.verbatim) for r in leaked_questions(docs, items).collect()}
    assert got == {(1, 1.0, False), (2, 1.0, False)}


def test_questions_with_contradicting_numbers(spark):
    equal = QUESTION.replace("12", "5")
    docs = spark.createDataFrame([(1, QUESTION.replace("12", "5")), (2, QUESTION.replace("12", "8").replace("5", "8")),
                                  (3, equal.replace("gave 5", "gave 6"))], "doc_id long, text string")
    items = spark.createDataFrame([(7, QUESTION), (8, equal)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.verbatim) for r in leaked_questions(docs, items).collect()}
    assert got == {(1, 7, False), (1, 8, True), (2, 7, False), (2, 8, False), (3, 7, False), (3, 8, False)}


def test_questions_in_scripts_without_spaces(spark):
    question = "小明有12个苹果，他给了小红5个苹果。小明还剩下几个苹果？"
    docs = spark.createDataFrame([(1, f"今天天气很好。{question}谢谢。"), (2, question.replace("12", "30")),
                                  (3, "今天天气很好，我们去公园散步。")], "doc_id long, text string")
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert {(r.doc_id, r.verbatim) for r in leaked_questions(docs, items).collect()} == {(1, True), (2, False)}


def plain_leaks(docs, items, coverage=0.8):
    """Pairs of texts without numbers, comparing every window with every other."""
    def words(text):
        """Each word with what it may read as."""
        found, opens = [], True
        for token in re.findall(r"\w+|\.", text):
            if token != "." and token[0].isupper():
                found.append((token.lower(), {"<name>", token.lower()} if opens else {"<name>"}))
            elif token != ".":
                found.append((token, {token}))
            opens = token == "."
        return found

    def runs(item, doc):
        for shift in range(-len(item), len(doc)):
            run = []
            for p in range(max(0, -shift), min(len(item), len(doc) - shift) - 4):
                pairs = [(item[p + k], doc[p + shift + k]) for k in range(5)]
                surely_names = sum(a[1] == {"<name>"} for a, _ in pairs), sum(b[1] == {"<name>"} for _, b in pairs)
                if all(a[1] & b[1] for a, b in pairs) and max(surely_names) <= 3:
                    run.append((p, pairs))
            yield run

    leaks = set()
    for i, item in items:
        item = words(item)
        total = sum(sum(w[1] == {"<name>"} for w in item[p:p + 5]) <= 3 for p in range(len(item) - 4))
        for d, doc in docs:
            found = {p for run in runs(item, words(doc)) for p, _ in run}
            if total and len(found) / total >= coverage:
                leaks.add((d, i))
    return leaks


def test_leaks_match_comparing_all_windows(spark):
    # Names keep their place, so that no run contradicts itself.
    draw = random.Random(5)
    plain = ["the", "red", "cat", "saw", "one", "old", "dog"]
    phrase = "The cat saw one old dog"

    def sentence():
        return " ".join([draw.choice(["Anna", "The", "One"]), *draw.choices(plain, k=draw.randint(3, 8))])

    items = [(i, f"{phrase}. {sentence()}. {sentence()}") for i in range(12)] + [(12, phrase), (13, "The cat")]
    docs = []
    for d in range(60):
        text = items[d % 12][1] if d % 3 else f"{sentence()}. {phrase}"
        if d % 4 == 0:
            parts = text.split()
            parts[draw.randrange(len(parts))] = "bird"
            text = " ".join(parts)
        docs.append((d, f"{sentence()}. {text}. {sentence()}"))
    expected = plain_leaks(docs, items)
    got = leaked_questions(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected
    assert 40 < len(expected) < len(docs) * len(items) / 2


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


@settings(max_examples=500)
@given(st.text(st.sampled_from("a.@-+1 9(é,"), max_size=50))
def test_personal_data_matches_plain_patterns(text):
    def fits(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == 1:
            return all(int(part) <= 255 for part in found.split("."))
        if kind == 2:
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    expected = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text)
                      if fits(k, m.group()))
    assert private_data.entities(text) == expected


def test_long_runs_of_digits_take_linear_time():
    start = time.process_time()
    assert private_data.entities("7" * 1_000_000 + " 1.2.3.4") == [(1_000_001, 1, 1_000_008)]
    assert time.process_time() - start < 2


def test_terms_that_give_personal_data_away(spark):
    # The address and the code name are made up. The name stands by the address
    # in many contexts and nowhere else; the other words occur everywhere.
    fill = ["red", "blue", "green", "white", "black", "brown", "grey", "pink"]
    near = [(i, f"They said {c} zorblax {c}ish wrote from x.y@example.com about {c} things today")
            for i, c in enumerate(fill)]
    plain = [(100 + i, f"They said nothing about {fill[i % 8]} things and wrote from home today") for i in range(4000)]
    docs = spark.createDataFrame([*near, *plain, (5000, "Ask Zorblax."), (5001, None)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in private_data.find_private_data(docs).collect()}
    assert len(got) == docs.count()
    assert [(s.kind, s.start, s.end) for s in got[5000]] == [("term", 4, 11)]
    assert [s.kind for s in got[0]] == ["term", "email"]
    assert all(not got[i] for i, _ in plain) and not got[5001]
    clean = docs.where("doc_id = 0").join(private_data.find_private_data(docs), "doc_id")
    text = clean.select(private_data.sanitise(clean.text, clean.spans).alias("t")).first().t
    assert "zorblax" not in text and "<email>" in text


def test_terms_repeated_in_few_contexts(spark):
    # The address and the code name are made up. Forty documents use four phrases.
    fill = ["red", "blue", "green", "white"]
    near = [(i, f"They said {fill[i % 4]} zorblax {fill[i % 4]}ish wrote from x.y@example.com about things today")
            for i in range(40)]
    plain = [(100 + i, f"They said nothing about {fill[i % 4]} things and wrote from home today") for i in range(12000)]
    docs = spark.createDataFrame([*near, *plain, (20000, "Ask Zorblax.")], "doc_id long, text string")
    found = private_data.find_private_data(docs).where("doc_id = 20000").first()
    assert [(s.kind, s.start, s.end) for s in found.spans] == [("term", 4, 11)]


def test_words_right_beside_personal_data():
    # The name and the address are made up.
    text = "write to Anna Novak a.n@example.com soon"
    (start, _, end), = private_data.entities(text)
    assert private_data.words_nearby(text, start, end) == ["write", "anna", "novak", "soon"]
    cut = "x" * 60 + " " + "y" * 28 + " a.n@example.com " + "z" * 78 + " " + "word" * 3
    (start, _, end), = private_data.entities(cut)
    assert private_data.words_nearby(cut, start, end) == ["y" * 28, "z" * 78]


def test_odd_documents(odd_docs, no_docs):
    found = private_data.find_private_data(odd_docs).collect()
    assert len(found) == odd_docs.count() and not any(r.spans for r in found)
    assert private_data.find_private_data(no_docs).count() == 0
