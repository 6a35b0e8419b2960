import re

import pytest
from hypothesis import given, settings, strategies as st

from portolan.llm.surrogates import GIVEN_NAMES, Surrogates, luhn, replace_private_data

# All addresses, numbers and names here are made up for the tests.
TEXT = ("Write to jo.81@mail7.example.com or call +1 (136) 555-7479 from 64.147.79.24, card 4111 1111 1111 1111, "
        'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce", Mrs Anna Lindqvist, Mr. Ivo Hansen, version 2.0 of 2016.')


def test_surrogates_keep_the_format():
    new, n = Surrogates(b"key").replace(TEXT)
    assert n == 7
    shape = lambda t: re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d+", "9", t)))
    hexadecimal = re.compile('"[0-9a-f]{40}"')
    assert shape(hexadecimal.sub("", new))[:95] == shape(hexadecimal.sub("", TEXT))[:95]
    assert len(hexadecimal.findall(new)) == 1
    assert luhn(re.search(r"card ([\d ]+)", new)[1])
    assert "version 2.0 of 2016." in new and "Anna" not in new and "jo.81" not in new and "555-7479" not in new
    assert Surrogates(b"key").replace(TEXT) == (new, n)
    assert Surrogates(b"other").replace(TEXT)[0] != new


@pytest.mark.parametrize("kind, values", [
    ("ip", [f"10.0.{i // 250}.{i % 250}" for i in range(3000)]),
    ("phone", [f"555-{i:04}" for i in range(10_000)]),
    ("id", [f"123-45-{i:04}" for i in range(3000)]),
    ("name", [f"{a}{b}na" for a in "bcdfghklmn" for b in "aeiou"] + [n for names in GIVEN_NAMES.values() for n in names]),
    ("name", [a + b for a in "王李张刘陈杨" for b in "伟芳娜敏静丽强磊"] + ["Li", "Wu", "Bo", "J", "K", "ß", "Ø", "Å"]),
    ("card", [f"{i:016}" for i in range(2000)]),
    ("email", [f"a{i}@b.example" for i in range(2000)]),
])
def test_nothing_stands_for_itself_and_nothing_meets(kind, values):
    for key in (b"key", b"other"):
        new = [Surrogates(key).known(kind, v) for v in values]
        assert len(set(new)) == len(values)
        assert not [v for v, w in zip(values, new) if v == w]


def test_a_small_format_is_mapped_onto_itself():
    surrogates = Surrogates(b"key")
    every = [f"{i:03}" for i in range(1000)]
    assert sorted(surrogates.permuted(x, "id") for x in every) == every


@pytest.mark.parametrize("text, kept", [
    ("Mr. علي حسن came", "Mr. {} {} came"),
    ("Mr. 王伟 called", "Mr. {} called"),
    ("Dr. Großmann, Mme Ødegård", "Dr. {}, Mme {}"),
    ("Ms. राजेश कुमार", "Ms. {} {}"),
    ("Herr Иван Петров", "Herr {} {}"),
    ("Prof. J. van der Berg spoke", "Prof. {}. van der {} spoke"),
    ("Mr. Li said no", "Mr. {} said no"),
])
def test_names_in_any_script(text, kept):
    new = Surrogates(b"key").replace(text)[0]
    found = re.fullmatch(re.escape(kept).replace(r"\{\}", r"(\S+?)"), new)
    old = re.fullmatch(re.escape(kept).replace(r"\{\}", r"(\S+?)"), text)
    assert found and all(a != b and len(a) == len(b) or a.lower() != b.lower() for a, b in zip(found.groups(), old.groups()))


def test_later_mentions_follow_the_first():
    new, n = Surrogates(b"key").replace("Mr. Ivo Hansen came. Hansen left, and Ivo's hat; HANSEN! Hansens and 王伟。Ms. 王伟")
    first, last = re.match(r"Mr\. (\w+) (\w+) came", new).groups()
    assert new.startswith(f"Mr. {first} {last} came. {last} left, and {first}'s hat; {last.upper()}! Hansens and ")
    assert "王伟" not in new and n == 6


def test_one_number_in_several_notations():
    surrogates = Surrogates(b"key")
    for kind, notations in {"phone": ["+1 (136) 555-7479", "136-555-7479", "136.555.7479", "1-136-555-7479", "+11365557479"],
                            "card": ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"]}.items():
        new = [surrogates.replace(f"see {x}, please") for x in notations]
        assert [n for _, n in new] == [1] * len(notations)
        assert len({re.sub(r"\D", "", text)[-10:] for text, _ in new}) == 1
    german = [re.sub(r"\D", "", surrogates.replace(x)[0])[-9:] for x in ("+49 30 1234 5678", "030 1234 5678")]
    assert german[0] == german[1] != "012345678"


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="Mr. DJoé王ع1234567890-+()@ax", max_size=60))
def test_any_text(text):
    new, n = Surrogates(b"key").replace(text)
    assert len(new) == len(text) or "王" in text or "ع" in text
    assert (n == 0) <= (new == text)


def test_replacement_in_a_table(spark):
    rows = [(1, TEXT, 5), (1, TEXT, 5), (None, None, None), (3, "", 0), (4, "nothing here " * 300_000, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_replaced int")
    got = replace_private_data(table, b"k").collect()
    assert [(r.doc_id, r.n_replaced) for r in got] == [(1, 7), (1, 7), (None, 0), (3, 0), (4, 0)]
    assert got[0].text == got[1].text and got[2].text is None and got[3].text == "" and got[4].text == rows[4][1]
    assert replace_private_data(table.limit(0), b"k").count() == 0
