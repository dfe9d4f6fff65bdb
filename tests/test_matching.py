"""Misspelt customers (all people here are made up for the test)."""

import random

import pytest

from casework.operators import matching
from casework.plans import customers as plans

SCHEMA = "id string, first_name string, last_name string, birth_date string, email string, phone string, street string, postal_code string"


def person(draw, i):
    def name():
        return "".join(draw.choice(["ba", "ne", "ro", "li", "ka", "tu", "mi", "so", "del", "wen"]) for _ in range(3))

    first, last = name(), name()
    born = f"{draw.randint(1940, 2005)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"
    return [f"c{i:04}", first, last, born, f"{first}.{last}{draw.randint(1, 99)}@post.test", f"555-{draw.randint(0, 9999999):07}", f"{draw.randint(1, 9999)} {name()} road", str(draw.randint(10000, 99999))]


def misspelt(draw, row, i):
    copy = [f"d{i:04}", *row[1:]]
    for f in draw.sample(range(1, 8), 2):
        at = draw.randrange(len(copy[f]))
        copy[f] = copy[f][:at] + draw.choice("xyz") + copy[f][at + 1 :]
    copy[draw.randrange(3, 8)] = draw.choice([None, "", " "])
    return copy


@pytest.fixture(scope="module")
def planted():
    draw = random.Random(4)
    people = [person(draw, i) for i in range(600)]
    for a, b in zip(people[500:550], people[550:], strict=True):  # couples share a name, a telephone and an address
        b[2], b[5:] = a[2], a[5:]
    return people, [misspelt(draw, row, i) for i, row in enumerate(people[:80])]


def test_planted_copies(spark, planted):
    people, copies = planted
    rows = people + copies + copies[:5] + [[None, *people[0][1:]], ["e", *[None] * 7]]
    found = {r.id: r.person_id for r in matching.match_customers(spark.createDataFrame(rows, SCHEMA)).collect()}
    true = {f"d{i:04}": f"c{i:04}" for i in range(80)}
    pairs = {a: b for a, b in found.items() if a != b}
    right = len(pairs.items() & true.items())
    assert right / len(true) >= 0.95 and right / len(pairs) >= 0.95


def test_nobody_registered_twice(spark, planted):
    people, _ = planted
    assert matching.match_customers(spark.createDataFrame(people, SCHEMA)).count() == 0


def test_many_equal_customers_are_one_person(spark, planted):
    people, _ = planted
    rows = people[:300] + [[f"x{i:03}", *people[0][1:]] for i in range(200)]
    found = matching.match_customers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.person_id for r in found} == {"c0000"} and len(found) == 201


@pytest.mark.parametrize("chunk", [2, 7, 1000])
def test_followers_across_chunks(spark, chunk):
    rows = spark.range(40).selectExpr("id", "id * 7 % 40 AS place").repartition(3)
    found = {(r.a.place, r.b.place) for r in matching.followers(rows, ["place"], 3, chunk).collect()}
    assert found == {(i, j) for i in range(40) for j in range(i + 1, min(40, i + 4))}


def test_no_customers(spark):
    assert matching.match_customers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_customers_of_case_files(spark, data_root):
    for tables in ("odd", "sf0.01"):
        assert all(r.person_id <= r.id and r.n_ids > 1 for r in plans.customer_matches(spark, f"{data_root}/{tables}").collect())
